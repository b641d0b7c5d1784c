"""Window expressions over ordered series: previous value, change and growth."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from ferroflow.config import DEC


def previous(value: str, by: Sequence[str], order: str) -> Column:
    """Value on the previous row of the same series, NULL on its first row."""
    return F.lag(value, 1).over(Window.partitionBy(*by).orderBy(order))


def change(value: str, prev: Column) -> Column:
    return (F.col(value) - prev).try_cast(DEC)


def growth(value: str, prev: Column) -> Column:
    """``(value - prev) / prev`` as a double, only when ``prev`` is above 0."""
    return F.when(prev > 0, (F.col(value) - prev).cast("double") / prev.cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double when ``den`` is above 0, else NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def exact_quotient(num: Column, den: Column) -> Column:
    """``num / den`` for whole numbers, given in millionths: exact, then rounded half away from zero to a quantity.

    ``den`` must be above 0. Decimal division would round twice.
    """
    whole = F.call_function("div", 2 * F.abs(num) + den, 2 * den).cast("decimal(19,0)")
    return (F.when(num < 0, -whole).otherwise(whole) * F.lit(Decimal("0.000001"))).try_cast(DEC)


def millionths(value: Column) -> Column:
    """A quantity as a whole number of millionths."""
    return (value * 1_000_000).cast("decimal(19,0)")


def route_by_threshold(value, threshold, above: str, below: str) -> Column:
    """``above`` when ``value`` is at least ``threshold``, else ``below`` (also for NULL)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v >= F.lit(threshold), F.lit(above)).otherwise(F.lit(below))


def distinct_years(year: Column, first_year: int) -> Column:
    """Exact count of distinct years in a group whose years lie within 53 years of ``first_year``.

    Each year sets one bit of a 64-bit mask combined with ``bit_or``, a fixed-width hash
    aggregate, so no second distinct-aggregation stage is needed. (Powers of two up to 2^53 are
    exact in a double.)
    """
    bit = F.pow(F.lit(2.0), year - F.lit(first_year)).cast("bigint")
    return F.coalesce(F.bit_count(F.bit_or(bit)).cast("bigint"), F.lit(0).cast("bigint"))
