"""Column expressions that read spreadsheet cells typed as text.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never raise on bad input: a cell that cannot be read becomes NULL, and callers that must report it
use the matching ``*_problem`` predicate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferroflow.config import (
    BASE_TOKENS,
    DEC,
    FRAC,
    MEASURE_STRIP,
    NUMBER_PATTERN,
    PLAIN_PATTERN,
    RANGE_PATTERN,
    ZERO_PATTERN,
    WIDE_TOKENS,
)

# Wide enough to hold any parsed parameter exactly before the final rounding.
_EXACT = "decimal(38,18)"
_PERCENT = Decimal("0.01")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing ASCII spaces only; other white space is kept."""
    return F.trim(_col(c))


def as_number(text: Column, dtype: str = DEC) -> Column:
    """``text`` as a decimal when it is a plain number that fits ``dtype``; NULL otherwise.

    Extra decimals round half away from zero. A zero with a large exponent (``0E38``) is zero:
    Spark's cast rejects it as too wide, so that case is caught after a failed cast.
    """
    zero = F.when(text.rlike(ZERO_PATTERN), F.lit(0).cast(dtype))
    return F.when(text.rlike(NUMBER_PATTERN), F.coalesce(text.try_cast(dtype), zero))


def is_token(c, tokens=BASE_TOKENS) -> Column:
    """True when the cell equals one of the placeholder tokens exactly (case and spaces matter)."""
    return _col(c).isin(*tokens)


def null_tokens(c, tokens=BASE_TOKENS) -> Column:
    """The cell unchanged, or NULL when it is one of the placeholder tokens."""
    cell = _col(c)
    return F.when(~cell.isin(*tokens), cell)


def parse_measure(c) -> Column:
    """Read an indicator cell: delete spaces, commas, ``$`` and ``%``, then require a plain number.

    ``45%`` reads as 45, ``$1,050.5`` as 1050.5; tokens, ranges like ``10-20``, Unicode minus signs
    and notes give NULL.
    """
    cell = _col(c)
    stripped = F.translate(cell, MEASURE_STRIP, "")
    return F.when(cell.rlike(PLAIN_PATTERN), cell.try_cast(DEC)).otherwise(as_number(stripped, DEC))


def parse_share(c) -> Column:
    """Read a furnace-share cell as a percent: trimmed, nothing stripped, so ``45%`` is NULL."""
    cell = _col(c)
    return F.when(~is_token(cell), as_number(trim_spaces(cell), DEC))


def share_to_ratio(pct) -> Column:
    """Percent to fraction, exact, as ``decimal(18,8)``."""
    return (_col(pct) * F.lit(_PERCENT)).cast(FRAC)


def _percent_body(cell: Column) -> Column:
    return trim_spaces(F.replace(cell, F.lit("%"), F.lit("")))


def _percent_value(cell: Column, bare: str = "fraction") -> Column:
    number = as_number(_percent_body(cell), _EXACT)
    if bare == "percent":
        scaled = number * F.lit(_PERCENT)
    elif bare == "fraction":
        scaled = F.when(cell.contains("%"), number * F.lit(_PERCENT)).otherwise(number)
    else:
        raise ValueError(f"bare must be 'fraction' or 'percent', not {bare!r}")
    return scaled.try_cast(FRAC)


def strict(value: Column, problem: Column, cell: Column, what: str) -> Column:
    """``value``, but fail the job naming the cell when ``problem`` holds (for strict loads)."""
    message = F.concat(F.lit(f"unreadable {what} cell: "), F.coalesce(cell, F.lit("NULL")))
    return F.when(F.coalesce(problem, F.lit(False)), F.raise_error(message)).otherwise(value)


def parse_percent(c, bare: str = "fraction", strict_mode: bool = False) -> Column:
    """Read a growth-rate cell: ``1.5%`` is 0.015, negatives allowed.

    A number without ``%`` is taken as a fraction (``0.031``) with ``bare="fraction"``, or as a
    percent (``3`` is 0.03) with ``bare="percent"``. With ``strict_mode`` an unreadable cell fails
    the job instead of becoming NULL.
    """
    cell = _col(c)
    value = F.when(~is_token(cell), _percent_value(cell, bare))
    return strict(value, percent_problem(cell), cell, "percent") if strict_mode else value


def percent_problem(c) -> Column:
    """True when a growth-rate cell is neither NULL, a token nor a number."""
    cell = _col(c)
    return cell.isNotNull() & ~is_token(cell) & ~_percent_body(cell).rlike(NUMBER_PATTERN)


def parse_correlation(c, bare: str = "fraction", strict_mode: bool = False) -> Column:
    """Read a correlation cell like a growth rate, except that any cell holding ``-`` is NULL."""
    cell = _col(c)
    value = F.when(~is_token(cell) & ~cell.contains("-"), _percent_value(cell, bare))
    return strict(value, correlation_problem(cell), cell, "correlation") if strict_mode else value


def correlation_problem(c) -> Column:
    cell = _col(c)
    return percent_problem(cell) & ~cell.contains("-")


def _grouped_body(cell: Column) -> Column:
    return trim_spaces(F.replace(cell, F.lit(","), F.lit("")))


def parse_grouped(c, strict_mode: bool = False) -> Column:
    """Read a coefficient written with thousands commas, such as ``1,250.5`` or ``-250.5``."""
    cell = _col(c)
    value = F.when(~is_token(cell), as_number(_grouped_body(cell), DEC))
    return strict(value, grouped_problem(cell), cell, "coefficient") if strict_mode else value


def grouped_problem(c) -> Column:
    cell = _col(c)
    return cell.isNotNull() & ~is_token(cell) & ~_grouped_body(cell).rlike(NUMBER_PATTERN)


def cell_kind(c) -> Column:
    """Classify an indicator cell: missing, token, number, range or other, first match wins."""
    cell = _col(c)
    return (
        F.when(cell.isNull(), F.lit("missing"))
        .when(is_token(cell, WIDE_TOKENS), F.lit("token"))
        .when(parse_measure(cell).isNotNull(), F.lit("number"))
        .when(trim_spaces(cell).rlike(RANGE_PATTERN), F.lit("range"))
        .otherwise(F.lit("other"))
    )


def cell_value(c, kind: Column) -> Column:
    """The number an indicator cell of kind ``number`` reads as; NULL for other kinds."""
    return F.when(kind == "number", parse_measure(c))
