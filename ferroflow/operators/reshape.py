"""Wide-to-long and long-to-wide reshaping of year columns.

Unpivoting is a narrow ``Expand``: no shuffle, one output row per input row and year. Only the year
columns asked for are referenced, so the Parquet scan reads no other year column.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferroflow.config import SHEET_YEARS

_YEAR_NAME = re.compile(r"^[yY]?(\d{4})$")
# Holds all year cells of a sheet row as one text (see ``pack_years``).
PACKED_COL = "packed_years"


def year_columns(df: DataFrame) -> dict[int, str]:
    """Map year to column name for columns named like ``y2003``, ``Y2003`` or ``2003``."""
    found: dict[int, str] = {}
    for name in df.columns:
        m = _YEAR_NAME.match(name)
        if m:
            found.setdefault(int(m.group(1)), name)
    return found


def unpivot_years(
    df: DataFrame,
    ids: Sequence[str],
    years: Iterable[int] | None = None,
    year_col: str = "year",
    value_col: str = "cell",
) -> DataFrame:
    """One row per input row and year column, the year taken from the column's name.

    NULL cells are kept. ``years`` restricts the unpivot to those years; columns of other years are
    never referenced, so Catalyst prunes them from the scan.
    """
    by_year = year_columns(df)
    wanted = sorted(by_year) if years is None else [y for y in years if y in by_year]
    if not wanted:
        raise ValueError("no year columns found to unpivot")
    cells = [F.col(f"`{by_year[y]}`").cast("string").alias(str(y)) for y in wanted]
    wide = df.select(*[F.col(f"`{c}`") for c in ids], *cells)
    long = wide.unpivot(list(ids), [str(y) for y in wanted], year_col, value_col)
    return long.withColumn(year_col, F.col(year_col).cast("int"))


def read_years(
    df: DataFrame,
    ids: Sequence[str],
    years: Sequence[int],
    read: Callable[[Column], Column],
    value_col: str = "value",
    year_col: str = "year",
) -> DataFrame:
    """One row per input row and year whose cell ``read`` makes a value of; other cells give no row.

    ``years`` must follow each other without gaps. Each cell is read once, where a filter on unpivoted cells
    would read it again, and ``ids`` are computed once per input row.
    """
    return read_cells(df, ids, year_cells(df, years), years[0], read, value_col, year_col)


def year_cells(df: DataFrame, years: Sequence[int]) -> Column:
    """The cells of the given years, which follow each other, as one array; ``df`` may hold them packed."""
    if PACKED_COL in df.columns:
        return unpack_years(PACKED_COL, SHEET_YEARS[0], years)
    by_year = year_columns(df)
    return F.array(*[F.col(f"`{by_year[y]}`").cast("string") for y in years])


def pack_years(df: DataFrame, years: Iterable[int]) -> Column:
    """The cells of the given years as one text, a line each: far less work to store and shuffle than as many columns.

    NULL becomes an empty line. No number holds a line break, so a cell that does stays unreadable with a letter in its place.
    """
    by_year = year_columns(df)
    lines = [F.replace(F.col(f"`{by_year[y]}`").cast("string"), F.lit("\n"), F.lit("x")) for y in years]
    return F.array_join(F.array(*lines), "\n", "")


def unpack_years(text: str, first_year: int, years: Sequence[int]) -> Column:
    """The cells of the given years, which follow each other, from a text packed from ``first_year`` on."""
    return F.slice(F.split(text, "\n"), years[0] - first_year + 1, len(years))


def read_cells(
    df: DataFrame, ids: Sequence[str], cells: Column, first_year: int, read: Callable[[Column], Column], value_col: str = "value", year_col: str = "year"
) -> DataFrame:
    """:func:`read_years` for an array of cells, the first of them that of ``first_year``."""
    long = df.select(*[F.col(f"`{c}`") for c in ids], F.posexplode(F.transform(cells, read)).alias("_place", value_col))
    return long.where(F.col(value_col).isNotNull()).withColumn(year_col, F.col("_place") + F.lit(first_year)).drop("_place")


def unpivot_positions(
    df: DataFrame,
    ids: Sequence[str],
    start: int,
    first_year: int,
    count: int,
    year_col: str = "year",
    value_col: str = "cell",
) -> DataFrame:
    """Unpivot ``count`` columns found by 1-based position ``start``, whatever their names.

    Column ``start`` holds ``first_year``, the next one the year after, and so on.
    """
    names = df.columns
    if len(names) < start + count - 1:
        raise ValueError(f"expected at least {start + count - 1} columns, found {len(names)}")
    chosen = names[start - 1 : start - 1 + count]
    cells = [F.col(f"`{n}`").cast("string").alias(str(first_year + i)) for i, n in enumerate(chosen)]
    wide = df.select(*[F.col(f"`{c}`") for c in ids], *cells)
    long = wide.unpivot(list(ids), [str(first_year + i) for i in range(count)], year_col, value_col)
    return long.withColumn(year_col, F.col(year_col).cast("int"))


def pivot_years(
    df: DataFrame,
    ids: Sequence[str],
    years: Iterable[int],
    value_col: str,
    year_col: str = "year",
    prefix: str = "y",
    extra: dict | None = None,
) -> DataFrame:
    """One row per ``ids`` with one column per year, the inverse of :func:`unpivot_years`.

    The year list is fixed up front, so Spark needs no extra pass to discover pivot values, and the
    pivot is a single hash aggregation with map-side partial aggregation. Each id group must hold at
    most one row per year. ``extra`` adds named aggregates per id group.
    """
    years = list(years)
    aggs = [
        F.max(F.when(F.col(year_col) == y, F.col(value_col))).alias(f"{prefix}{y}") for y in years
    ]
    more = [agg.alias(name) for name, agg in (extra or {}).items()]
    return df.groupBy(*ids).agg(*more, *aggs)
