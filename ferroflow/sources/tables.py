"""Readers for the workbook tables: declared schemas, header checks and positional binding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferroflow.config import PARAMETER_COLUMNS, SHEET_LABELS, SHEET_YEARS

_YEAR_COLS = ", ".join(f"y{y} string" for y in SHEET_YEARS)

# Declared schemas of the delivered tables, in column order.
SCHEMAS = {
    "workbooks": (
        "workbook_id bigint, file_name string, forecast_round string, scenario string, "
        "uploaded_at timestamp, uploaded_by string, status string, note string"
    ),
    "indicator_sheet": (
        "location string, indicator string, sector string, nace_code string, source string, "
        f"contact_email string, {_YEAR_COLS}, workbook_id bigint, row_no int, loaded_at timestamp"
    ),
    "parameter_sheet": (
        "location string, indicator_used string, best_correlation string, slope string, "
        "intercept string, cagr string, swip string, workbook_id bigint, row_no int, loaded_at timestamp"
    ),
    "steel_overrides": (
        "country string, year int, crude_steel_tons_thousands decimal(18,6), workbook_id bigint, "
        "entered_by string, entered_at timestamp"
    ),
    "steel_output_history": (
        "country string, year int, crude_steel_kt decimal(18,6), reported_at timestamp, publisher string"
    ),
    "furnace_output_history": (
        "country string, year int, bof_kt decimal(18,6), eaf_kt decimal(18,6), reported_at timestamp, publisher string"
    ),
    "swip_index": "country string, year int, index_value decimal(18,6), published_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Scan one delivered table from ``folder``; with ``declared`` the schema is fixed up front."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class HeaderError(ValueError):
    """A delivered file does not have the expected columns."""


def expected_sheet_header(year_style: str = "y") -> list[str]:
    return list(SHEET_LABELS) + [f"{year_style}{y}" for y in SHEET_YEARS]


def check_sheet_header(df: DataFrame, trailing: Sequence[str] = ("workbook_id", "row_no", "loaded_at")) -> DataFrame:
    """Validate an indicator-sheet delivery and return it with year columns named ``y1995``...

    The 45 sheet columns must come first, in order, with year columns spelled ``y1995`` or ``1995``,
    followed by ``trailing``. The first wrong column is named in the error. Only the schema is
    inspected, so the check runs before any row is read.
    """
    names = df.columns
    expected = list(SHEET_LABELS) + [None] * len(SHEET_YEARS) + list(trailing)
    for i, want in enumerate(expected):
        got = names[i] if i < len(names) else None
        if i >= len(SHEET_LABELS) and i < len(SHEET_LABELS) + len(SHEET_YEARS):
            year = SHEET_YEARS[i - len(SHEET_LABELS)]
            if got not in (f"y{year}", str(year)):
                raise HeaderError(f"column {i + 1}: expected y{year} or {year}, found {got!r}")
        elif got != want:
            raise HeaderError(f"column {i + 1}: expected {want!r}, found {got!r}")
    if len(names) > len(expected):
        raise HeaderError(f"column {len(expected) + 1}: unexpected extra column {names[len(expected)]!r}")
    renamed = [
        F.col(f"`{n}`").alias(f"y{SHEET_YEARS[i - len(SHEET_LABELS)]}")
        if len(SHEET_LABELS) <= i < len(SHEET_LABELS) + len(SHEET_YEARS)
        else F.col(f"`{n}`")
        for i, n in enumerate(names)
    ]
    return df.select(*renamed)


def bind_by_position(
    df: DataFrame,
    names: Sequence[str] = PARAMETER_COLUMNS,
    keep: Sequence[str] = ("workbook_id", "row_no", "loaded_at"),
) -> DataFrame:
    """Name the first ``len(names)`` columns by position, ignoring their headers.

    ``keep`` columns are found by name. Fails when there are too few positional columns.
    """
    cols = df.columns
    positional = [c for c in cols if c not in keep]
    if len(positional) < len(names):
        raise HeaderError(f"expected at least {len(names)} sheet columns, found {len(positional)}")
    missing = [k for k in keep if k not in cols]
    if missing:
        raise HeaderError(f"missing column {missing[0]!r}")
    bound = [F.col(f"`{positional[i]}`").cast("string").alias(n) for i, n in enumerate(names)]
    return df.select(*bound, *[F.col(k) for k in keep])


# A null character never occurs in sheet text; naming it as the CSV "null value" leaves only
# empty unquoted fields as NULL, while a quoted empty field stays empty text.
NO_TEXT = "\u0000"


def read_csv_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read indicator-sheet CSV exports with every field as text and no type inference.

    Empty unquoted fields are NULL and empty quoted fields are empty text, so NULL and "" stay
    distinct; fields may span lines. The delivery columns are then cast to their types.
    """
    schema = SCHEMAS["indicator_sheet"].replace("workbook_id bigint, row_no int, loaded_at timestamp",
                                                  "workbook_id string, row_no string, loaded_at string")
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NO_TEXT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.withColumns(
        {
            "workbook_id": F.col("workbook_id").cast("bigint"),
            "row_no": F.col("row_no").cast("int"),
            "loaded_at": F.col("loaded_at").cast("timestamp"),
        }
    )
