"""Bronze loading of delivered sheets and validation of analyst overrides.

Deliveries are at least once: a sheet row can arrive several times, days apart. Bronze tables keep
one row per sheet row with its first delivery time and copy count; rows of workbooks that are not
registered go to a quarantine instead. Writing replaces the table in full, so a rerun after a stop
leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferroflow.config import PARAMETER_COLUMNS, SHEET_LABELS, SHEET_YEARS
from ferroflow.operators import collapse_copies
from ferroflow.operators.dedup import SHEET_KEY
from ferroflow.sources.store import new_scratch, shared_root, upsert_rows, write_table
from ferroflow.sources.tables import bind_by_position, check_sheet_header

#: The table of parameters from workbooks whose every coefficient could be read.
STRICT_PARAMETERS = "strict_parameters"
SHEET_CELLS = list(SHEET_LABELS) + [f"y{y}" for y in SHEET_YEARS]


def _split_known(rows: DataFrame, workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = workbooks.select("workbook_id").distinct()
    return rows.join(known, "workbook_id", "left_semi"), rows.join(known, "workbook_id", "left_anti")


def _one_per_row(delivered: DataFrame, cells: Sequence[str]) -> DataFrame:
    """One row per sheet row. Ranges of its key bring copies together and gather each workbook block for writing."""
    rows = collapse_copies(delivered.repartitionByRange(*SHEET_KEY), SHEET_KEY, "loaded_at")
    return rows.select(*SHEET_KEY, *cells, "first_loaded_at", "copies")


def ingest_indicator_sheets(delivery: DataFrame, workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze indicator sheet and quarantine of rows whose workbook is unknown.

    The header is checked from the schema alone before any row is read; a wrong header raises
    ``HeaderError`` naming the first wrong column.
    """
    checked = check_sheet_header(delivery)
    known, unknown = (_one_per_row(rows, SHEET_CELLS) for rows in _split_known(checked, workbooks))
    return known, unknown


def ingest_parameter_sheets(delivery: DataFrame, workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze parameter sheet (seven columns bound by position) and its unknown-workbook quarantine."""
    bound = bind_by_position(delivery)
    known, unknown = (_one_per_row(rows, PARAMETER_COLUMNS) for rows in _split_known(bound, workbooks))
    return known, unknown


def write_bronze(bronze: DataFrame, quarantine: DataFrame, root: str, name: str) -> None:
    """Store what an ingest function returned, whose tasks hold few workbook blocks each."""
    write_table(bronze, root, "bronze", name, gathered=True)
    write_table(quarantine, root, "bronze", f"{name}_quarantine", gathered=True)


def validate_overrides(overrides: DataFrame, workbooks: DataFrame, horizon: tuple[int, int] = (2003, 2033)) -> DataFrame:
    """Each distinct override row with its first problem (or NULL) and whether it was re-entered.

    ``superseded`` is true when another distinct row of the same workbook, country and year, as
    typed, was entered later.
    """
    rows = overrides.dropDuplicates()
    known = workbooks.select("workbook_id", F.lit(True).alias("_known")).distinct()
    rows = rows.join(known, "workbook_id", "left")
    lo, hi = horizon
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_workbook"))
        .when(F.col("country").isNull() | (F.trim("country") == ""), F.lit("null_country"))
        .when(F.col("year").isNull(), F.lit("null_year"))
        .when(~F.col("year").between(lo, hi), F.lit("year_outside_horizon"))
        .when(F.col("crude_steel_tons_thousands").isNull(), F.lit("null_value"))
    )
    latest = F.max("entered_at").over(Window.partitionBy("workbook_id", "country", "year"))
    return rows.select(
        "country", "year", "crude_steel_tons_thousands", "workbook_id", "entered_by", "entered_at",
        problem.alias("problem"),
        (F.col("entered_at") < latest).alias("superseded"),
    )


def strict_parameter_load(parameters: DataFrame, problems: DataFrame) -> DataFrame:
    """Per workbook with parameters, whether all its coefficients can be read, and else its first bad cell.

    parameters: cleaned rows. problems: the cells that are neither a number nor a known token for a missing value.
    The first bad cell is that of the lowest row and, within it, of the first of the columns as listed.
    """
    place = F.array_position(F.array(*map(F.lit, ("corr", "slope", "intercept", "cagr"))), F.col("column_name"))
    first = F.min(F.struct("row_no", place.alias("place"), "column_name", "cell"))
    bad = problems.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("bad_cells"), first.alias("first"))
    loaded = parameters.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("rows")).join(bad, "workbook_id", "left")
    return loaded.select(
        "workbook_id", F.col("bad_cells").isNull().alias("accepted"), "rows",
        F.coalesce("bad_cells", F.lit(0).cast("bigint")).alias("bad_cells"),
        F.col("first.row_no").alias("first_row_no"), F.col("first.column_name").alias("first_column"), F.col("first.cell").alias("first_cell"),
    )


def write_accepted_parameters(parameters: DataFrame, loads: DataFrame, root: str) -> None:
    """Replace the strictly loaded rows of every accepted workbook; what is stored for rejected ones stays."""
    spark = parameters.sparkSession
    shared_root(spark)
    accepted = loads.where("accepted").select("workbook_id").checkpoint(eager=True)
    rows = parameters.join(accepted, "workbook_id", "left_semi")
    upsert_rows(spark, rows, root, "silver", STRICT_PARAMETERS, ["workbook_id"], new_scratch(spark, "strict"), replaced=accepted)


def write_validated_overrides(validated: DataFrame, root: str) -> None:
    write_table(validated.where(F.col("problem").isNull()), root, "silver", "validated_overrides")
    write_table(validated.where(F.col("problem").isNotNull()), root, "silver", "override_quarantine")
