"""Jobs over the raw indicator sheet: reshaping, cell classification and data-quality reports.

All of them read each sheet row once, as its earliest delivered copy, and aggregate by workbook or
label with map-side partial aggregation, so a hot country never forms one unsplit group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferroflow.config import DEFAULT, SHEET_YEARS, Settings
from ferroflow.functions import cells, labels
from ferroflow.operators import distinct_years, first_copies, unpivot_positions, unpivot_years

KINDS = ("missing", "token", "number", "range", "other")
HOURS = 3600 * 1_000_000


def unpivot_rows(rows: DataFrame) -> DataFrame:
    """One row per given sheet row and year 1995-2033 with the raw cell text, NULLs included."""
    return unpivot_years(rows, ["workbook_id", "row_no", "location", "indicator"], SHEET_YEARS)


def unpivot_sheet(indicator_sheet: DataFrame) -> DataFrame:
    """:func:`unpivot_rows` over the earliest copy of every sheet row."""
    rows = first_copies(
        indicator_sheet.select(
            "workbook_id", "row_no", "location", "indicator", *[f"y{y}" for y in SHEET_YEARS], "loaded_at"
        )
    )
    return unpivot_rows(rows)


def unpivot_by_position(sheet: DataFrame, first_year: int = SHEET_YEARS[0], count: int = len(SHEET_YEARS)) -> DataFrame:
    """The same rows as :func:`unpivot_sheet` for exports whose headers are missing or renamed.

    Column 1 is the location, column 2 the indicator and columns 7 onwards the years in order;
    ``workbook_id``, ``row_no`` and ``loaded_at`` are found by name.
    """
    names = sheet.columns
    sheet_cols = [c for c in names if c not in ("workbook_id", "row_no", "loaded_at")]
    renamed = sheet.select(
        "workbook_id",
        "row_no",
        F.col(f"`{sheet_cols[0]}`").alias("location"),
        F.col(f"`{sheet_cols[1]}`").alias("indicator"),
        *[F.col(f"`{c}`") for c in sheet_cols[6 : 6 + count]],
        "loaded_at",
    )
    rows = first_copies(renamed)
    return unpivot_positions(rows, ["workbook_id", "row_no", "location", "indicator"], 5, first_year, count)


def classify_cells(indicator_sheet: DataFrame) -> DataFrame:
    """Every year cell of every sheet row (earliest copy) as missing, token, number, range or other."""
    return _classify(unpivot_sheet(indicator_sheet))


def classify_rows(rows: DataFrame) -> DataFrame:
    """:func:`classify_cells` for sheet rows that are already one per key."""
    return _classify(unpivot_rows(rows))


def _classify(long: DataFrame) -> DataFrame:
    kind = cells.cell_kind("cell")
    return long.select(
        "workbook_id", "row_no", "year", "cell", kind.alias("kind"),
        cells.cell_value("cell", kind).alias("value"),
    )


def cell_quality_profile(classified: DataFrame) -> DataFrame:
    """Cells of each kind per workbook and year; ``cells`` equals the workbook's distinct rows."""
    return classified.groupBy("workbook_id", "year").agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS],
    )


def error_token_census(classified: DataFrame) -> DataFrame:
    """Error tokens per workbook and token text, with the sheet rows holding them."""
    return (
        classified.where(F.col("kind") == "token")
        .groupBy("workbook_id", F.col("cell").alias("token"))
        .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("row_no").alias("sheet_rows"))
    )


def top_unparsed_texts(classified: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent cell texts that are neither numbers nor tokens.

    Counting is a distributed aggregation; only the final ``top`` rows are ordered globally (a
    per-partition top-k followed by a merge), so ranking them needs no large single partition.
    """
    counted = (
        classified.where(F.col("kind").isin("range", "other"))
        .groupBy("cell")
        .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("workbook_id").alias("workbooks"))
    )
    best = counted.orderBy(F.col("cells").desc(), F.col("cell").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("cells").desc(), F.col("cell").asc()))
    return best.select(rank.cast("int").alias("rank"), "cell", "cells", "workbooks")


def country_label_map(indicator_sheet: DataFrame) -> DataFrame:
    """Every raw location label with its cleaned country, use counts and junk verdict."""
    rows = first_copies(indicator_sheet.select("workbook_id", "row_no", "location", "loaded_at"))
    per_label = rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("workbook_id").alias("workbooks"),
    )
    return per_label.select(
        "location",
        labels.country_of("location").alias("country"),
        labels.indicator_junk_rule("location").isNotNull().alias("junk"),
        "rows",
        "workbooks",
    )


def junk_row_report(indicator_sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows dropped for their location, per workbook and first junk rule broken."""
    rows = first_copies(indicator_sheet.select("workbook_id", "row_no", "location", "loaded_at"))
    ruled = rows.select("workbook_id", labels.indicator_junk_rule("location").alias("rule"))
    return ruled.where(F.col("rule").isNotNull()).groupBy("workbook_id", "rule").agg(F.count(F.lit(1)).alias("rows"))


def eaf_keyword_audit(indicator_sheet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Indicator names the furnace-share keyword rule picks up, with what they contribute.

    Per sheet row the share cells are read with array expressions, so the rows are never unpivoted.
    """
    years = [f"y{y}" for y in settings.horizon_years]
    rows = first_copies(
        indicator_sheet.select("workbook_id", "row_no", "location", "indicator", *years, "loaded_at")
    ).where(labels.keeps_parameter_label("location") & labels.matches_keywords("indicator", settings.eaf_keywords))
    shares = F.filter(F.array(*[cells.parse_share(c) for c in years]), lambda x: x.isNotNull())
    per_row = rows.select(
        "workbook_id",
        "indicator",
        F.size(shares).alias("n"),
        F.size(F.filter(shares, lambda x: x > 100)).alias("above"),
        F.array_max(shares).alias("top"),
    )
    return per_row.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("workbook_id").alias("workbooks"),
        F.sum("n").cast("bigint").alias("values"),
        F.sum("above").cast("bigint").alias("above_100"),
        F.max("top").alias("max_pct"),
    )


def indicator_catalog(indicator_sheet: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every indicator name with its sheet rows, workbooks, countries, usable values and years."""
    rows = first_copies(indicator_sheet.select("workbook_id", "row_no", "indicator", "loaded_at"))
    sheet = rows.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.count_distinct("workbook_id").alias("workbooks"),
    )
    clean = indicators.groupBy(F.col("indicator").alias("_ind")).agg(
        F.count_distinct("country").alias("countries"),
        F.count(F.lit(1)).alias("values"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    joined = sheet.join(clean, sheet["indicator"].eqNullSafe(clean["_ind"]), "left")
    return joined.select(
        "indicator",
        "sheet_rows",
        "workbooks",
        F.coalesce("countries", F.lit(0).cast("bigint")).alias("countries"),
        F.coalesce("values", F.lit(0).cast("bigint")).alias("values"),
        "first_year",
        "last_year",
    )


def series_coverage(indicators: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """First and last usable year, years covered and gaps per workbook series."""
    agg = indicators.groupBy("workbook_id", "country", "indicator", "sector").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        distinct_years(F.col("year"), settings.horizon[0]).alias("years"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "workbook_id", "country", "indicator", "sector", "first_year", "last_year", "years",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("bigint").alias("gaps"),
        "rows",
    )


def delivery_summary(indicator_sheet: DataFrame, workbooks: DataFrame, late_after_hours: float = 24) -> DataFrame:
    """Delivered, distinct, repeated and late sheet rows per workbook."""
    per_row = indicator_sheet.groupBy("workbook_id", "row_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    uploads = workbooks.select("workbook_id", "uploaded_at")
    rows = per_row.join(uploads, "workbook_id", "left").withColumn(
        "delay", F.unix_micros("first_loaded") - F.unix_micros("uploaded_at")
    )
    return rows.groupBy("workbook_id").agg(
        F.any_value("uploaded_at").alias("uploaded_at"),
        F.sum("copies").cast("bigint").alias("delivered_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_rows"),
        F.count_if(F.col("delay") > F.lit(int(late_after_hours * HOURS))).alias("late_rows"),
        F.max("last_loaded").alias("last_loaded_at"),
        (F.max("delay") / F.lit(float(HOURS))).alias("max_delay_hours"),
    )
