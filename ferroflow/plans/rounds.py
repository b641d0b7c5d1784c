"""Jobs across workbooks: the current workbook of each forecast round and scenario, and the
comparisons, spreads and totals built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferroflow.config import DEC, MODELED_TIER, SUM_DEC
from ferroflow.sources.store import shared_root
from ferroflow.operators.series import ratio
from ferroflow.plans.forecast import DASHBOARD_COLUMNS


def _norm(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def final_workbooks(workbooks: DataFrame) -> DataFrame:
    """Workbooks whose status, trimmed and lower-cased, is ``final``."""
    return workbooks.where(_norm("status") == "final").select(
        "workbook_id", "forecast_round", _norm("scenario").alias("scenario"), "uploaded_at"
    )


def select_current_workbooks(workbooks: DataFrame) -> DataFrame:
    """Per forecast round and scenario, the latest uploaded final workbook (ties: larger id)."""
    best = final_workbooks(workbooks).groupBy("forecast_round", "scenario").agg(
        F.max(F.struct("uploaded_at", "workbook_id")).alias("b")
    )
    return best.select("forecast_round", "scenario", "b.workbook_id", "b.uploaded_at")


def current_round_dashboard(dashboard: DataFrame, current: DataFrame) -> DataFrame:
    """Dashboard rows of each round's current workbooks, labelled with round and scenario."""
    chosen = current.select("workbook_id", "forecast_round", "scenario")
    return dashboard.join(chosen, "workbook_id", "inner").select("forecast_round", "scenario", *DASHBOARD_COLUMNS)


def paired_rounds(current_rows: DataFrame, current: DataFrame, state: F.Column) -> DataFrame:
    """``state`` of each country and year in a round (``new``) and in the previous one of the same scenario (``old``).

    Rounds sort chronologically as text; the previous round is the greatest earlier round with a
    current workbook of the same scenario (NULL scenarios match each other).
    """
    order = Window.partitionBy("scenario").orderBy("forecast_round")
    rounds = current.select(
        "forecast_round", "scenario", F.lag("forecast_round").over(order).alias("previous_round")
    ).where(F.col("previous_round").isNotNull()).alias("r")
    now = current_rows.select("forecast_round", "scenario", "country", "year", state.alias("new")).alias("n")
    before = current_rows.select("forecast_round", "scenario", "country", "year", state.alias("old")).alias("p")
    paired = now.join(
        rounds,
        (F.col("n.forecast_round") == F.col("r.forecast_round")) & F.col("n.scenario").eqNullSafe(F.col("r.scenario")),
        "inner",
    ).join(
        before,
        (F.col("r.previous_round") == F.col("p.forecast_round"))
        & F.col("n.scenario").eqNullSafe(F.col("p.scenario"))
        & (F.col("n.country") == F.col("p.country"))
        & (F.col("n.year") == F.col("p.year")),
        "inner",
    )
    return paired.select("n.forecast_round", "n.scenario", "n.country", "n.year", "r.previous_round", "old", "new")


def forecast_revisions(current_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Current forecast against the previous round's of the same scenario, per country and year."""
    paired = paired_rounds(current_rows, current, F.col("crude_steel_tons_thousands"))
    revision = (F.col("new") - F.col("old")).try_cast(DEC)
    return paired.select(
        "forecast_round", "scenario", "country", "year", "previous_round",
        F.col("old").alias("previous_value"), F.col("new").alias("current_value"),
        revision.alias("revision"), ratio(revision, F.col("old")).alias("revision_rate"),
    )


def explain_forecast_revisions(current_rows: DataFrame, current: DataFrame, modeled: DataFrame) -> DataFrame:
    """Every revision split into the effects of new indicator data, of new parameters and of anything else.

    modeled: modeled forecast rows with their ``indicator`` and ``value``. A modeled dashboard row comes from exactly one
    of them. Between two modeled rows of one indicator the old slope times the change of the indicator is the data's
    effect and the rest the parameters'. In all other cases the revision is one effect, named by its cause. The three
    effects add up to the revision exactly.
    """
    sources = modeled.where(F.col("crude_steel_tons_thousands").isNotNull()).select(
        "workbook_id", "country", "year", F.lit(MODELED_TIER).alias("forecast_method"), "indicator", "value", "slope"
    )
    rows = current_rows.join(sources, ["workbook_id", "country", "year", "forecast_method"], "left")
    state = F.struct(F.col("crude_steel_tons_thousands").alias("crude"), F.col("forecast_method").alias("method"), "indicator", "value", "slope")
    paired = paired_rounds(rows, current, state)
    both = (F.col("old.method") == MODELED_TIER) & (F.col("new.method") == MODELED_TIER)
    cause = (
        F.when(both & (F.col("old.indicator") == F.col("new.indicator")), "model")
        .when(both, "indicator")
        .when(F.col("old.method") != F.col("new.method"), "method")
        .otherwise(F.col("new.method"))
    )
    data = (F.col("old.slope") * (F.col("new.value") - F.col("old.value"))).try_cast(DEC)
    paired = paired.withColumns({"revision": (F.col("new.crude") - F.col("old.crude")).try_cast(DEC), "cause": cause, "data": data})
    none, modeled_effect = F.lit(0).cast(DEC), F.col("cause") == "model"
    return paired.select(
        "forecast_round", "scenario", "country", "year", "previous_round", "revision", "cause",
        F.when(modeled_effect, F.col("data")).otherwise(none).alias("data_effect"),
        F.when(modeled_effect, (F.col("revision") - F.col("data")).try_cast(DEC)).otherwise(none).alias("parameter_effect"),
        F.when(modeled_effect, none).otherwise(F.col("revision")).alias("other_effect"),
    )


def scenario_spread(current_rows: DataFrame) -> DataFrame:
    """Range of crude output across scenarios per round, country and year."""
    value = F.col("crude_steel_tons_thousands")
    agg = (
        current_rows.where(F.col("scenario").isNotNull())
        .groupBy("forecast_round", "country", "year")
        .agg(
            F.count(F.lit(1)).alias("scenarios"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.max(F.when(F.col("scenario") == "base", value)).alias("base_value"),
        )
    )
    return agg.select(
        "forecast_round", "country", "year", "scenarios", "low", "high",
        (F.col("high") - F.col("low")).try_cast("decimal(18,6)").alias("spread"), "base_value",
    )


def exact_median(df: DataFrame, groups: list[str], value: str, buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """Exact median per group as a double, plus count, minimum and maximum.

    A group may be very large, so its values are never ranked in one place: sketch-based quantile
    edges split each group into ``buckets`` value ranges, per-bucket counts locate the one or two
    buckets holding the middle positions, and only those buckets' distinct values are ranked. The
    result is exact whatever the sketch's error, which only changes bucket sizes. Group columns
    must not be NULL. The narrow input (groups and value) is checkpointed once to the shared
    checkpoint folder, so the several passes read it instead of recomputing its lineage.
    """
    v = F.col(value)
    shared_root(df.sparkSession)
    df = df.select(*groups, value).checkpoint(eager=True)
    stats = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(v).alias("low"),
        F.max(v).alias("high"),
        F.percentile_approx(v, [i / buckets for i in range(1, buckets)], accuracy).alias("_edges"),
    )
    # Bucket of a value: how many edges lie strictly below it (edges are non-decreasing).
    rows = df.select(*groups, value).join(stats.select(*groups, "_edges"), groups)
    rows = rows.withColumn("_b", F.size(F.filter("_edges", lambda e: e < v))).drop("_edges")
    counted = rows.groupBy(*groups, "_b", value).agg(F.count(F.lit(1)).alias("_c"))
    per_bucket = counted.groupBy(*groups, "_b").agg(F.sum("_c").alias("_in"))
    running = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_before", F.sum("_in").over(running) - F.col("_in"))
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1

    def holds(pos: F.Column) -> F.Column:
        return (F.col("_before") < pos) & (pos <= F.col("_before") + F.col("_in"))

    targets = (
        per_bucket.join(stats.select(*groups, "n"), groups)
        .where(holds(lo_pos) | holds(hi_pos))
        .select(*groups, "_b", "_before", "n")
    )
    band = counted.join(targets, [*groups, "_b"])
    within = Window.partitionBy(*groups, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    band = band.withColumn("_pos", F.col("_before") + F.sum("_c").over(within))
    middle = band.groupBy(*groups).agg(
        F.min(F.when(F.col("_pos") >= lo_pos, v)).alias("_lo"),
        F.min(F.when(F.col("_pos") >= hi_pos, v)).alias("_hi"),
    )
    out = stats.drop("_edges").join(middle, groups)
    return out.withColumn("median", ((F.col("_lo") + F.col("_hi")) / 2).cast("double")).drop("_lo", "_hi")


def consensus_forecast(dashboard: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Median crude output per round, country and year over all final workbooks of the round."""
    finals = final_workbooks(workbooks).select("workbook_id", "forecast_round")
    rows = dashboard.join(finals, "workbook_id", "inner").select(
        "forecast_round", "country", "year", "crude_steel_tons_thousands"
    )
    med = exact_median(rows, ["forecast_round", "country", "year"], "crude_steel_tons_thousands")
    return med.select(
        "forecast_round", "country", "year", F.col("n").cast("bigint").alias("workbooks"), "median", "low", "high"
    )


def furnace_mix_by_region(current_rows: DataFrame) -> DataFrame:
    """Electric-arc share of crude output per round, scenario, region and year."""
    agg = (
        current_rows.where(F.col("eaf_production").isNotNull())
        .groupBy("forecast_round", "scenario", "region", "year")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            F.sum("crude_steel_tons_thousands").cast(SUM_DEC).alias("crude"),
            F.sum("eaf_production").cast(SUM_DEC).alias("eaf"),
        )
    )
    return agg.withColumn("eaf_share", ratio(F.col("eaf"), F.col("crude")))


def global_material_demand(current_rows: DataFrame) -> DataFrame:
    """World raw-material demand per round, scenario and year."""
    return current_rows.groupBy("forecast_round", "scenario", "year").agg(
        F.count(F.lit(1)).alias("countries"),
        F.count("iron_ore_demand_thousands_tons").alias("with_demand"),
        F.sum("iron_ore_demand_thousands_tons").cast(SUM_DEC).alias("iron_ore"),
        F.sum("coking_coal_demand_thousands_tons").cast(SUM_DEC).alias("coking_coal"),
        F.sum("scrap_demand_thousands_tons").cast(SUM_DEC).alias("scrap"),
    )


def export_dashboard_by_round(current_rows: DataFrame, path: str) -> DataFrame:
    """Write the current dashboards as one folder per round and scenario, replacing only those.

    Dynamic partition overwrite replaces the partitions present in this run and leaves other stored
    partitions as they were. Returns the rows written per partition.
    """
    (
        current_rows.hint("rebalance", "forecast_round", "scenario")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("forecast_round", "scenario")
        .parquet(path)
    )
    return current_rows.groupBy("forecast_round", "scenario").agg(F.count(F.lit(1)).alias("rows"))


def approx_series_counts(indicators: DataFrame, workbooks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series and countries per forecast round (HyperLogLog++ sketches)."""
    rows = indicators.join(workbooks.select("workbook_id", "forecast_round"), "workbook_id", "inner")
    return rows.groupBy("forecast_round").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("country", "indicator", "sector"), rsd).cast("double").alias("series_estimate"),
        F.approx_count_distinct("country", rsd).cast("double").alias("country_estimate"),
    )


def approx_growth_quantiles(dashboard: DataFrame, workbooks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of growth per region and year (final workbooks)."""
    finals = final_workbooks(workbooks).select("workbook_id")
    rows = dashboard.where(F.col("yoy_growth_rate").isNotNull()).join(finals, "workbook_id", "left_semi")
    q = F.percentile_approx("yoy_growth_rate", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("region", "year").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("region", "year", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])
