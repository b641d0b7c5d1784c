"""Reported steel output: latest values, revisions, growth, regressions and forecast accuracy.

The history table is a reference log of about one row per country, year and report; it does not
grow with the number of workbooks. Joins against it are equi-joins on country and year, which
Spark turns into broadcast joins from measured size and whose skew adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferroflow import config as C
from ferroflow.config import DEC
from ferroflow.operators import latest_per_key
from ferroflow.operators.series import change, growth, previous, ratio

DAY_MICROS = 86400 * 1_000_000


def _reports(history: DataFrame) -> DataFrame:
    """Distinct reports with the country trimmed of spaces."""
    return history.dropDuplicates().withColumn("country", F.trim("country"))


def _report_stats(history: DataFrame) -> DataFrame:
    value = F.col("crude_steel_kt")
    known = F.when(value.isNotNull(), F.struct("reported_at", value.alias("v")))
    return _reports(history).groupBy("country", "year").agg(
        F.max(known).alias("latest"),
        F.min(known).alias("first"),
        F.count(F.lit(1)).alias("reports"),
        F.count(value).alias("valued"),
        F.count_distinct(value).alias("values"),
    )


def latest_history(history: DataFrame) -> DataFrame:
    """Latest non-NULL reported output per country and year (equal times: larger value)."""
    stats = _report_stats(history).where(F.col("latest").isNotNull())
    return stats.select(
        "country", "year",
        F.col("latest.v").alias("crude_steel_kt"),
        F.col("latest.reported_at").alias("reported_at"),
        "reports",
        (F.col("values") > 1).alias("revised"),
    )


def history_revisions(history: DataFrame) -> DataFrame:
    """Change between the first and latest non-NULL report of each country and year."""
    stats = _report_stats(history).where(F.col("valued") >= 2)
    first, latest = F.col("first.v"), F.col("latest.v")
    revision = (latest - first).try_cast(DEC)
    days = F.floor((F.unix_micros("latest.reported_at") - F.unix_micros("first.reported_at")) / F.lit(DAY_MICROS))
    return stats.select(
        "country", "year",
        first.alias("first_value"), latest.alias("latest_value"),
        revision.alias("revision"), ratio(revision, first).alias("revision_rate"),
        days.cast("int").alias("days"),
    )


def history_growth(latest: DataFrame) -> DataFrame:
    """Year-on-year change and growth of the latest reported output per country."""
    prev = previous("crude_steel_kt", ["country"], "year")
    rows = latest.withColumn("_prev", prev)
    return rows.select(
        "country", "year", "crude_steel_kt",
        change("crude_steel_kt", F.col("_prev")).alias("change"),
        growth("crude_steel_kt", F.col("_prev")).alias("growth"),
    )


def fit_indicator_regressions(indicators: DataFrame, latest: DataFrame, min_points: int = 3) -> DataFrame:
    """Least-squares line and Pearson correlation from each series' values to reported output.

    Each sheet row is a series; its points are its years with a reported value for the same
    country and year. The moments are partial aggregates, so a series never has to be gathered.
    """
    reported = latest.select("country", "year", F.col("crude_steel_kt").alias("reported"))
    return fit_lines(indicators.join(reported, ["country", "year"], "inner"), min_points)


def fit_lines(rows: DataFrame, min_points: int = 3) -> DataFrame:
    """The fits of :func:`fit_indicator_regressions` for indicator rows that carry the output ``reported`` for their year."""
    x, y = F.col("value").cast("double").alias("x"), F.col("reported").cast("double").alias("y")
    points = rows.select("workbook_id", "row_no", "country", "indicator", "sector", x, y)
    # Country, indicator and sector belong to the sheet row, so grouping by them changes no group.
    agg = points.groupBy("workbook_id", "row_no", "country", "indicator", "sector").agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    # Guarded moments instead of corr(): a series without variance has no line, not an error.
    ok = (F.col("points") >= min_points) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    slope = F.col("_cxy") / F.col("_vx")
    return agg.select(
        "workbook_id", "row_no", "country", "indicator", "sector", "points",
        F.when(ok, F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def best_fits(fits: DataFrame, min_points: int = 5) -> DataFrame:
    """Per workbook and country, the fit of the best-correlated series (ties: lower row)."""
    usable = fits.where(F.col("correlation").isNotNull() & (F.col("points") >= min_points))
    return latest_per_key(
        usable.select("workbook_id", "country", "row_no", "indicator", "correlation", "slope", "intercept", "points"),
        ["workbook_id", "country"],
        [F.col("correlation"), -F.col("row_no")],
    )


def select_best_indicator(fits: DataFrame, min_points: int = 5, threshold: float = 0.7) -> DataFrame:
    """Per workbook and country, the best-correlated series as a parameter row (ties: lower row)."""
    best = best_fits(fits, min_points)
    return best.select(
        "workbook_id", "country", "row_no",
        F.col("indicator").alias("indicator_used"),
        F.col("correlation").alias("best_correlation"),
        "slope", "intercept",
        F.when(F.col("correlation") >= threshold, F.lit(C.MODEL_ROUTE)).otherwise(F.lit(C.FALLBACK_ROUTE)).alias(
            "primary_indicator"
        ),
    )


def parameter_drift(parameters: DataFrame, best: DataFrame) -> DataFrame:
    """Typed parameters against those refitted from the workbook's own series and reported output."""
    single = (
        parameters.where(F.col("country").isNotNull())
        .groupBy("workbook_id", "country")
        .agg(F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*[
            "indicator_used", "corr", "slope", "intercept", "primary_indicator"
        ])).alias("p"))
        .where(F.col("_n") == 1)
    )
    joined = single.join(best, ["workbook_id", "country"], "inner")
    stated_corr = F.col("p.corr").cast("double")
    return joined.select(
        "workbook_id", "country",
        F.coalesce(F.col("p.indicator_used") == F.col("indicator_used"), F.lit(False)).alias("same_indicator"),
        stated_corr.alias("stated_corr"),
        F.col("p.slope").cast("double").alias("stated_slope"),
        F.col("p.intercept").cast("double").alias("stated_intercept"),
        F.col("best_correlation").alias("fitted_corr"),
        F.col("slope").alias("fitted_slope"),
        F.col("intercept").alias("fitted_intercept"),
        (F.col("best_correlation") - stated_corr).alias("corr_gap"),
        (F.col("p.primary_indicator") != F.col("primary_indicator")).alias("routing_changed"),
    )


def forecast_vs_actual(dashboard: DataFrame, latest: DataFrame) -> DataFrame:
    """Each dashboard forecast for an already reported year against the latest reported output."""
    actual = latest.select("country", "year", F.col("crude_steel_kt").alias("actual"))
    joined = dashboard.join(actual, ["country", "year"], "inner")
    error = (F.col("crude_steel_tons_thousands") - F.col("actual")).try_cast(DEC)
    return joined.select(
        "workbook_id", "country", "year", "forecast_method",
        F.col("crude_steel_tons_thousands").alias("forecast"), "actual",
        error.alias("error"), ratio(error, F.col("actual")).alias("pct_error"),
    )


def forecast_backtest(dashboard: DataFrame, latest: DataFrame) -> DataFrame:
    """Bias, mean absolute error and mean absolute percentage error per workbook and method."""
    pairs = forecast_vs_actual(dashboard, latest)
    err = F.col("error").cast("double")
    ape = F.when(F.col("actual") > 0, F.abs(err) / F.col("actual").cast("double"))
    return pairs.groupBy("workbook_id", "forecast_method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err).alias("bias"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(ape).alias("mape"),
    )


def round_accuracy(current_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Accuracy of each round's current forecasts for years already reported, per scenario.

    ``current_rows`` are dashboard rows labelled with round and scenario; each is paired with the
    latest reported output of its country and year. Errors are forecast minus reported.
    """
    actual = latest.select("country", "year", F.col("crude_steel_kt").alias("actual"))
    pairs = current_rows.join(actual, ["country", "year"], "inner")
    err = (F.col("crude_steel_tons_thousands") - F.col("actual")).cast("double")
    ape = F.when(F.col("actual") > 0, F.abs(err) / F.col("actual").cast("double"))
    return pairs.groupBy("forecast_round", "scenario").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("country").alias("countries"),
        F.avg(err).alias("bias"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(ape).alias("mape"),
    )


def output_as_known(history: DataFrame) -> DataFrame:
    """What was known of each country and year, and when: one row per report with a value, valid from just after
    ``since`` up to and including ``until`` (NULL: still). Of reports made at one time the larger value counts."""
    reports = (
        _reports(history)
        .where(F.col("crude_steel_kt").isNotNull())
        .groupBy("country", "year", F.col("reported_at").alias("since"))
        .agg(F.max("crude_steel_kt").alias("reported"))
    )
    return reports.withColumn("until", F.lead("since").over(Window.partitionBy("country", "year").orderBy("since")))


def walk_forward_forecast(indicators: DataFrame, workbooks: DataFrame, history: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Forecasts of models that saw only output reported before their workbook's upload, beside what was reported later.

    Each series is fitted to the output known at the upload, and the best one per country forecasts every year not
    yet known then. Later reports appear in ``actual`` alone. The history is a small table, so its join on country, year
    and time is broadcast from measured size; indicator rows are matched once and serve both fits and forecasts.
    """
    known = output_as_known(history).alias("k")
    rows = indicators.join(workbooks.select("workbook_id", "uploaded_at"), "workbook_id").alias("i")
    standing = (F.col("k.since") < F.col("i.uploaded_at")) & (F.col("k.until").isNull() | (F.col("k.until") >= F.col("i.uploaded_at")))
    same = (F.col("i.country") == F.col("k.country")) & (F.col("i.year") == F.col("k.year"))
    rows = rows.join(known, same & standing, "left").select("i.*", "k.reported")
    best = best_fits(fit_lines(rows.where(F.col("reported").isNotNull()))).where(F.col("correlation") >= threshold)
    chosen = best.select("workbook_id", "row_no", "points", "correlation", "slope", "intercept")
    actual = latest_history(history).select("country", "year", F.col("crude_steel_kt").alias("actual"))
    ahead = rows.where(F.col("reported").isNull()).join(chosen, ["workbook_id", "row_no"]).join(actual, ["country", "year"], "left")
    forecast = F.col("slope") * F.col("value").cast("double") + F.col("intercept")
    return ahead.select("workbook_id", "country", "year", "row_no", "indicator", "points", "correlation", forecast.alias("forecast"), "actual")


def accuracy_by_horizon(pairs: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Errors of forecasts paired with reported output, by years from the upload's calendar year to the forecast's."""
    rows = pairs.join(workbooks.select("workbook_id", "uploaded_at"), "workbook_id")
    error = (F.col("forecast") - F.col("actual")).cast("double")
    return rows.groupBy((F.col("year") - F.year("uploaded_at")).alias("years_ahead")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("workbook_id").alias("workbooks"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(F.when(F.col("actual") > 0, F.abs(error) / F.col("actual").cast("double"))).alias("mape"),
    )


def furnace_share_backtest(dashboard: DataFrame, ratios: DataFrame, furnace_history: DataFrame) -> DataFrame:
    """How far each workbook's electric-arc shares lie from the reported ones, and how many years it had none for.

    Years without a share in the workbook count apart: the dashboard takes them as 0, which says nothing of the sheet.
    """
    total = F.col("bof_kt") + F.col("eaf_kt")
    share = F.when(total > 0, F.col("eaf_kt").cast("double") / total.cast("double"))
    reported = (
        furnace_history.select(F.trim("country").alias("country"), "year", "reported_at", share.alias("share"))
        .where(F.col("share").isNotNull())
        .groupBy("country", "year")
        .agg(F.max(F.struct("reported_at", "share"))["share"].alias("reported"))
    )
    stated = ratios.select("workbook_id", "country", "year", F.lit(True).alias("stated"))
    pairs = dashboard.select("workbook_id", "country", "year", "eaf_ratio").join(reported, ["country", "year"])
    # A dashboard key has one share row at most; keys with more are set aside before.
    pairs = pairs.join(stated, ["workbook_id", "country", "year"], "left")
    gap = F.when(F.col("stated"), F.col("eaf_ratio").cast("double") - F.col("reported"))
    return pairs.groupBy("workbook_id", "country").agg(
        F.count(F.lit(1)).alias("years"),
        F.count_if(F.col("stated").isNull()).alias("years_defaulted"),
        F.avg(gap).alias("bias"),
        F.avg(F.abs(gap)).alias("mae"),
    )
