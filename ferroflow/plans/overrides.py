"""Reports and variants over the analyst override log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferroflow.config import DEFAULT, Settings
from ferroflow.operators import latest_per_key
from ferroflow.plans.forecast import KEY, crude_forecast

OVERRIDE_COLUMNS = ["country", "year", "crude_steel_tons_thousands", "workbook_id", "entered_by", "entered_at"]


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """The latest entry per workbook, country and year; equal times go to the larger value.

    Keys are compared as typed and NULL parts group together. A latest entry without a value is
    kept as it is: it means the analyst withdrew the override.
    """
    rows = overrides.dropDuplicates()
    latest = latest_per_key(
        rows, KEY, [F.col("entered_at"), F.col("crude_steel_tons_thousands"), F.col("entered_by")]
    )
    return latest.select(*OVERRIDE_COLUMNS)


def override_conflicts(overrides: DataFrame) -> DataFrame:
    """Keys with more than one distinct override row holding a value."""
    rows = overrides.dropDuplicates().where(F.col("crude_steel_tons_thousands").isNotNull())
    value = F.col("crude_steel_tons_thousands")
    return (
        rows.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct(value).alias("values"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.min("entered_at").alias("first_entered_at"),
            F.max("entered_at").alias("last_entered_at"),
        )
        .where(F.col("entries") > 1)
    )


def crude_forecast_latest_overrides(
    overrides: DataFrame, modeled: DataFrame, fallback: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Crude forecast in which only each key's latest override entry counts."""
    manual = latest_overrides(overrides).where(F.col("crude_steel_tons_thousands").isNotNull())
    return crude_forecast(manual, modeled, fallback, settings)


def override_impact(crude: DataFrame, modeled: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per overridden key: the override values and the modeled or fallback rows they displaced."""
    value = F.col("crude_steel_tons_thousands")
    manual = (
        crude.where(F.col("method") == "manual_override")
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("overrides"), F.min(value).alias("override_low"), F.max(value).alias("override_high"))
    )
    model = modeled.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("replaced_modeled"), F.min(value).alias("model_low"), F.max(value).alias("model_high")
    )
    fall = fallback.groupBy(*KEY).agg(F.count(F.lit(1)).alias("replaced_fallback"))
    out = manual.join(model, KEY, "left").join(fall, KEY, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *KEY, "overrides", "override_low", "override_high",
        F.coalesce("replaced_modeled", zero).alias("replaced_modeled"),
        F.coalesce("replaced_fallback", zero).alias("replaced_fallback"),
        "model_low", "model_high",
    )


def override_audit(validated: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per analyst and forecast round: override entries, re-entered values and rejected entries.

    Reads the output of ``validate_overrides``; entries of unknown workbooks count under a NULL
    round. ``superseded`` entries were later re-entered for the same key; ``rejected`` entries have
    a validation problem.
    """
    rounds = workbooks.select("workbook_id", "forecast_round")
    rows = validated.join(rounds, "workbook_id", "left")
    return rows.groupBy("entered_by", "forecast_round").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("workbook_id").alias("workbooks"),
        F.count_if(F.col("superseded")).alias("superseded"),
        F.count_if(F.col("problem").isNotNull()).alias("rejected"),
        F.min("entered_at").alias("first_entered_at"),
        F.max("entered_at").alias("last_entered_at"),
    )
