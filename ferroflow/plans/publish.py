"""Storing the nine forecast tables: a full publish, a read-back check, and an incremental refresh.

A publish stores the layers in order and builds each layer from the stored layer below it, as a
warehouse build would. That also cuts the lineage: no table is recomputed from the raw sheets more
than once, and a lost executor only re-runs the current layer.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferroflow.config import DEFAULT, Settings
from ferroflow.operators import by_workbook, first_copies_in_place
from ferroflow.plans.forecast import (
    KEY,
    ForecastModel,
    clean_parameters,
    crude_forecast,
    dashboard,
    dashboard_groups,
    furnace_split,
    indicator_rows,
    modeled_from_sheet_rows,
    parameter_quarantine,
)
from ferroflow.plans.inputs import Inputs
from ferroflow.session import joins_where_rows_are
from ferroflow.sources.store import (
    block_range,
    new_scratch,
    read_state,
    read_stored,
    shared_root,
    table_exists,
    upsert_rows,
    workbook_group,
    write_state,
    write_table,
)

LAYERS = {
    "clean_indicators": "silver",
    "clean_parameters": "silver",
    "clean_eaf_ratios": "silver",
    "modeled_forecast": "gold",
    "fallback_forecast": "gold",
    "crude_forecast": "gold",
    "furnace_split": "gold",
    "raw_material_demand": "gold",
    "steel_dashboard": "marts",
}
QUARANTINES = {"parameter_quarantine": "silver", "dashboard_quarantine": "marts"}
# Working tables stored on the way: the earliest copy of every sheet row, which both the indicator
# and the furnace-share tables are built from, so the sheet is de-duplicated once per publish.
# They hold the workbooks of one run only, and nothing reads them after it.
WORKING = {"sheet_rows": "working"}
# Build order: each step only reads tables stored by earlier steps.
STEPS = (
    ("sheet_rows",),
    ("clean_indicators", "clean_parameters", "clean_eaf_ratios", "parameter_quarantine"),
    ("modeled_forecast", "fallback_forecast"),
    ("crude_forecast",),
    ("furnace_split", "steel_dashboard", "dashboard_quarantine"),
    ("raw_material_demand",),
)
SUMMARY_SCHEMA = "layer string, table_name string, rows bigint"


def _layer(name: str) -> str:
    return LAYERS.get(name) or QUARANTINES.get(name) or WORKING[name]


def _to_store(model: ForecastModel, name: str) -> DataFrame:
    """The rows of a table, each task holding only few workbook blocks of them, so that they are stored where they are.

    Tables read back from files have lost their order in the eyes of a join or window. So rows that must meet are
    dealt out once, by neighbouring workbooks, and stay there until they are written.
    """
    settings = model.settings
    if name == "sheet_rows":
        return first_copies_in_place(indicator_rows(model.indicator_sheet, settings), workbook_group())
    if name == "clean_parameters":
        return clean_parameters(by_workbook(model.parameter_sheet), settings)
    if name == "parameter_quarantine":
        return parameter_quarantine(by_workbook(model.parameter_sheet))
    if name == "modeled_forecast":
        return modeled_from_sheet_rows(model.sheet_rows, model.clean_parameters, settings, workbook_group())
    if name == "crude_forecast":
        return crude_forecast(model.manual_tier, model.modeled_forecast, model.fallback_forecast, settings, by_workbook)
    if name == "furnace_split":
        return furnace_split(model.crude_forecast, model.clean_eaf_ratios, workbook_group())
    if name in ("steel_dashboard", "dashboard_quarantine"):
        groups = dashboard_groups(model.crude_forecast, model.clean_eaf_ratios, settings, by_workbook)
        if name == "steel_dashboard":
            return dashboard(groups, model.regions, settings)
        return model.with_tables(dashboard_groups=groups).dashboard_quarantine
    # Each row of the others comes from one stored row, so they are as gathered as those.
    return getattr(model, name)


def store_layers(model: ForecastModel, root: str) -> dict[str, int]:
    """Store all tables under ``root``, each built from those stored before; returns the rows written to each."""
    spark, written = model.spark, {}
    schemas = {n: getattr(model, n).schema for n in (*LAYERS, *QUARANTINES, *WORKING)}
    for step in STEPS:
        for name in step:
            seen = Observation()
            with joins_where_rows_are(spark):
                write_table(_to_store(model, name), root, _layer(name), name, written=seen, gathered=True)
            written[name] = seen.get["rows"]
        model = model.with_tables(**{n: read_stored(spark, root, _layer(n), n, schemas[n]) for n in step})
    return written


def publish_forecast_tables(model: ForecastModel, root: str) -> DataFrame:
    """Store all nine tables and both quarantines under ``root``, replacing them in full.

    Returns one row per stored model table with its layer and stored row count.
    """
    store_layers(model, root)
    rows = [(layer, n, read_stored(model.spark, root, layer, n, getattr(model, n).schema).count()) for n, layer in LAYERS.items()]
    return model.spark.createDataFrame(rows, SUMMARY_SCHEMA)


def store_root(spark: SparkSession, folder: str) -> str:
    """Where the tables built from a data folder are stored: the same place in every session.

    It lies in the cluster's shared folder and is named after the data folder, with a digest of its whole path.
    """
    path = folder.rstrip("/")
    return f"{shared_root(spark)}/forecast_store/{path.rsplit('/', 1)[-1]}-{sha256(path.encode()).hexdigest()[:12]}"


def publish_forecast_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_forecast_tables(Inputs(spark, folder).model(), store_root(spark, folder))


def stored_equals(expected: DataFrame, stored: DataFrame) -> bool:
    """Multiset equality of rows together with equal column names and types."""
    same_schema = [(f.name, f.dataType) for f in expected.schema] == [(f.name, f.dataType) for f in stored.schema]
    if not same_schema:
        return False
    # Both sides meet in one grouping (NULL-safe), where equal rows must cancel out. Each is computed and shuffled once.
    both = expected.withColumn("_side", F.lit(1)).union(stored.withColumn("_side", F.lit(-1)))
    left = both.groupBy(*expected.columns).agg(F.sum("_side").alias("_left")).where(F.col("_left") != 0)
    return left.agg(F.count(F.lit(1))).first()[0] == 0


def publish_roundtrip(model: ForecastModel, root: str) -> DataFrame:
    """Publish into ``root`` and compare every stored table with its query's own rows.

    ``rows_written`` is counted on the way into the files, ``rows_read`` when they are read back. Tables are compared
    in build order. One found equal takes the place of its query in those built from it, so nothing is computed
    from the sheets again; one that differs does not, so later tables are still compared with the right rows.
    """
    spark = model.spark
    written = store_layers(model, root)
    found = {}
    for step in STEPS:
        equal = {}
        for name in step:
            expected = getattr(model, name)
            stored = read_stored(spark, root, _layer(name), name, expected.schema)
            same = stored_equals(expected, stored)
            found[name] = (name, written[name], stored.count(), same)
            if same:
                equal[name] = stored
        model = model.with_tables(**equal)
    out = [found[name] for name in LAYERS]
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint, same boolean")


def publish_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_roundtrip(Inputs(spark, folder).model(), new_scratch(spark, "roundtrip"))


def delivery_times(model: ForecastModel) -> DataFrame:
    """``(workbook_id, t)`` for every delivered sheet, parameter and override row."""
    return (
        model.indicator_sheet.select("workbook_id", F.col("loaded_at").alias("t"))
        .unionByName(model.parameter_sheet.select("workbook_id", F.col("loaded_at").alias("t")))
        .unionByName(model.overrides.select("workbook_id", F.col("entered_at").alias("t")))
    )


def _stored_part(part: ForecastModel, root: str, name: str, workbooks: DataFrame) -> DataFrame:
    """The stored rows of a few workbooks; only the blocks that hold them are read."""
    rows = read_stored(part.spark, root, _layer(name), name, getattr(part, name).schema, block_range(workbooks))
    return rows.join(F.broadcast(workbooks), "workbook_id", "left_semi")


def refresh_changed_workbooks(model: ForecastModel, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Re-run the nine tables only for workbooks with rows delivered since the stored watermark.

    Without a stored watermark this is a full publish. Otherwise each table keeps the rows of other
    workbooks and gets the changed workbooks' rows replaced (see ``upsert_rows``); the watermark
    moves only after every table is replaced. A stop at any point followed by a rerun, or two runs
    in a row, leaves the same tables. Returns the stored dashboard.
    """
    spark = model.spark
    state_path = f"{root}/_state/watermark"
    times = delivery_times(model)
    # The watermark is kept as text in the session time zone, so it round-trips exactly.
    newest = times.agg(F.max("t").cast("string").alias("t")).first()["t"]
    state = read_state(spark, state_path)
    complete = all(table_exists(spark, root, LAYERS[n], n) for n in LAYERS)
    if state is None or not complete:
        publish_forecast_tables(model, root)
    else:
        mark = F.lit(state["watermark"]).cast("timestamp")
        changed = times.where(F.col("t") > mark).select("workbook_id").distinct()
        # Pin the changed set once, in the shared checkpoint folder, so every table sees the same one.
        shared_root(spark)
        changed = changed.checkpoint(eager=True)
        part = model.for_workbooks(changed)
        run = f"{root}/_staging/" + "".join(ch for ch in state["watermark"] if ch.isalnum())
        for step in STEPS:
            stored = {}
            for name in step:
                rows = _to_store(part, name)
                with joins_where_rows_are(spark):
                    if name in WORKING:
                        write_table(rows, root, _layer(name), name, gathered=True)
                    else:
                        upsert_rows(
                            spark, rows, root, _layer(name), name, ["workbook_id"],
                            f"{run}/{name}", replaced=changed, gathered=True,
                        )
                # The next tables start from the rows just stored, not from the raw sheets again.
                stored[name] = _stored_part(part, root, name, changed)
            part = part.with_tables(**stored)
    if newest is not None:
        write_state(spark, state_path, {"watermark": newest})
    return read_stored(spark, root, "marts", "steel_dashboard", model.steel_dashboard.schema)


__all__ = [
    "KEY",
    "LAYERS",
    "publish_forecast_tables",
    "publish_forecast_tables_job",
    "publish_roundtrip",
    "publish_roundtrip_job",
    "refresh_changed_workbooks",
    "stored_equals",
    "store_root",
]
