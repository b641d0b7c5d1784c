"""Streaming jobs that keep the forecast tables current while sheet rows are still arriving.

Sources are folders that deliveries land in, read with the declared schemas in arrival order.
Progress lives in each query's checkpoint folder, so a stopped job restarts where it left off, and
every batch writes idempotently (a replayed batch rewrites exactly what it wrote before).

The earliest delivered copy of a sheet row is the one that counts. Each batch keeps the earliest
copy of every sheet row it holds and drops rows whose key an earlier batch already saw; seen keys
are kept beside the output, partitioned by workbook block and batch, so a batch only reads the
blocks it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ferroflow.config import DEFAULT, SHEET_YEARS, Settings
from ferroflow.operators import first_copies
from ferroflow.operators.reshape import PACKED_COL, pack_years
from ferroflow.plans import sheets
from ferroflow.plans.forecast import (
    KEY,
    ForecastModel,
    clean_indicator_rows,
    crude_forecast,
    indicator_rows,
    keep_indicator_rows,
)
from ferroflow.sources.store import (
    BUCKET_COL,
    DEFAULT_BLOCK,
    block_range,
    in_blocks,
    read_stored,
    table_exists,
    upsert_rows,
    write_table,
)
from ferroflow.sources.tables import SCHEMAS

SHEET_KEY = ["workbook_id", "row_no"]

def read_deliveries(spark: SparkSession, name: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of one delivered table's landing folder with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer, trigger_once: bool):
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")).start()


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists (partition-overwrite writes leave no success marker at its root)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


SEEN_SCHEMA = f"workbook_id bigint, row_no int, {BUCKET_COL} bigint, batch_id int"


def _write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write one batch's rows, replacing only the partitions this batch writes."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def new_sheet_rows(batch: DataFrame, seen: str, batch_id: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Earliest copy of each sheet row in ``batch`` that no earlier batch has seen.

    Records this batch's keys under ``seen`` and returns the rows, persisted until the caller releases them.
    """
    spark = batch.sparkSession
    rows = first_copies(batch)
    blocks = block_range(batch, block)
    if blocks and _exists(spark, seen):
        earlier = in_blocks(spark.read.schema(SEEN_SCHEMA).parquet(seen), blocks).where(F.col("batch_id") < batch_id)
        rows = rows.join(earlier.select(*SHEET_KEY), SHEET_KEY, "left_anti")
    rows = rows.persist()
    keys = rows.select(*SHEET_KEY, _block(block=block).alias(BUCKET_COL), F.lit(batch_id).alias("batch_id"))
    _write_batch(keys, seen, [BUCKET_COL, "batch_id"])
    return rows


def stream_clean_indicators(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    settings: Settings = DEFAULT,
    files_per_batch: int | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Clean indicator-sheet rows as they land and append them to the series table at ``output``.

    Each batch's cleaned rows go to their own ``batch_id`` partition; read the table with
    ``read_stream_output``.
    """
    src = indicator_rows(read_deliveries(spark, "indicator_sheet", landing, files_per_batch), settings)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = new_sheet_rows(batch, f"{checkpoint}/seen", batch_id)
        cleaned = clean_indicator_rows(keep_indicator_rows(rows), settings).withColumn("batch_id", F.lit(batch_id))
        _write_batch(cleaned, output, ["batch_id"])
        rows.unpersist()

    writer = src.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _start(writer, trigger_once)


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch_id")


def stream_cell_quality(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger_once: bool = True,
    block: int = DEFAULT_BLOCK,
) -> StreamingQuery:
    """Keep per-workbook, per-year counts of cell kinds current in the stored ``cell_quality`` table.

    Each batch stores the counts of its new sheet rows as a delta partition, then recomputes the
    totals of the workbooks it touched from their deltas and replaces those rows in place.
    """
    src = read_deliveries(spark, "indicator_sheet", landing, files_per_batch)
    deltas = f"{checkpoint}/deltas"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = new_sheet_rows(batch, f"{checkpoint}/seen", batch_id, block)
        counts = sheets.cell_quality_profile(sheets.classify_rows(rows))
        counts = counts.withColumns(
            {BUCKET_COL: F.floor(F.col("workbook_id") / F.lit(block)), "batch_id": F.lit(batch_id)}
        )
        _write_batch(counts, deltas, [BUCKET_COL, "batch_id"])
        touched = rows.select("workbook_id").distinct()
        blocks = block_range(touched, block)
        if blocks:
            history = in_blocks(session.read.schema(counts.schema).parquet(deltas), blocks)
            history = history.where(F.col("batch_id") <= batch_id).join(touched, "workbook_id", "left_semi")
            names = ["cells", *sheets.KINDS]
            totals = history.groupBy("workbook_id", "year").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
            upsert_rows(
                session, totals, root, "marts", "cell_quality", ["workbook_id"], f"{checkpoint}/staging/{batch_id}",
                replaced=touched, block=block,
            )
        rows.unpersist()

    writer = src.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _start(writer, trigger_once)


DASHBOARD_INPUTS = ("indicator_sheet", "parameter_sheet", "steel_overrides")
# Names the table that a row of several was delivered for.
TABLE_COL = "_table"


def _block(col: str = "workbook_id", block: int = DEFAULT_BLOCK):
    return F.floor(F.col(col) / F.lit(block)).cast("bigint")


def _packed_sheet(rows: DataFrame) -> DataFrame:
    """What the dashboard needs of sheet rows, with all year cells in one text."""
    return rows.select("workbook_id", "row_no", "location", "indicator", pack_years(rows, SHEET_YEARS).alias(PACKED_COL), "loaded_at")


def keep_batch(rows: DataFrame, bronze: str, batch_id: int, block: int = DEFAULT_BLOCK, by: tuple[str, ...] = ()) -> None:
    """Append one batch's delivered rows to a bronze store partitioned by workbook block and batch, and by ``by`` first."""
    out = rows.withColumns({BUCKET_COL: _block(block=block), "batch_id": F.lit(batch_id)})
    _write_batch(out, bronze, [*by, BUCKET_COL, "batch_id"])


def read_blocks(spark: SparkSession, bronze: str, schema: str, blocks: tuple[int, int], upto_batch: int) -> DataFrame:
    """Rows kept so far from the first to the last of the given workbook blocks."""
    if not _exists(spark, bronze):
        return spark.createDataFrame([], schema)
    rows = in_blocks(spark.read.schema(f"{schema}, {BUCKET_COL} bigint, batch_id int").parquet(bronze), blocks)
    return rows.where(F.col("batch_id") <= upto_batch).drop(BUCKET_COL, "batch_id")


def stream_dashboard_refresh(
    spark: SparkSession,
    landings: dict[str, str],
    root: str,
    checkpoint: str,
    settings: Settings = DEFAULT,
    files_per_batch: int | None = None,
    trigger_once: bool = True,
    block: int = DEFAULT_BLOCK,
) -> StreamingQuery:
    """Keep the stored dashboard current: each batch recomputes the workbooks it touched.

    ``landings`` maps ``indicator_sheet``, ``parameter_sheet`` and ``steel_overrides`` to their
    landing folders, read as one tagged stream so batches are applied in order. Each batch's rows
    are kept in a bronze store partitioned by workbook block; a touched workbook is recomputed from
    everything kept for its block so far, so rows arriving late for a workbook already shown are
    folded in, and a batch reads only the blocks it touches. The batch itself is read once, into that
    store; its workbooks and their rows are then taken from there.
    """
    landed = {n: read_deliveries(spark, n, landings[n], files_per_batch) for n in DASHBOARD_INPUTS}
    landed["indicator_sheet"] = _packed_sheet(landed["indicator_sheet"])
    tagged = [rows.withColumn(TABLE_COL, F.lit(name)) for name, rows in landed.items()]
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    bronze = f"{checkpoint}/bronze"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keep_batch(batch, bronze, batch_id, block, (TABLE_COL,))
        schema = StructType([*batch.schema.fields, StructField(BUCKET_COL, LongType()), StructField("batch_id", IntegerType())])
        kept = session.read.schema(schema).parquet(bronze)
        touched = kept.where(F.col("batch_id") == batch_id).select("workbook_id").distinct()
        blocks = block_range(touched, block)
        if blocks:
            rows = in_blocks(kept, blocks).where(F.col("batch_id") <= batch_id)
            inputs = [rows.where(F.col(TABLE_COL) == n).select(*landed[n].columns) for n in DASHBOARD_INPUTS]
            model = ForecastModel(*inputs, settings).for_workbooks(touched)
            model = model.with_tables(sheet_rows=first_copies(model.indicator_sheet))
            upsert_rows(
                session, model.steel_dashboard, root, "marts", "steel_dashboard", ["workbook_id"],
                f"{checkpoint}/staging/{batch_id}", replaced=touched, block=block,
            )

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _start(writer, trigger_once)


def _null_safe_semi(df: DataFrame, keys: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in KEY:
        cond = cond & df[k].eqNullSafe(keys[k])
    return df.join(keys, cond, "left_semi")


def stream_override_apply(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    settings: Settings = DEFAULT,
    files_per_batch: int | None = None,
    trigger_once: bool = True,
    block: int = DEFAULT_BLOCK,
) -> StreamingQuery:
    """Apply analyst overrides to the stored crude forecast as they are entered.

    Modeled and fallback tiers come from the stored gold tables. The stored crude forecast starts
    as their merge; each batch keeps its override rows in a bronze store partitioned by workbook
    block, recomputes the keys it touches from every override kept for those keys, and replaces
    just those keys' rows. A batch reads only from the first to the last workbook block it touches, so all
    stored tables must have blocks of the same size ``block``.
    """
    tiers = ("modeled_forecast", "fallback_forecast")
    if not table_exists(spark, root, "gold", "crude_forecast"):
        empty = spark.createDataFrame([], SCHEMAS["steel_overrides"]).select(*KEY, "crude_steel_tons_thousands")
        crude = crude_forecast(empty, *[read_stored(spark, root, "gold", n) for n in tiers], settings)
        write_table(crude, root, "gold", "crude_forecast", block)
    entered = read_deliveries(spark, "steel_overrides", landing, files_per_batch)
    bronze = f"{checkpoint}/bronze/steel_overrides"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keep_batch(batch, bronze, batch_id, block)
        keys = batch.select(*KEY).distinct().persist()
        blocks = block_range(keys, block)
        if blocks:
            kept = read_blocks(session, bronze, SCHEMAS["steel_overrides"], blocks, batch_id)
            manual = _null_safe_semi(kept.dropDuplicates(), keys).where(F.col("crude_steel_tons_thousands").isNotNull())
            below = [_null_safe_semi(read_stored(session, root, "gold", n, blocks=blocks), keys) for n in tiers]
            rows = crude_forecast(manual.select(*KEY, "crude_steel_tons_thousands"), *below, settings)
            upsert_rows(
                session, rows, root, "gold", "crude_forecast", KEY, f"{checkpoint}/staging/{batch_id}",
                replaced=keys, block=block,
            )
        keys.unpersist()

    writer = entered.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _start(writer, trigger_once)
