"""Where jobs keep their tables: a shared folder with one sub-folder per layer and table.

The root is always an argument. ``shared_root`` finds the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) for jobs that need scratch or state space, or a folder in the warehouse
where that setting is absent.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

# Stored forecast tables are partitioned by blocks of consecutive workbook ids. Workbook ids grow
# with upload time, so an incremental run, which mostly sees new workbooks, rewrites few blocks
# instead of whole tables, and no table gets one folder per workbook. Correctness never depends on
# that ordering, only the amount rewritten does.
BUCKET_COL = "wb_block"
DEFAULT_BLOCK = 1000
# Storage-only marker: each rewritten block carries one marker row, so a block whose new content is
# empty still replaces the old one. Readers drop marker rows.
MARK_COL = "_block_marker"
# Smaller files than with the default codec: stored tables are read and copied more often than computed.
CODEC = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, the same in every session.

    It is the one named by ``spark.checkpoint.dir``, else what the session was told with
    ``setCheckpointDir``, else a folder in the warehouse, which then also takes checkpoints.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        current = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ferroflow"
        sc.setCheckpointDir(f"{current}/checkpoints")
    return current.rstrip("/")


def new_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_dir(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def with_bucket(df: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add the storage block of each row's workbook and an empty marker column."""
    return df.withColumns(
        {
            BUCKET_COL: F.floor(F.col("workbook_id") / F.lit(block)).cast("bigint"),
            MARK_COL: F.lit(None).cast("boolean"),
        }
    )


def workbook_group(groups: int = 20, block: int = DEFAULT_BLOCK) -> F.Column:
    """A number for each run of neighbouring workbooks, with ``groups`` runs to a storage block.

    Rows dealt out to tasks by it are stored in at most that many files a block, however many tasks there are.
    """
    return F.floor(F.col("workbook_id") / F.lit(max(1, block // groups))).cast("bigint")


def block_range(keys: DataFrame, block: int = DEFAULT_BLOCK) -> tuple[int, int] | None:
    """The first and last storage block of the workbooks in ``keys``, or None without any."""
    first, last = keys.agg(F.min("workbook_id"), F.max("workbook_id")).first()
    return None if first is None else (first // block, last // block)


def in_blocks(stored: DataFrame, blocks: tuple[int, int]) -> DataFrame:
    """Stored rows from the first to the last of ``blocks``; the folders of other blocks are not read."""
    return stored.where(F.col(BUCKET_COL).between(*blocks))


def write_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    block: int = DEFAULT_BLOCK,
    written: Observation | None = None,
    gathered: bool = False,
) -> str:
    """Store ``df`` in full, replacing earlier contents; partitioned by workbook block.

    ``written`` is given the number of ``rows`` that the writing tasks took in. A block swap that stopped earlier
    is forgotten first: its blocks are older than the new contents and must never be swapped in later.
    Rows that are already ``gathered``, each task holding few blocks, are written without another shuffle.
    """
    path = table_dir(root, layer, name)
    note = _pending_path(root, layer, name)
    if read_state(df.sparkSession, note):
        write_state(df.sparkSession, note, {"staging": None})
    blocked = "workbook_id" in df.columns
    # Large blocks are split and small ones merged, so a block gets few files whatever the shuffle.
    out = with_bucket(df, block) if blocked else df
    if blocked and not gathered:
        out = out.hint("rebalance", BUCKET_COL)
    if written is not None:
        out = out.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite").option("compression", CODEC)
    (writer.partitionBy(BUCKET_COL) if blocked else writer).parquet(path)
    return path


def replace_buckets(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Overwrite only the bucket partitions present in ``df``; others stay as they were."""
    path = table_dir(root, layer, name)
    (
        df.write.mode("overwrite")
        .option("compression", CODEC)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COL)
        .parquet(path)
    )
    return path


def stored_schema(schema: StructType) -> StructType:
    """Schema of a stored table: the rows' own columns plus the storage-only columns."""
    names = schema.fieldNames()
    extra = [StructField(MARK_COL, BooleanType()), StructField(BUCKET_COL, LongType())]
    if "workbook_id" not in names:
        return schema
    return StructType([f for f in schema.fields if f.name not in (MARK_COL, BUCKET_COL)] + extra)


def read_stored(
    spark: SparkSession,
    root: str,
    layer: str,
    name: str,
    schema: StructType | None = None,
    blocks: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a stored table back without its storage-only columns.

    Pass the rows' ``schema`` when known: it is then not inferred from the files, and a table that
    holds no rows still reads back as an empty table. With ``blocks`` only those from the first to the
    last are read.
    """
    path = table_dir(root, layer, name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(stored_schema(schema))
    df = reader.parquet(path)
    if blocks is not None:
        df = in_blocks(df, blocks)
    if MARK_COL in df.columns:
        df = df.where(F.col(MARK_COL).isNull()).drop(MARK_COL)
    return df.drop(BUCKET_COL) if BUCKET_COL in df.columns else df


def table_exists(spark: SparkSession, root: str, layer: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_dir(root, layer, name) + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    """Store a small job state (such as a watermark) as a one-row table, replacing the old one."""
    spark.createDataFrame([(json.dumps(state, default=str),)], "state string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)


def read_state(spark: SparkSession, path: str) -> dict | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    row = spark.read.parquet(path).first()
    return json.loads(row["state"]) if row else None


def _key_match(left: DataFrame, right: DataFrame, keys) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _pending_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/_pending/{layer}/{name}"


def finish_swap(spark: SparkSession, root: str, layer: str, name: str, schema: StructType) -> None:
    """Complete a replacement that stopped while blocks were being swapped in.

    Its new blocks are complete in the staging folder noted before the swap began, while the live table
    may lack some of them. Without such a note there is nothing to do.
    """
    note = _pending_path(root, layer, name)
    pending = (read_state(spark, note) or {}).get("staging")
    if pending:
        replace_buckets(spark.read.schema(stored_schema(schema)).parquet(pending), root, layer, name)
        write_state(spark, note, {"staging": None})


def upsert_rows(
    spark: SparkSession,
    new_rows: DataFrame,
    root: str,
    layer: str,
    name: str,
    keys,
    staging: str,
    replaced: DataFrame | None = None,
    block: int = DEFAULT_BLOCK,
    gathered: bool = False,
) -> None:
    """Replace the stored rows of the ``replaced`` keys (default: those in ``new_rows``).

    Keys match NULL-safely and must include ``workbook_id``. ``replaced`` is read several times, so pass it
    persisted or checkpointed if it is dear. Only the blocks holding those keys are read and rewritten: their new contents are first written in full to ``staging`` and then swapped in by
    dynamic partition overwrite, so the live table is never read and overwritten by one job.
    A swap deletes an old block before the new one is in place. So the staging folder is noted first, and
    the next replacement finishes a swap that stopped before it reads the live table. Running the same
    replacement again, after a stop at any point or not, leaves the same table. ``gathered`` is that of ``write_table``.
    """
    finish_swap(spark, root, layer, name, new_rows.schema)
    replaced = (replaced if replaced is not None else new_rows).select(*keys).distinct()
    # There are hundreds of stored rows to a workbook: its id is sent to them, so that they need no shuffle.
    gone = F.broadcast(replaced) if list(keys) == ["workbook_id"] else replaced
    fresh = with_bucket(new_rows, block)
    marks = (
        with_bucket(replaced.select("workbook_id"), block)
        .select(BUCKET_COL)
        .distinct()
        .withColumn(MARK_COL, F.lit(True))
    )
    exists = table_exists(spark, root, layer, name)
    blocks = block_range(replaced, block)
    if exists and blocks is None:
        return
    if exists:
        live = spark.read.schema(stored_schema(new_rows.schema)).parquet(table_dir(root, layer, name))
        old = in_blocks(live, blocks).where(F.col(MARK_COL).isNull()).join(F.broadcast(marks.select(BUCKET_COL)), BUCKET_COL, "left_semi")
        kept = old.join(gone, _key_match(old, gone, keys), "left_anti")
        columns = live.columns
        content = kept.unionByName(fresh.select(*columns))
    else:
        columns = fresh.columns
        content = fresh
    content = content.unionByName(marks, allowMissingColumns=True).select(*columns)
    if not gathered:
        content = content.hint("rebalance", BUCKET_COL)
    content.write.mode("overwrite").option("compression", CODEC).partitionBy(BUCKET_COL).parquet(staging)
    # An explicit schema lets an empty replacement (nothing changed) read back as no rows.
    staged = spark.read.schema(content.schema).parquet(staging).select(*columns)
    if exists:
        note = _pending_path(root, layer, name)
        write_state(spark, note, {"staging": staging})
        replace_buckets(staged, root, layer, name)
        write_state(spark, note, {"staging": None})
    else:
        staged.write.mode("overwrite").option("compression", CODEC).partitionBy(BUCKET_COL).parquet(table_dir(root, layer, name))
