"""How often jobs compute, shuffle and write rows: what decides whether they get through large deliveries."""

from pyspark.sql import functions as F

from ferroflow import jobs
from ferroflow.operators import first_copies, first_copies_in_place, key_marks, with_mark
from ferroflow.plans import ingest, publish
from ferroflow.plans.inputs import Inputs
from ferroflow.session import joins_where_rows_are
from ferroflow.sources.store import read_stored, table_dir, upsert_rows, workbook_group, write_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cells_are_read_once(spark, data_dir):
    plan = plan_of(jobs.clean_indicators(spark, str(data_dir / "sf0.001")))
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def test_gathered_rows_are_written_where_they_are(spark, scratch):
    rows = spark.range(0, 4000, 1, 4).withColumnRenamed("id", "workbook_id")
    write_table(rows, scratch, "silver", "t", gathered=True)
    assert len(spark.read.parquet(table_dir(scratch, "silver", "t")).inputFiles()) == 4
    assert read_stored(spark, scratch, "silver", "t", rows.schema).count() == 4000


def test_coverage_gaps_shuffle_no_cells(spark, data_dir):
    plan = plan_of(jobs.country_coverage_gaps(spark, str(data_dir / "sf0.001")))
    assert "Expand" not in plan and "Generate" not in plan


def test_rows_of_unknown_workbooks_are_set_aside_before_copies_are_compared(spark, data_dir):
    tables = Inputs(spark, str(data_dir / "sf0.001"))
    for rows in ingest.ingest_indicator_sheets(tables.table_undeclared("indicator_sheet"), tables.workbooks):
        plan = plan_of(rows)
        assert plan.index("Window") < plan.index("Join")


def test_a_stored_table_is_compared_in_one_pass(spark):
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        runs.add(1)
        yield from batches

    rows = spark.createDataFrame([(1, None), (1, None), (2, "b")], "k long, v string").coalesce(1)
    assert publish.stored_equals(rows.mapInArrow(counted, rows.schema), rows)
    assert runs.value == 1
    assert not publish.stored_equals(rows, rows.distinct())
    assert not publish.stored_equals(rows, rows.withColumn("v", F.coalesce("v", F.lit(""))))


def test_marked_keys_are_never_missed(spark):
    rows = spark.range(0, 40_000).selectExpr("id", "cast(id as string) as text")
    found = with_mark(rows, key_marks(rows.where("id % 4 = 0"), ["id", "text"]), ["id", "text"])
    assert found.where("id % 4 = 0 and not _marked").count() == 0
    assert found.where("id % 4 > 0 and _marked").count() < 300


def test_only_rows_with_copies_are_shuffled_to_be_compared(spark):
    rows = spark.range(0, 3000, 1, 4).selectExpr(
        "id % 1000 as workbook_id", "cast(if(id < 2500, id, id - 1000) as int) as row_no", "id as loaded_at", "id as cell"
    )
    kept = first_copies_in_place(rows, workbook_group())
    assert sorted(kept.collect()) == sorted(first_copies(rows).collect())
    assert kept.count() == 2500


def test_stored_tables_are_shuffled_once_each(spark, data_dir):
    model = Inputs(spark, str(data_dir / "sf0.001")).model()
    # Tables as read back between two steps of a publish, too large to be sent to every task. Overrides are reduced to distinct rows first.
    stored = {n: spark.createDataFrame([], getattr(model, n).schema) for n in ("sheet_rows", *publish.LAYERS)}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, sources in {"crude_forecast": 2, "furnace_split": 2, "steel_dashboard": 1, "raw_material_demand": 0}.items():
            given = {n: rows for n, rows in stored.items() if n != name}
            with joins_where_rows_are(spark):
                plan = plan_of(publish._to_store(model.with_tables(**given), name))
            shuffles = plan.count("Exchange rangepartitioning") + plan.count("Exchange hashpartitioning")
            assert shuffles == sources, (name, plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_of_unchanged_workbooks_are_not_shuffled(spark, scratch):
    rows = spark.range(0, 900, 1, 4).withColumnRenamed("id", "workbook_id").withColumn("v", F.lit("old"))
    write_table(rows, scratch, "gold", "t", gathered=True)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = rows.where("workbook_id = 7").withColumn("v", F.lit("new"))
        upsert_rows(spark, new, scratch, "gold", "t", ["workbook_id"], f"{scratch}/staging", gathered=True)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    stored = read_stored(spark, scratch, "gold", "t", rows.schema)
    assert [r.workbook_id for r in stored.where("v = 'new'").collect()] == [7] and stored.count() == 900
    # Each of the four files was copied by the task that read it.
    assert len(spark.read.parquet(f"{scratch}/staging").where("v = 'old'").select(F.input_file_name()).distinct().collect()) == 4
