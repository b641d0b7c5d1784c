"""Sources and the table store: header checks, positional binding, CSV text, replacement and publish."""

from datetime import datetime
from decimal import Decimal

import pytest

from ferroflow.config import SHEET_YEARS
from ferroflow.plans import ingest, publish
from ferroflow.plans.inputs import Inputs
from ferroflow.sources import store
from ferroflow.sources.store import read_stored, upsert_rows, write_table
from ferroflow.sources.tables import SCHEMAS, HeaderError, bind_by_position, check_sheet_header, read_csv_sheet


def test_header_check_names_first_wrong_column(spark):
    cols = ["location", "indicator", "sector", "nace_code", "source", "contact_email"] + [str(y) for y in SHEET_YEARS]
    good = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols) + ", workbook_id bigint, row_no int, loaded_at timestamp")
    assert check_sheet_header(good).columns[6] == "y1995"
    bad_cols = list(cols)
    bad_cols[10] = "Y1999x"
    bad = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in bad_cols) + ", workbook_id bigint, row_no int, loaded_at timestamp")
    with pytest.raises(HeaderError, match="column 11"):
        check_sheet_header(bad)


def test_bind_by_position_ignores_headers(spark):
    df = spark.createDataFrame([("Peru", "x", "1", "2", "3", "4", None, 1, 2, datetime(2024, 1, 1))],
                               "A string, B string, C string, D string, E string, F string, G string, "
                               "workbook_id bigint, row_no int, loaded_at timestamp")
    bound = bind_by_position(df)
    assert bound.columns[:7] == ["location", "indicator_used", "best_correlation", "slope", "intercept", "cagr", "swip"]
    with pytest.raises(HeaderError):
        bind_by_position(df.select("A", "B", "workbook_id", "row_no", "loaded_at"))


def test_csv_keeps_null_and_empty_apart(spark, scratch):
    cols = SCHEMAS["indicator_sheet"].split(", ")
    header = ",".join(f'"{c.split()[0]}"' for c in cols)
    # Made-up sheet rows: a quoted empty location, a NULL one, a note with a comma, quote and newline.
    cells = ['""', "", '"a, ""quoted""\nnote"'] + ['"1"'] * 42
    line1 = ",".join(cells[:45]) + ",7,2,2024-01-01 00:00:00"
    line2 = ",".join([""] + cells[1:45]) + ",7,3,2024-01-01 00:00:00"
    path = f"{scratch}/sheet"
    import os

    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write(header + "\n" + line1 + "\n" + line2 + "\n")
    rows = sorted(read_csv_sheet(spark, path).collect(), key=lambda r: r.row_no)
    assert rows[0].location == "" and rows[1].location is None
    assert rows[0].indicator is None
    assert rows[0].sector == 'a, "quoted"\nnote'
    assert rows[0].workbook_id == 7 and rows[0].loaded_at == datetime(2024, 1, 1)


def test_upsert_replaces_only_given_workbooks_and_is_repeatable(spark, scratch):
    schema = "workbook_id bigint, k int, v string"
    first = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2001, 1, "c")], schema)
    write_table(first, scratch, "gold", "t")
    new = spark.createDataFrame([(1, 3, "z")], schema)
    ids = spark.createDataFrame([(1,)], "workbook_id bigint")
    for attempt in range(2):
        upsert_rows(spark, new, scratch, "gold", "t", ["workbook_id"], f"{scratch}/staging/{attempt}", replaced=ids)
        got = sorted(tuple(r) for r in read_stored(spark, scratch, "gold", "t", first.schema).collect())
        assert got == [(1, 3, "z"), (2001, 1, "c")]
    # Replacing a workbook with nothing empties it, even when its block ends up empty.
    gone = spark.createDataFrame([(2001,)], "workbook_id bigint")
    upsert_rows(spark, spark.createDataFrame([], schema), scratch, "gold", "t", ["workbook_id"], f"{scratch}/staging/x",
                replaced=gone)
    got = sorted(tuple(r) for r in read_stored(spark, scratch, "gold", "t", first.schema).collect())
    assert got == [(1, 3, "z")]


def test_other_blocks_are_not_read(spark, scratch):
    schema = "workbook_id bigint, v string"
    write_table(spark.createDataFrame([(1, "a"), (12, "b"), (25, "c"), (39, "d")], schema), scratch, "gold", "t", block=10)
    ids = spark.createDataFrame([(12,), (25,)], "workbook_id bigint")
    assert store.block_range(ids, 10) == (1, 2) and store.block_range(ids.limit(0), 10) is None
    some = read_stored(spark, scratch, "gold", "t", blocks=(1, 2))
    assert sorted(r.v for r in some.collect()) == ["b", "c"]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert f"{store.BUCKET_COL}" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_stop_inside_a_swap_loses_no_rows(spark, scratch, monkeypatch):
    """The old block is deleted and the new one not yet in place; two workbooks share the block."""
    import shutil

    schema = "workbook_id bigint, k int, v string"
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (2001, 1, "c")], schema)
    path = write_table(first, scratch, "gold", "t")
    new, ids = spark.createDataFrame([(1, 3, "z")], schema), spark.createDataFrame([(1,)], "workbook_id bigint")
    real = store.replace_buckets

    def stopping(*args):
        shutil.rmtree(f"{path}/{store.BUCKET_COL}=0")
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "replace_buckets", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert_rows(spark, new, scratch, "gold", "t", ["workbook_id"], f"{scratch}/staging/s", replaced=ids)
    monkeypatch.setattr(store, "replace_buckets", real)
    upsert_rows(spark, new, scratch, "gold", "t", ["workbook_id"], f"{scratch}/staging/s", replaced=ids)
    got = sorted(tuple(r) for r in read_stored(spark, scratch, "gold", "t", first.schema).collect())
    assert got == [(1, 3, "z"), (2, 1, "b"), (2001, 1, "c")]


def test_a_full_replacement_forgets_a_stopped_swap(spark, scratch, monkeypatch):
    schema = "workbook_id bigint, v string"
    one, real = spark.createDataFrame([(1,)], "workbook_id bigint"), store.replace_buckets
    write_table(spark.createDataFrame([(1, "old"), (2, "old")], schema), scratch, "gold", "t")

    def stopping(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "replace_buckets", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert_rows(spark, spark.createDataFrame([(1, "new")], schema), scratch, "gold", "t", ["workbook_id"], f"{scratch}/staging/1", replaced=one)
    monkeypatch.setattr(store, "replace_buckets", real)
    write_table(spark.createDataFrame([(1, "published"), (2, "published")], schema), scratch, "gold", "t")
    upsert_rows(spark, spark.createDataFrame([(1, "newest")], schema), scratch, "gold", "t", ["workbook_id"], f"{scratch}/staging/2", replaced=one)
    assert {tuple(r) for r in read_stored(spark, scratch, "gold", "t").collect()} == {(1, "newest"), (2, "published")}


def test_publish_builds_each_layer_from_the_stored_one(spark, data_dir, scratch, monkeypatch):
    inputs = {}
    real = publish.write_table
    monkeypatch.setattr(publish, "write_table", lambda df, root, layer, name, **more: (inputs.update({name: df.inputFiles()}), real(df, root, layer, name, **more))[1])
    publish.publish_forecast_tables(Inputs(spark, str(data_dir / "sf0.001")).model(), scratch)
    for name, layer in publish.LAYERS.items():
        if layer != "silver":
            assert not [f for f in inputs[name] if "indicator_sheet" in f or "parameter_sheet" in f], name


def test_publish_roundtrip_and_refresh(spark, data_dir, scratch):
    model = Inputs(spark, str(data_dir / "sf0.001")).model()
    report = {r.table_name: r for r in publish.publish_roundtrip(model, f"{scratch}/pub").collect()}
    assert set(report) == set(publish.LAYERS)
    assert all(r.same and r.rows_written == r.rows_read for r in report.values())
    # A second refresh with nothing new changes nothing.
    root = f"{scratch}/refresh"
    first = publish.refresh_changed_workbooks(model, root).collect()
    again = publish.refresh_changed_workbooks(model, root).collect()
    assert sorted(first) == sorted(again) == sorted(model.steel_dashboard.collect())


def test_ingest_sets_aside_unknown_workbooks(spark):
    names = SCHEMAS["indicator_sheet"]
    years = [None] * len(SHEET_YEARS)
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 5)
    rows = [
        ("Peru", "x", None, None, None, None, *years, 1, 2, t2),
        ("Peru", "x", None, None, None, None, *years, 1, 2, t1),
        ("Chile", "x", None, None, None, None, *years, 99, 2, t1),
    ]
    delivery = spark.createDataFrame(rows, names)
    workbooks = spark.createDataFrame([(1, "f", "2024Q1", "base", t1, "a", "final", None)], SCHEMAS["workbooks"])
    bronze, quarantine = ingest.ingest_indicator_sheets(delivery, workbooks)
    got = bronze.collect()
    assert len(got) == 1 and got[0].copies == 2 and got[0].first_loaded_at == t1
    assert [r.workbook_id for r in quarantine.collect()] == [99]


def test_validate_overrides_first_problem_and_superseded(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    rows = [
        ("Peru", 2025, Decimal(1), 1, "a", t1),
        ("Peru", 2025, Decimal(2), 1, "a", t2),
        ("Peru", 2025, Decimal(2), 1, "a", t2),
        (" ", 2025, Decimal(2), 1, "a", t1),
        ("Peru", 2040, Decimal(2), 1, "a", t1),
        ("Peru", 2025, None, 1, "b", t1),
        ("Peru", 2025, Decimal(3), 5, "a", t1),
    ]
    overrides = spark.createDataFrame(rows, SCHEMAS["steel_overrides"])
    workbooks = spark.createDataFrame([(1, "f", "2024Q1", "base", t1, "a", "final", None)], SCHEMAS["workbooks"])
    got = ingest.validate_overrides(overrides, workbooks).orderBy("entered_at", "crude_steel_tons_thousands").collect()
    assert len(got) == 6
    problems = sorted((r.country, r.year, str(r.crude_steel_tons_thousands), r.workbook_id, r.problem, r.superseded)
                      for r in got)
    assert (" ", 2025, "2.000000", 1, "null_country", False) in problems
    assert ("Peru", 2040, "2.000000", 1, "year_outside_horizon", False) in problems
    assert ("Peru", 2025, "None", 1, "null_value", True) in problems
    assert ("Peru", 2025, "3.000000", 5, "unknown_workbook", False) in problems
    assert ("Peru", 2025, "1.000000", 1, None, True) in problems
    assert ("Peru", 2025, "2.000000", 1, None, False) in problems


def test_refresh_survives_a_stop_midway(spark, data_dir, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from ferroflow.plans.forecast import ForecastModel

    model = Inputs(spark, str(data_dir / "sf0.01")).model()
    times = publish.delivery_times(model).select(F.unix_micros("t").alias("t"))
    cut = int(times.approxQuantile("t", [0.6], 0.0)[0])
    early = ForecastModel(
        model.indicator_sheet.where(F.unix_micros("loaded_at") <= cut),
        model.parameter_sheet.where(F.unix_micros("loaded_at") <= cut),
        model.overrides.where(F.unix_micros("entered_at") <= cut),
    )
    root = f"{scratch}/stop"
    publish.refresh_changed_workbooks(early, root)

    # Stop the incremental run after four tables have been replaced.
    real = publish.upsert_rows
    calls = {"n": 0}

    def stopping(*args, **kwargs):
        if calls["n"] == 4:
            raise RuntimeError("stopped")
        calls["n"] += 1
        return real(*args, **kwargs)

    monkeypatch.setattr(publish, "upsert_rows", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        publish.refresh_changed_workbooks(model, root)
    monkeypatch.setattr(publish, "upsert_rows", real)

    stored = publish.refresh_changed_workbooks(model, root)
    assert publish.stored_equals(model.steel_dashboard, stored)
    for name, layer in publish.LAYERS.items():
        table = read_stored(spark, root, layer, name, getattr(model, name).schema)
        assert publish.stored_equals(getattr(model, name), table), name
