"""Physical plans: no Python in the hot path, no nested-loop joins, scans read only what is needed."""

import pytest

from ferroflow import jobs

PLANNED = [
    "clean_indicators", "clean_parameters", "clean_eaf_ratios", "modeled_forecast", "crude_forecast",
    "furnace_split", "raw_material_demand", "steel_dashboard", "classify_cells", "top_unparsed_texts",
    "consensus_forecast", "forecast_revisions", "fit_indicator_regressions", "crude_by_year_wide",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_nested_loops(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


def test_clean_indicators_reads_horizon_columns_only(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_of(jobs.clean_indicators(spark, folder))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan, plan
    schema = scan[0].split("ReadSchema:")[1]
    assert "y2003:" in schema and "y2033:" in schema
    for year in range(1995, 2003):
        assert f"y{year}:" not in schema


def test_region_lookup_is_broadcast(spark, folder):
    plan = plan_of(jobs.steel_dashboard(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
