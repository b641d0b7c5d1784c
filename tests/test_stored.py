"""Jobs that store their tables: what they return, what they leave in the store, and reruns."""

import shutil

import pytest

from ferroflow import jobs
from ferroflow.plans import stored
from ferroflow.plans.inputs import Inputs
from ferroflow.plans.publish import LAYERS, store_root, stored_equals
from ferroflow.sources.store import read_stored

TABLES = {
    **{name: (layer, name) for name, layer in LAYERS.items()},
    "ingest_indicator_sheets": ("bronze", "indicator_sheet"),
    "ingest_parameter_sheets": ("bronze", "parameter_sheet"),
}


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """A copy of the small tables in a folder of its own, so that its store starts empty."""
    return shutil.copytree(data_dir / "odd", tmp_path_factory.mktemp("delivered") / "tables").as_posix()


@pytest.mark.parametrize("name", TABLES)
def test_stored_table_holds_the_rows_of_its_job(spark, folder, name):
    want = getattr(jobs, name)(spark, folder)
    for _ in range(2):
        assert stored_equals(want, getattr(stored, name)(spark, folder))
    assert stored_equals(want, read_stored(spark, store_root(spark, folder), *TABLES[name], want.schema))


@pytest.mark.parametrize("name, layer", [("parameter_quarantine", "silver"), ("dashboard_quarantine", "marts")])
def test_quarantine_is_stored_beside_its_table(spark, folder, name, layer):
    {"silver": stored.clean_parameters, "marts": stored.steel_dashboard}[layer](spark, folder)
    want = getattr(Inputs(spark, folder).model(), name)
    assert want.count() > 0
    assert stored_equals(want, read_stored(spark, store_root(spark, folder), layer, name, want.schema))


def test_overrides_are_split_by_their_problem(spark, folder):
    want = jobs.validate_overrides(spark, folder)
    assert stored_equals(want, stored.validate_overrides(spark, folder))
    root = store_root(spark, folder)
    assert stored_equals(want.where("problem IS NULL"), read_stored(spark, root, "silver", "validated_overrides", want.schema))
    assert stored_equals(want.where("problem IS NOT NULL"), read_stored(spark, root, "silver", "override_quarantine", want.schema))


def test_export_replaces_the_same_folder(spark, folder):
    for _ in range(2):
        written = jobs.export_dashboard_by_round(spark, folder).groupBy().sum("rows").first()[0]
        files = spark.read.parquet(f"{store_root(spark, folder)}/exports/dashboard_by_round")
        assert files.count() == written > 0
