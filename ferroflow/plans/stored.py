"""Jobs that build one table, store it with what had to be set aside, and return the stored rows.

Every job takes a Spark session and the folder with the delivered tables. It replaces its tables in full in
the store of that folder (``publish.store_root``), so a rerun after a stop leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferroflow import jobs
from ferroflow.config import DEFAULT
from ferroflow.operators import ordered
from ferroflow.plans import ingest
from ferroflow.plans.inputs import Inputs
from ferroflow.plans.publish import LAYERS, store_root
from ferroflow.sources.store import read_stored, write_table


def _store(rows: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    write_table(rows, root, layer, name)
    return read_stored(rows.sparkSession, root, layer, name, rows.schema)


def _store_forecast_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rows = getattr(Inputs(spark, folder).model(), name)
    return _store(rows, store_root(spark, folder), LAYERS[name], name)


def clean_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Store the numeric indicator series."""
    return _store_forecast_table(spark, folder, "clean_indicators")


def clean_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed parameters, and the cells that could not be read as ``parameter_quarantine``."""
    model, root = Inputs(spark, folder).model(), store_root(spark, folder)
    _store(model.parameter_quarantine, root, "silver", "parameter_quarantine")
    return _store(model.clean_parameters, root, "silver", "clean_parameters")


def clean_eaf_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Store the electric-arc-furnace shares."""
    return _store_forecast_table(spark, folder, "clean_eaf_ratios")


def modeled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Store the forecast of modeled countries."""
    return _store_forecast_table(spark, folder, "modeled_forecast")


def fallback_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Store the placeholder forecast."""
    return _store_forecast_table(spark, folder, "fallback_forecast")


def crude_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Store the crude forecast: overrides, else modeled, else fallback rows."""
    return _store_forecast_table(spark, folder, "crude_forecast")


def furnace_split(spark: SparkSession, folder: str) -> DataFrame:
    """Store the basic-oxygen and electric-arc output."""
    return _store_forecast_table(spark, folder, "furnace_split")


def raw_material_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Store the iron ore, coking coal and scrap demand."""
    return _store_forecast_table(spark, folder, "raw_material_demand")


def steel_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard, and keys with conflicting rows as ``dashboard_quarantine``.

    Both are read from one stored grouping, so the chain from the sheets runs once.
    """
    model, root = Inputs(spark, folder).model(), store_root(spark, folder)
    model = model.with_tables(dashboard_groups=_store(model.dashboard_groups, root, "marts", "dashboard_groups"))
    _store(model.dashboard_quarantine, root, "marts", "dashboard_quarantine")
    return _store(model.steel_dashboard, root, "marts", "steel_dashboard")


def ingest_indicator_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bronze indicator sheet, and rows of unknown workbooks as ``indicator_sheet_quarantine``."""
    tables = Inputs(spark, folder)
    bronze, unknown = ingest.ingest_indicator_sheets(tables.table_undeclared("indicator_sheet"), tables.workbooks)
    return _store_bronze(bronze, unknown, store_root(spark, folder), "indicator_sheet")


def ingest_parameter_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bronze parameter sheet, and rows of unknown workbooks as ``parameter_sheet_quarantine``."""
    tables = Inputs(spark, folder)
    bronze, unknown = ingest.ingest_parameter_sheets(tables.table_undeclared("parameter_sheet"), tables.workbooks)
    return _store_bronze(bronze, unknown, store_root(spark, folder), "parameter_sheet")


def _store_bronze(bronze: DataFrame, unknown: DataFrame, root: str, name: str) -> DataFrame:
    ingest.write_bronze(bronze, unknown, root, name)
    return read_stored(bronze.sparkSession, root, "bronze", name, bronze.schema)


def validate_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid overrides as ``validated_overrides``, the others as ``override_quarantine``; return both."""
    tables, root = Inputs(spark, folder), store_root(spark, folder)
    checked = ingest.validate_overrides(tables.overrides, tables.workbooks, DEFAULT.horizon)
    ingest.write_validated_overrides(checked, root)
    valid, faulty = (read_stored(spark, root, "silver", n, checked.schema) for n in ("validated_overrides", "override_quarantine"))
    return valid.unionByName(faulty)


def strict_parameter_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the parameters of every workbook without unreadable coefficients; return what became of each workbook."""
    model, root = Inputs(spark, folder).model(), store_root(spark, folder)
    loads = _store(ingest.strict_parameter_load(model.clean_parameters, model.parameter_quarantine), root, "silver", "parameter_loads")
    ingest.write_accepted_parameters(model.clean_parameters, loads, root)
    return loads


def published_forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store which forecast stood for each scenario, country and year, from when to when."""
    return _store(jobs.published_forecast_history(spark, folder), store_root(spark, folder), "marts", "published_forecast_history")


def outlook_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the printed outlook; its files hold the lines in the order in which they are printed."""
    lines = ordered(jobs.outlook_report(spark, folder), ["forecast_round", "scenario", "year", "line_no"])
    return _store(lines, store_root(spark, folder), "marts", "outlook_report")
