"""Loading the delivered tables of one data folder into a ``ForecastModel``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferroflow.config import DEFAULT, Settings
from ferroflow.plans.forecast import ForecastModel
from ferroflow.session import configure
from ferroflow.sources.tables import read_table


class Inputs:
    """The delivered tables of a folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        configure(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def table_undeclared(self, name: str) -> DataFrame:
        """The table with the schema its files carry, for jobs that check headers themselves."""
        return read_table(self.spark, self.folder, name, declared=False)

    @property
    def workbooks(self) -> DataFrame:
        return self.table("workbooks")

    @property
    def indicator_sheet(self) -> DataFrame:
        return self.table("indicator_sheet")

    @property
    def parameter_sheet(self) -> DataFrame:
        return self.table("parameter_sheet")

    @property
    def overrides(self) -> DataFrame:
        return self.table("steel_overrides")

    @property
    def history(self) -> DataFrame:
        return self.table("steel_output_history")

    @property
    def furnace_history(self) -> DataFrame:
        return self.table("furnace_output_history")

    @property
    def swip_index(self) -> DataFrame:
        return self.table("swip_index")

    def model(self, settings: Settings = DEFAULT) -> ForecastModel:
        return ForecastModel(self.indicator_sheet, self.parameter_sheet, self.overrides, settings)


def model(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> ForecastModel:
    return Inputs(spark, folder).model(settings)
