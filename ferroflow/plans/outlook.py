"""Tables that readers of the forecast see: gap-free series, the printed outlook and the history of what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferroflow.config import SUM_DEC
from ferroflow.operators.series import exact_quotient, millionths, ratio
from ferroflow.plans.rounds import final_workbooks

#: Measures of the outlook table and the dashboard columns they come from.
MEASURES = {
    "crude_steel": "crude_steel_tons_thousands",
    "bof_production": "bof_production",
    "eaf_production": "eaf_production",
    "iron_ore": "iron_ore_demand_thousands_tons",
    "coking_coal": "coking_coal_demand_thousands_tons",
    "scrap": "scrap_demand_thousands_tons",
}


def fill_forecast_years(dashboard: DataFrame) -> DataFrame:
    """The dashboard with the years missing inside each country's series filled along straight lines.

    Every row looks ahead to the country's next one and stands for the years up to it, so one window over the few
    years of a country gives each missing year its neighbours on both sides.
    """
    value = F.col("crude_steel_tons_thousands")
    rows = dashboard.select("workbook_id", "country", "region", "forecast_method", F.col("year").alias("from_year"), value)
    series = Window.partitionBy("workbook_id", "country").orderBy("from_year")
    rows = rows.withColumns({"to_year": F.lead("from_year").over(series), "next": F.lead(value).over(series)})
    rows = rows.withColumn("year", F.explode(F.sequence("from_year", F.coalesce(F.col("to_year") - 1, F.col("from_year")))))
    own, done = F.col("year") == F.col("from_year"), F.col("year") - F.col("from_year")
    line = exact_quotient(millionths(value) * (F.col("to_year") - F.col("year")) + millionths(F.col("next")) * done, F.col("to_year") - F.col("from_year"))
    return rows.select(
        "workbook_id", "country", "region", "year",
        F.when(own, value).otherwise(line).alias("crude_steel_tons_thousands"),
        F.when(own, F.col("forecast_method")).otherwise("interpolated").alias("forecast_method"),
        F.when(~own, F.col("from_year")).alias("from_year"),
        F.when(~own, F.col("to_year")).alias("to_year"),
    )


def outlook_report(current_rows: DataFrame) -> DataFrame:
    """The printed outlook: countries by region, each region's total after its countries, the world's total last.

    All three levels come from one aggregation. A table of one round, scenario and year has a line per country and
    region at most, so numbering its lines never gathers more than that.
    """
    table = ["forecast_round", "scenario", "year"]
    sums = [F.sum(c).cast(SUM_DEC).alias(name) for name, c in MEASURES.items()]
    levels = [[*table, "region", "country"], [*table, "region"], table]
    lines = current_rows.groupingSets(levels, *table, "region", "country").agg(
        *sums, F.grouping("region").alias("_world"), F.grouping("country").alias("_total")
    )
    level = F.when(F.col("_world") == 1, "world").when(F.col("_total") == 1, "region").otherwise("country")
    number = F.row_number().over(Window.partitionBy(*table).orderBy("_world", "region", "_total", "country"))
    world = F.max(F.when(F.col("_world") == 1, F.col("crude_steel"))).over(Window.partitionBy(*table))
    return lines.select(
        *table, number.alias("line_no"), level.alias("level"), "region", "country", *MEASURES,
        ratio(F.col("crude_steel"), world).alias("world_share"),
    )


def publications(workbooks: DataFrame) -> DataFrame:
    """Final workbooks in the order in which they replaced each scenario's forecast: ``place``, and ``next_at``, when the next one did.

    Of workbooks uploaded at one time only the largest id counts. Workbooks are numbered day by day, and days are added up,
    so a scenario's workbooks never meet in one task; days are few, however many workbooks there are.
    """
    finals = final_workbooks(workbooks).groupBy("scenario", "uploaded_at").agg(F.max("workbook_id").alias("workbook_id"))
    finals = finals.withColumn("day", F.to_date("uploaded_at"))
    by_day = Window.partitionBy("scenario").orderBy("day")
    days = finals.groupBy("scenario", "day").agg(F.count(F.lit(1)).alias("n"), F.min("uploaded_at").alias("first"))
    days = days.select(
        "scenario", "day", (F.sum("n").over(by_day) - F.col("n")).alias("before"), F.lead("first").over(by_day).alias("next_day")
    ).alias("d")
    within = Window.partitionBy("scenario", "day").orderBy("uploaded_at")
    numbered = finals.withColumns({"place": F.row_number().over(within), "next_at": F.lead("uploaded_at").over(within)}).alias("f")
    same = F.col("f.scenario").eqNullSafe(F.col("d.scenario")) & (F.col("f.day") == F.col("d.day"))
    return numbered.join(days, same).select(
        "f.scenario", "f.workbook_id", "f.uploaded_at",
        (F.col("before") + F.col("place")).alias("place"), F.coalesce("next_at", "next_day").alias("next_at"),
    )


def published_forecast_history(dashboard: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Which value stood for each scenario, country and year, from when to when.

    A run is a row of successive publications that agree in value and method; one without the key, or with another
    value, ends it. So at most one row per key is valid at any moment.
    """
    value, method = F.col("crude_steel_tons_thousands"), F.col("forecast_method")
    rows = dashboard.select("workbook_id", "country", "year", value, method).join(publications(workbooks), "workbook_id")
    key = Window.partitionBy("scenario", "country", "year").orderBy("place")
    goes_on = (F.lag("place").over(key) == F.col("place") - 1) & (F.lag(value).over(key) == value) & (F.lag(method).over(key) == method)
    rows = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    rows = rows.withColumn("run", F.sum("starts").over(key))
    runs = rows.groupBy("scenario", "country", "year", "run").agg(
        F.min("uploaded_at").alias("valid_from"),
        F.max(F.struct("place", "next_at"))["next_at"].alias("valid_to"),
        F.any_value(value).alias("crude_steel_tons_thousands"),
        F.any_value(method).alias("forecast_method"),
        F.min(F.struct("place", "workbook_id"))["workbook_id"].alias("workbook_id"),
        F.count(F.lit(1)).alias("workbooks"),
    )
    return runs.drop("run")
