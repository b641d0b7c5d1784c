"""The nine forecast tables, from raw workbook sheets to the dashboard.

``ForecastModel`` takes the three delivered inputs as DataFrames and exposes each table as a lazy
DataFrame built only from Spark built-ins. Every join and window is keyed by ``workbook_id`` plus
finer keys, so work spreads over workbooks, and a hot country is split by workbook and year.

Silver: ``clean_indicators``, ``clean_parameters`` (+ ``parameter_quarantine``), ``clean_eaf_ratios``.
Gold: ``modeled_forecast``, ``fallback_forecast``, ``crude_forecast``, ``furnace_split``,
``raw_material_demand``. Marts: ``steel_dashboard`` (+ ``dashboard_quarantine``).
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferroflow import config as C
from ferroflow.config import DEC, DEFAULT, FRAC, Settings
from ferroflow.functions import cells, labels
from ferroflow.operators import (
    first_copies,
    join_with_default,
    join_within,
    key_marks,
    lookup_table,
    map_to_group,
    merge_by_priority,
    read_cells,
    read_years,
    with_mark,
    year_cells,
)
from ferroflow.operators.reshape import PACKED_COL, pack_years, unpack_years
from ferroflow.operators.series import change, exact_quotient, growth, millionths, previous, route_by_threshold
from ferroflow.sources.tables import bind_by_position

KEY = ["workbook_id", "country", "year"]

CLEAN_INDICATOR_COLUMNS = [
    "workbook_id", "row_no", "country", "indicator", "sector", "nace_code", "source", "contact_email",
    "year", "value",
]
DASHBOARD_COLUMNS = [
    "workbook_id", "country", "region", "year", "crude_steel_tons_thousands", "bof_production",
    "eaf_production", "eaf_ratio", "iron_ore_demand_thousands_tons", "coking_coal_demand_thousands_tons",
    "scrap_demand_thousands_tons", "forecast_method", "year_on_year_change_tons", "yoy_growth_rate",
]
DEMAND_VALUES = [
    "total_crude_steel_thousands_tons", "iron_ore_demand_thousands_tons",
    "coking_coal_demand_thousands_tons", "scrap_demand_thousands_tons",
]


def in_horizon(col: str, settings: Settings) -> F.Column:
    lo, hi = settings.horizon
    return F.col(col).between(lo, hi)


# ---------------------------------------------------------------- silver


def indicator_rows(indicator_sheet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The columns cleaning needs, with the delivery time: labels and horizon year columns only.

    Only horizon year columns are selected, so no other year column is read from the files.
    """
    years = [f"y{y}" for y in settings.horizon_years]
    return indicator_sheet.select("workbook_id", "row_no", *C.SHEET_LABELS, *years, "loaded_at")


def keep_indicator_rows(rows: DataFrame) -> DataFrame:
    """Drop sheet rows whose raw location is a junk label."""
    return rows.where(labels.keeps_indicator_label("location"))


def clean_indicator_rows(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean distinct sheet rows: cut the country, unpivot horizon years, keep readable numbers."""
    rows = rows.withColumn("country", labels.country_of("location")).where(labels.keeps_country("country"))
    rows = rows.withColumns({"sector": labels.sector_of("sector"), "nace_code": labels.extract_code("nace_code")})
    return read_years(rows, CLEAN_INDICATOR_COLUMNS[:-2], settings.horizon_years, cells.parse_measure).select(*CLEAN_INDICATOR_COLUMNS)


def clean_indicators(indicator_sheet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One numeric row per sheet row (its earliest copy) and horizon year whose cell is a number."""
    rows = keep_indicator_rows(first_copies(indicator_rows(indicator_sheet, settings)))
    return clean_indicator_rows(rows, settings)


def series_countries(indicator_sheet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Workbook and country of every sheet row with a row in :func:`clean_indicators`.

    Whether a row has a number is found before copies are compared, so that its cells are not shuffled.
    """
    numbers = F.exists(year_cells(indicator_sheet, settings.horizon_years), lambda cell: cells.parse_measure(cell).isNotNull())
    rows = first_copies(indicator_sheet.select("workbook_id", "row_no", "location", numbers.alias("has_numbers"), "loaded_at"))
    rows = keep_indicator_rows(rows).where("has_numbers").select("workbook_id", labels.country_of("location").alias("country"))
    return rows.where(labels.keeps_country("country"))


def _parameter_rows(parameter_sheet: DataFrame) -> DataFrame:
    rows = first_copies(bind_by_position(parameter_sheet))
    return rows.where(labels.keeps_parameter_label("location"))


def clean_parameters(parameter_sheet: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Typed correlation, slope, intercept and growth per parameter row, routed to model or fallback."""
    rows = _parameter_rows(parameter_sheet)
    corr = cells.parse_correlation("best_correlation")
    return rows.select(
        "workbook_id",
        "row_no",
        labels.country_of("location").alias("country"),
        "indicator_used",
        corr.alias("corr"),
        cells.parse_grouped("slope").alias("slope"),
        cells.parse_grouped("intercept").alias("intercept"),
        cells.parse_percent("cagr").alias("cagr"),
        route_by_threshold(corr, settings.correlation_threshold, C.MODEL_ROUTE, C.FALLBACK_ROUTE).alias(
            "primary_indicator"
        ),
        F.col("swip").alias("swip_flag"),
    )


def parameter_quarantine(parameter_sheet: DataFrame) -> DataFrame:
    """Parameter cells that are neither a token nor a number: one row per row and column."""
    rows = _parameter_rows(parameter_sheet)
    checks = [
        ("corr", "best_correlation", cells.correlation_problem("best_correlation")),
        ("slope", "slope", cells.grouped_problem("slope")),
        ("intercept", "intercept", cells.grouped_problem("intercept")),
        ("cagr", "cagr", cells.percent_problem("cagr")),
    ]
    bad = F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("column_name"), F.col(src).alias("cell")))
            for name, src, cond in checks
        ]
    )
    return (
        rows.select("workbook_id", "row_no", F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("p"))
        .select("workbook_id", "row_no", "p.column_name", "p.cell")
    )


def eaf_ratio_rows(rows: DataFrame, settings: Settings = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Furnace shares from sheet rows that are already one per key (see :func:`indicator_rows`).

    ``keep`` carries further sheet label columns (such as the indicator) into the output.
    """
    kept = rows.where(
        labels.keeps_parameter_label("location") & labels.matches_keywords("indicator", settings.eaf_keywords)
    )
    rows = kept.withColumn("country", labels.country_of("location"))
    ids = ["workbook_id", "row_no", "country", *keep]
    return read_years(rows, ids, settings.horizon_years, cells.parse_share, "eaf_ratio_pct").select(
        "workbook_id", "row_no", "country", "year", "eaf_ratio_pct",
        cells.share_to_ratio("eaf_ratio_pct").alias("eaf_ratio"), *keep,
    )


def clean_eaf_ratios(
    indicator_sheet: DataFrame, settings: Settings = DEFAULT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Furnace-share series as percent and ratio per sheet row (earliest copy) and horizon year."""
    return eaf_ratio_rows(first_copies(indicator_rows(indicator_sheet, settings)), settings, keep)


# ---------------------------------------------------------------- gold


def modeled_forecast(indicators: DataFrame, parameters: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``slope * value + intercept`` for each indicator row paired with a modeled parameter row.

    ``keep`` names columns of the pair (``indicator``, ``value``) that are added, to tell where a forecast comes from.

    The pairing is an inner equi-join on workbook, country and indicator; repeated series or
    parameter rows multiply, as analysts' sheets do. The product is exact and rounds once.
    """
    params = parameters.where(
        (F.col("primary_indicator") == C.MODEL_ROUTE)
        & F.col("slope").isNotNull()
        & F.col("intercept").isNotNull()
    ).select(
        "workbook_id", "country", F.col("indicator_used").alias("indicator"), "slope", "intercept"
    )
    series = indicators.select("workbook_id", "country", "indicator", "year", "value")
    joined = series.join(params, ["workbook_id", "country", "indicator"], "inner")
    return joined.select(
        "workbook_id",
        "country",
        "year",
        (F.col("slope") * F.col("value") + F.col("intercept")).try_cast(DEC).alias("crude_steel_tons_thousands"),
        F.lit(C.MODEL_METHOD).alias("method"),
        "slope",
        "intercept",
        *keep,
    )


def modeled_from_sheet_rows(
    rows: DataFrame, parameters: DataFrame, settings: Settings = DEFAULT, group: F.Column | None = None
) -> DataFrame:
    """:func:`modeled_forecast` computed before the unpivot, from de-duplicated sheet rows.

    Parameters are joined to whole sheet rows (one per series) rather than to their 31 year cells,
    so the join shuffles about a thirtieth of the rows; the cells are unpivoted and parsed after. They
    cross the join as one text, a third of the size of as many columns. With ``group`` (see ``join_within``) series that
    surely have no parameters are left out before, which keeps most rows out of the shuffle.
    The result equals ``modeled_forecast(clean_indicators(...), parameters)``.
    """
    params = parameters.where(
        (F.col("primary_indicator") == C.MODEL_ROUTE)
        & F.col("slope").isNotNull()
        & F.col("intercept").isNotNull()
    ).select("workbook_id", "country", F.col("indicator_used").alias("indicator"), "slope", "intercept")
    packed = PACKED_COL in rows.columns
    lines = F.col(PACKED_COL) if packed else pack_years(rows, settings.horizon_years)
    series = (
        keep_indicator_rows(rows)
        .withColumn("country", labels.country_of("location"))
        .where(labels.keeps_country("country"))
        .select("workbook_id", "country", "indicator", lines.alias("lines"))
    )
    keys = ["workbook_id", "country", "indicator"]
    if group is not None:
        series = with_mark(series, key_marks(params, keys), keys).where("_marked").drop("_marked")
    joined = join_within(series, params, keys, group, "inner")
    ids, first_year = ["workbook_id", "country", "slope", "intercept"], settings.horizon_years[0]
    found = unpack_years("lines", C.SHEET_YEARS[0] if packed else first_year, settings.horizon_years)
    long = read_cells(joined, ids, found, first_year, cells.parse_measure)
    return long.select(
        "workbook_id",
        "country",
        "year",
        (F.col("slope") * F.col("value") + F.col("intercept")).try_cast(DEC).alias("crude_steel_tons_thousands"),
        F.lit(C.MODEL_METHOD).alias("method"),
        "slope",
        "intercept",
    )


def placeholder_forecast(parameters: DataFrame, chosen: F.Column, settings: Settings = DEFAULT) -> DataFrame:
    """The fixed placeholder forecast for each chosen parameter row with a country."""
    return parameters.where(chosen & F.col("country").isNotNull()).select(
        "workbook_id",
        "country",
        F.lit(settings.fallback_year).alias("year"),
        F.lit(settings.fallback_value).cast(DEC).alias("crude_steel_tons_thousands"),
        F.lit(C.FALLBACK_METHOD).alias("method"),
    )


def fallback_forecast(parameters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Placeholder for rows routed to the fallback by their correlation."""
    return placeholder_forecast(parameters, F.col("primary_indicator") == C.FALLBACK_ROUTE, settings)


def fallback_by_flag(parameters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Placeholder for rows whose sheet flag is exactly ``SWIP``, whatever their correlation."""
    return placeholder_forecast(parameters, F.col("swip_flag") == C.FALLBACK_ROUTE, settings)


def swip_index_forecast(fallback: DataFrame, latest: DataFrame, index: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fallback rows carried along the steel-weighted production index instead of standing for one year.

    fallback: the placeholder forecast. latest: the latest reported output. index: editions of the index. Of each
    index year the latest edition with a value counts, equal times by the larger value. Every fallback row becomes one
    row per horizon year of its country's index: the output reported for the fallback year (else the placeholder)
    times the index of the year over that of the fallback year. Without an index above 0 in the fallback year the
    row stays as it is, so no fallback country loses its forecast. Repeated rows repeat.
    """
    start = settings.fallback_year
    values = (
        index.where(F.col("index_value").isNotNull() & in_horizon("year", settings))
        .groupBy(F.trim("country").alias("country"), "year")
        .agg(F.max(F.struct("published_at", "index_value"))["index_value"].alias("index_value"))
    )
    # One row per country with its few index years, so the joins cannot multiply fallback rows.
    series = values.groupBy("country").agg(
        F.max(F.when(F.col("year") == start, F.col("index_value"))).alias("start"),
        F.collect_list(F.struct("year", "index_value")).alias("points"),
    )
    reported = latest.where(F.col("year") == start).select("country", F.col("crude_steel_kt").alias("reported"))
    rows = fallback.join(series.where(F.col("start") > 0), "country", "left").join(reported, "country", "left")
    base = F.coalesce(F.col("reported"), F.lit(settings.fallback_value).cast(DEC))
    rows = rows.withColumns({"base": base, "point": F.explode_outer("points")})
    carried = exact_quotient(millionths(F.col("base")) * millionths(F.col("point.index_value")), millionths(F.col("start")))
    return rows.select(
        "workbook_id",
        "country",
        F.coalesce("point.year", "year").alias("year"),
        F.when(F.col("point").isNull(), F.col("crude_steel_tons_thousands")).otherwise(carried).alias("crude_steel_tons_thousands"),
        "method",
    )


def stated_growth_forecast(parameters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """A forecast for countries the sheet flags as ``SWIP`` from what their row states, where no index is at hand.

    The placeholder of the placeholder year is compounded by the row's growth rate (``cagr``) for every horizon
    year: ``level * (1 + cagr) ^ (year - base_year)``. A row without a growth rate stays at the placeholder level.
    """
    lo, hi = settings.horizon
    chosen = parameters.where((F.col("swip_flag") == C.FALLBACK_ROUTE) & F.col("country").isNotNull())
    years = chosen.select("workbook_id", "country", "cagr", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))
    rate = F.coalesce(F.col("cagr").cast("double"), F.lit(0.0))
    level = F.lit(float(settings.fallback_value)) * F.pow(F.lit(1.0) + rate, F.col("year") - F.lit(settings.fallback_year))
    return years.select(
        "workbook_id",
        "country",
        "year",
        level.try_cast(DEC).alias("crude_steel_tons_thousands"),
        F.lit("SWIP_INDEX").alias("method"),
        "cagr",
    )


def override_tier(overrides: DataFrame) -> DataFrame:
    """Analyst overrides with a value, exact repeats counted once."""
    return (
        overrides.dropDuplicates()
        .where(F.col("crude_steel_tons_thousands").isNotNull())
        .select("workbook_id", "country", "year", "crude_steel_tons_thousands")
    )


def crude_forecast(
    manual: DataFrame,
    modeled: DataFrame,
    fallback: DataFrame,
    settings: Settings = DEFAULT,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge manual, modeled and fallback rows by precedence, per workbook, country and year.

    Every key's rows come from the best tier holding it. The horizon filter is applied to each tier
    first: a tier row and the rows it hides share one year, so this changes nothing but the volume.
    Tier rows with a NULL value still hold their key; they are dropped only at the end.
    """
    tiers = []
    for df, tier in ((manual, C.MANUAL_TIER), (modeled, C.MODELED_TIER), (fallback, C.FALLBACK_TIER)):
        tiers.append(
            df.select(
                "workbook_id", "country", "year", "crude_steel_tons_thousands", F.lit(tier).alias("method")
            ).where(in_horizon("year", settings))
        )
    merged = merge_by_priority(tiers, KEY, arrange)
    return merged.where(F.col("crude_steel_tons_thousands").isNotNull())


def furnace_split(crude: DataFrame, ratios: DataFrame, group: F.Column | None = None) -> DataFrame:
    """Split each crude row into BOF and EAF output with the share of its workbook, country and year.

    Each crude row pairs with every matching share row; without one, the ratio is 0. ``eaf`` is
    rounded and ``bof`` is the remainder, so the parts add up exactly.
    """
    shares = ratios.select("workbook_id", "country", "year", "eaf_ratio")
    joined = join_with_default(crude, shares, KEY, {"eaf_ratio": Decimal("0")}, group).withColumn(
        "eaf_ratio", F.col("eaf_ratio").cast(FRAC)
    )
    eaf = (F.col("crude_steel_tons_thousands") * F.col("eaf_ratio")).try_cast(DEC)
    return (
        joined.withColumn("eaf_production", eaf)
        .withColumn(
            "bof_production", (F.col("crude_steel_tons_thousands") - F.col("eaf_production")).try_cast(DEC)
        )
        .select(
            "workbook_id", "country", "year", "crude_steel_tons_thousands", "bof_production",
            "eaf_production", "eaf_ratio",
        )
    )


def demand_columns(settings: Settings = DEFAULT) -> dict[str, F.Column]:
    """Raw-material demand from BOF and EAF output with fixed intensities, exact then rounded."""
    bof, eaf = F.col("bof_production"), F.col("eaf_production")
    return {
        "total_crude_steel_thousands_tons": (bof + eaf).try_cast(DEC),
        "iron_ore_demand_thousands_tons": (bof * F.lit(settings.iron_ore_per_bof)).try_cast(DEC),
        "coking_coal_demand_thousands_tons": (bof * F.lit(settings.coking_coal_per_bof)).try_cast(DEC),
        "scrap_demand_thousands_tons": (eaf * F.lit(settings.scrap_per_eaf)).try_cast(DEC),
    }


def has_demand() -> F.Column:
    return (F.col("iron_ore_demand_thousands_tons") > 0) | (F.col("scrap_demand_thousands_tons") > 0)


def raw_material_demand(split: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Iron ore, coking coal and scrap demand for split rows with positive ore or scrap demand."""
    return (
        split.where(F.col("country").isNotNull() & in_horizon("year", settings))
        .withColumns(demand_columns(settings))
        .where(has_demand())
        .select("workbook_id", "country", "year", *DEMAND_VALUES, F.lit(C.DEMAND_METHOD).alias("method"))
    )


# ---------------------------------------------------------------- marts


def dashboard_groups(
    crude: DataFrame,
    ratios: DataFrame,
    settings: Settings = DEFAULT,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per dashboard key: crude, share and split row counts, and the values when each is single.

    Crude and share rows meet in one grouping with partial aggregation, so a key with many rows never reaches a task
    whole. Split rows per key are crude rows times matching share rows (at least one); demand rows are a filter of
    split rows, so a key is clean exactly when it has one split row. ``arrange`` is that of ``merge_by_priority``.
    """
    rows = crude.where(
        F.col("country").isNotNull()
        & in_horizon("year", settings)
        & F.col("crude_steel_tons_thousands").isNotNull()
    )
    # Only fixed-width values are aggregated (the method as its tier number), so Spark can use
    # hash aggregation with map-side combining.
    tier = F.when(F.col("method") == C.MANUAL_TIER, 0).when(F.col("method") == C.MODELED_TIER, 1).otherwise(2)
    both = rows.select(*KEY, F.col("crude_steel_tons_thousands").alias("crude"), tier.alias("tier")).unionByName(
        ratios.select(*KEY, F.col("eaf_ratio").alias("share")), allowMissingColumns=True
    )
    both = arrange(both) if arrange else both
    groups = both.groupBy(*KEY).agg(
        F.count("tier").alias("crude_rows"),
        F.any_value("crude", True).alias("crude"),
        F.min("tier").alias("tier"),
        F.count_if(F.col("tier").isNull()).alias("ratio_rows"),
        F.any_value("share", True).alias("share"),
    )
    split_rows = F.col("crude_rows") * F.greatest(F.lit(1).cast("bigint"), F.col("ratio_rows"))
    return groups.where(F.col("crude_rows") > 0).withColumn("split_rows", split_rows)


def dashboard(groups: DataFrame, regions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per clean key with output, split, demand, region and year-on-year growth.

    Growth compares with the previous output row of the same workbook and country by year, even
    across gaps; the window holds at most one row per year of one country.
    """
    method = (
        F.when(F.col("tier") == 0, F.lit(C.MANUAL_TIER))
        .when(F.col("tier") == 1, F.lit(C.MODELED_TIER))
        .otherwise(F.lit(C.FALLBACK_TIER))
    )
    single = groups.where(F.col("split_rows") == 1).select(
        *KEY,
        F.col("crude").alias("crude_steel_tons_thousands"),
        method.alias("forecast_method"),
        F.coalesce(F.col("share"), F.lit(0).cast(FRAC)).alias("eaf_ratio"),
    )
    eaf = (F.col("crude_steel_tons_thousands") * F.col("eaf_ratio")).try_cast(DEC)
    rows = single.withColumn("eaf_production", eaf).withColumn(
        "bof_production", (F.col("crude_steel_tons_thousands") - F.col("eaf_production")).try_cast(DEC)
    )
    rows = rows.withColumns(demand_columns(settings))
    keep = has_demand()
    rows = rows.withColumns(
        {c: F.when(keep, F.col(c)) for c in DEMAND_VALUES[1:]}
    )
    rows = map_to_group(rows, regions, "country", "region", C.OTHER_REGION)
    prev = previous("crude_steel_tons_thousands", ["workbook_id", "country"], "year")
    rows = rows.withColumn("_prev", prev)
    return rows.select(
        *DASHBOARD_COLUMNS[:-2],
        change("crude_steel_tons_thousands", F.col("_prev")).alias("year_on_year_change_tons"),
        growth("crude_steel_tons_thousands", F.col("_prev")).alias("yoy_growth_rate"),
    )


class ForecastModel:
    """All nine forecast tables over one set of inputs, each a lazy DataFrame.

    Inputs are the delivered tables (or any subset of their workbooks). Nothing is computed until an
    action runs on one of the properties.
    """

    def __init__(
        self,
        indicator_sheet: DataFrame,
        parameter_sheet: DataFrame,
        overrides: DataFrame,
        settings: Settings = DEFAULT,
    ):
        self.indicator_sheet = indicator_sheet
        self.parameter_sheet = parameter_sheet
        self.overrides = overrides
        self.settings = settings
        self.spark = indicator_sheet.sparkSession
        # Tables supplied from storage rather than computed here (see ``with_tables``).
        self._stored: frozenset[str] = frozenset()

    # silver
    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Earliest copy of every sheet row; the indicator and furnace-share tables both start here,
        so Spark plans one identical de-duplicating exchange and reuses it."""
        return first_copies(indicator_rows(self.indicator_sheet, self.settings))

    @cached_property
    def clean_indicators(self) -> DataFrame:
        return clean_indicator_rows(keep_indicator_rows(self.sheet_rows), self.settings)

    @cached_property
    def clean_parameters(self) -> DataFrame:
        return clean_parameters(self.parameter_sheet, self.settings)

    @cached_property
    def parameter_quarantine(self) -> DataFrame:
        return parameter_quarantine(self.parameter_sheet)

    @cached_property
    def clean_eaf_ratios(self) -> DataFrame:
        return eaf_ratio_rows(self.sheet_rows, self.settings)

    # gold
    @cached_property
    def modeled_forecast(self) -> DataFrame:
        if "clean_indicators" in self._stored and "sheet_rows" not in self._stored:
            return modeled_forecast(self.clean_indicators, self.clean_parameters)
        return modeled_from_sheet_rows(self.sheet_rows, self.clean_parameters, self.settings)

    @cached_property
    def fallback_forecast(self) -> DataFrame:
        return fallback_forecast(self.clean_parameters, self.settings)

    @cached_property
    def fallback_by_flag(self) -> DataFrame:
        return fallback_by_flag(self.clean_parameters, self.settings)

    @cached_property
    def swip_index_forecast(self) -> DataFrame:
        """Flagged countries by their stated growth: a model has no index, unlike :func:`swip_index_forecast`."""
        return stated_growth_forecast(self.clean_parameters, self.settings)

    @cached_property
    def manual_tier(self) -> DataFrame:
        return override_tier(self.overrides)

    @cached_property
    def crude_forecast(self) -> DataFrame:
        return crude_forecast(self.manual_tier, self.modeled_forecast, self.fallback_forecast, self.settings)

    @cached_property
    def furnace_split(self) -> DataFrame:
        return furnace_split(self.crude_forecast, self.clean_eaf_ratios)

    @cached_property
    def raw_material_demand(self) -> DataFrame:
        return raw_material_demand(self.furnace_split, self.settings)

    # marts
    @cached_property
    def dashboard_groups(self) -> DataFrame:
        return dashboard_groups(self.crude_forecast, self.clean_eaf_ratios, self.settings)

    @cached_property
    def dashboard_quarantine(self) -> DataFrame:
        """Keys with more than one crude, split or demand row; the dashboard leaves them out."""
        return self.dashboard_groups.where(F.col("split_rows") > 1).select(
            *KEY, "crude_rows", "ratio_rows", "split_rows"
        )

    @cached_property
    def regions(self) -> DataFrame:
        return lookup_table(self.spark, self.settings.regions, "country", "region")

    @cached_property
    def steel_dashboard(self) -> DataFrame:
        return dashboard(self.dashboard_groups, self.regions, self.settings)

    def with_tables(self, **tables: DataFrame) -> "ForecastModel":
        """A copy whose named tables are replaced, for example by their stored versions.

        Tables downstream of a replaced one are then built from it, which is how a publish run
        reads each layer back from storage instead of recomputing it.
        """
        copy = ForecastModel(self.indicator_sheet, self.parameter_sheet, self.overrides, self.settings)
        # Only supplied tables move on: anything derived from the raw sheets must be derived anew.
        copy.__dict__.update({name: self.__dict__[name] for name in self._stored})
        copy.__dict__.update(tables)
        copy._stored = self._stored | frozenset(tables)
        return copy

    def for_workbooks(self, workbook_ids: DataFrame) -> "ForecastModel":
        """The same model restricted to the given workbooks (a DataFrame of ``workbook_id``).

        A workbook has hundreds of rows, so the ids are sent to the rows rather than shuffled with them.
        """
        ids = F.broadcast(workbook_ids.select("workbook_id").distinct())
        return ForecastModel(
            self.indicator_sheet.join(ids, "workbook_id", "left_semi"),
            self.parameter_sheet.join(ids, "workbook_id", "left_semi"),
            self.overrides.join(ids, "workbook_id", "left_semi"),
            self.settings,
        )

    def tables(self) -> dict[str, tuple[str, DataFrame]]:
        """The nine published tables by name, with their layer."""
        return {
            "clean_indicators": ("silver", self.clean_indicators),
            "clean_parameters": ("silver", self.clean_parameters),
            "clean_eaf_ratios": ("silver", self.clean_eaf_ratios),
            "modeled_forecast": ("gold", self.modeled_forecast),
            "fallback_forecast": ("gold", self.fallback_forecast),
            "crude_forecast": ("gold", self.crude_forecast),
            "furnace_split": ("gold", self.furnace_split),
            "raw_material_demand": ("gold", self.raw_material_demand),
            "steel_dashboard": ("marts", self.steel_dashboard),
        }

    def quarantines(self) -> dict[str, tuple[str, DataFrame]]:
        return {
            "parameter_quarantine": ("silver", self.parameter_quarantine),
            "dashboard_quarantine": ("marts", self.dashboard_quarantine),
        }
