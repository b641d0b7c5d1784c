"""Every job as a function of a Spark session and the folder holding the delivered tables.

Each returns a DataFrame over the whole folder. Nothing runs until an action or a write, but for
``consensus_forecast``, which stores its input first, and ``export_dashboard_by_round``, which writes files.
``ferroflow.plans.stored`` has the jobs that also store their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferroflow.config import DEFAULT
from ferroflow.plans import forecast, history, ingest, outlook, overrides, reports, rounds, sheets
from ferroflow.plans.forecast import clean_eaf_ratios as _eaf_rows
from ferroflow.plans.inputs import Inputs
from ferroflow.plans.publish import store_root


def _m(spark: SparkSession, folder: str):
    return Inputs(spark, folder).model()


def _dashboard_of(tables: Inputs, chosen: DataFrame) -> DataFrame:
    """The dashboard of the chosen workbooks; the rows of all others are left out before anything is built."""
    return tables.model().for_workbooks(chosen).steel_dashboard


def _current_rows(tables: Inputs, current: DataFrame) -> DataFrame:
    return rounds.current_round_dashboard(_dashboard_of(tables, current), current)


# ---------------------------------------------------------------- the nine forecast tables


def clean_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric indicator series per sheet row and year 2003-2033, with cleaned country, sector and code."""
    return _m(spark, folder).clean_indicators


def clean_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Typed parameters per parameter row, routed to the model or the fallback."""
    return _m(spark, folder).clean_parameters


def clean_eaf_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Electric-arc-furnace shares as percent and ratio per country and year."""
    return _m(spark, folder).clean_eaf_ratios


def modeled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Crude steel as slope times indicator plus intercept for modeled countries."""
    return _m(spark, folder).modeled_forecast


def fallback_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed placeholder forecast for countries routed to the fallback."""
    return _m(spark, folder).fallback_forecast


def fallback_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The placeholder forecast for countries the sheet itself flags as fallback."""
    return _m(spark, folder).fallback_by_flag


def swip_index_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback countries carried along the steel-weighted production index, over the horizon."""
    i = Inputs(spark, folder)
    return forecast.swip_index_forecast(i.model().fallback_forecast, history.latest_history(i.history), i.swip_index)


def crude_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Overrides, else modeled, else fallback rows per workbook, country and year."""
    return _m(spark, folder).crude_forecast


def furnace_split(spark: SparkSession, folder: str) -> DataFrame:
    """Crude output split into basic-oxygen and electric-arc output."""
    return _m(spark, folder).furnace_split


def raw_material_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Iron ore, coking coal and scrap demand from the furnace split."""
    return _m(spark, folder).raw_material_demand


def steel_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workbook, country and year with output, split, demand, region and growth."""
    return _m(spark, folder).steel_dashboard


# ---------------------------------------------------------------- loading and validation


def ingest_indicator_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze indicator sheet: one row per sheet row of a known workbook, header checked."""
    i = Inputs(spark, folder)
    bronze, _ = ingest.ingest_indicator_sheets(i.table_undeclared("indicator_sheet"), i.workbooks)
    return bronze


def ingest_parameter_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze parameter sheet: seven columns by position, one row per sheet row."""
    i = Inputs(spark, folder)
    bronze, _ = ingest.ingest_parameter_sheets(i.table_undeclared("parameter_sheet"), i.workbooks)
    return bronze


def validate_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct override with its first problem and whether a later entry replaced it."""
    i = Inputs(spark, folder)
    return ingest.validate_overrides(i.overrides, i.workbooks, DEFAULT.horizon)


# ---------------------------------------------------------------- sheet reports


def unpivot_years(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cell text per sheet row and year 1995-2033."""
    return sheets.unpivot_sheet(Inputs(spark, folder).indicator_sheet)


def classify_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every year cell classified as missing, token, number, range or other."""
    return sheets.classify_cells(Inputs(spark, folder).indicator_sheet)


def cell_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of each kind per workbook and year."""
    return sheets.cell_quality_profile(classify_cells(spark, folder))


def error_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet error tokens per workbook and token."""
    return sheets.error_token_census(classify_cells(spark, folder))


def top_unparsed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent cell texts that no rule reads."""
    return sheets.top_unparsed_texts(classify_cells(spark, folder))


def country_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw location label with its cleaned country, use counts and junk verdict."""
    return sheets.country_label_map(Inputs(spark, folder).indicator_sheet)


def eaf_keyword_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator names the furnace-share keywords pick up, with what they contribute."""
    return sheets.eaf_keyword_audit(Inputs(spark, folder).indicator_sheet)


def junk_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows dropped for their labels, per workbook and junk rule."""
    return sheets.junk_row_report(Inputs(spark, folder).indicator_sheet)


def indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator name with its sheet rows, workbooks, countries, values and years."""
    m = _m(spark, folder)
    return sheets.indicator_catalog(m.indicator_sheet, m.clean_indicators)


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last usable year, years covered and gaps per workbook series."""
    return sheets.series_coverage(_m(spark, folder).clean_indicators)


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, distinct, repeated and late sheet rows per workbook."""
    i = Inputs(spark, folder)
    return sheets.delivery_summary(i.indicator_sheet, i.workbooks)


# ---------------------------------------------------------------- parameter and forecast reports


def parameter_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter cells a strict reading rejects, with workbook, row and column."""
    return _m(spark, folder).parameter_quarantine


def parameter_routing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows routed to model and fallback per workbook, and disagreements with the flag."""
    return reports.parameter_routing_summary(_m(spark, folder).clean_parameters)


def country_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with series but no parameters, or parameters but no series."""
    i = Inputs(spark, folder)
    return reports.country_coverage_gaps(forecast.series_countries(i.indicator_sheet), i.model().clean_parameters)


def forecast_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Why a parameter row routed to the model produced no modeled forecast."""
    m = _m(spark, folder)
    return reports.forecast_gaps(m.clean_indicators, m.clean_parameters)


def eaf_ratio_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Furnace shares that repeat for a key or fall outside 0 to 1."""
    i = Inputs(spark, folder)
    return reports.eaf_ratio_anomalies(_eaf_rows(i.indicator_sheet, DEFAULT, keep=("indicator",)))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with more than one crude, share, split or demand row."""
    m = _m(spark, folder)
    return reports.duplicate_key_report(
        m.crude_forecast, m.clean_eaf_ratios, m.furnace_split, m.raw_material_demand, DEFAULT.horizon
    )


def missing_ratio_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast years split as all basic-oxygen output for lack of a furnace share."""
    m = _m(spark, folder)
    return reports.missing_ratio_report(m.crude_forecast, m.clean_eaf_ratios, DEFAULT.horizon[0])


def unmapped_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard countries that fall into region Other."""
    return reports.unmapped_countries(steel_dashboard(spark, folder))


def regional_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Output, split and demand totals per workbook, region and year."""
    return reports.regional_totals(steel_dashboard(spark, folder))


def global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """World output per workbook and year, method mix and growth."""
    return reports.global_totals(steel_dashboard(spark, folder))


def top_producers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest producers per workbook and year with their share."""
    return reports.top_producers(steel_dashboard(spark, folder))


def growth_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard rows whose year-on-year growth exceeds 50 percent either way."""
    return reports.growth_outliers(steel_dashboard(spark, folder))


def crude_by_year_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workbook and country with one crude-output column per year."""
    return reports.crude_by_year_wide(steel_dashboard(spark, folder), DEFAULT.horizon_years)


def workbook_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per workbook with round, scenario, status and output mix."""
    i = Inputs(spark, folder)
    m = i.model()
    return reports.workbook_summary(i.workbooks, m.steel_dashboard, m.dashboard_quarantine, m.crude_forecast, i.overrides)


def implied_cagr_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated growth rate against the growth implied by the dashboard forecast."""
    m = _m(spark, folder)
    return reports.implied_cagr_check(m.clean_parameters, m.steel_dashboard)


# ---------------------------------------------------------------- overrides


def latest_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """The latest override entry per workbook, country and year."""
    return overrides.latest_overrides(Inputs(spark, folder).overrides)


def override_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding more than one distinct override value."""
    return overrides.override_conflicts(Inputs(spark, folder).overrides)


def crude_forecast_latest_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Crude forecast in which only each key's latest override counts."""
    m = _m(spark, folder)
    return overrides.crude_forecast_latest_overrides(m.overrides, m.modeled_forecast, m.fallback_forecast)


def override_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Overridden keys with the modeled or fallback rows the override displaced."""
    m = _m(spark, folder)
    return overrides.override_impact(m.crude_forecast, m.modeled_forecast, m.fallback_forecast)


def override_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Override entries, re-entries and rejections per analyst and forecast round."""
    i = Inputs(spark, folder)
    validated = ingest.validate_overrides(i.overrides, i.workbooks, DEFAULT.horizon)
    return overrides.override_audit(validated, i.workbooks)


# ---------------------------------------------------------------- rounds and scenarios


def select_current_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The latest final workbook per forecast round and scenario."""
    return rounds.select_current_workbooks(Inputs(spark, folder).workbooks)


def current_round_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard rows of each round's current workbooks, labelled with round and scenario."""
    i = Inputs(spark, folder)
    return _current_rows(i, rounds.select_current_workbooks(i.workbooks))


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Current forecast against the previous round's for the same scenario."""
    i = Inputs(spark, folder)
    current = rounds.select_current_workbooks(i.workbooks)
    return rounds.forecast_revisions(_current_rows(i, current), current)


def scenario_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Range of crude output across scenarios per round, country and year."""
    return rounds.scenario_spread(current_round_dashboard(spark, folder))


def consensus_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median crude output per round, country and year over final workbooks."""
    i = Inputs(spark, folder)
    return rounds.consensus_forecast(_dashboard_of(i, rounds.final_workbooks(i.workbooks)), i.workbooks)


def furnace_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Electric-arc share of output per round, scenario, region and year."""
    return rounds.furnace_mix_by_region(current_round_dashboard(spark, folder))


def global_material_demand(spark: SparkSession, folder: str) -> DataFrame:
    """World raw-material demand per round, scenario and year."""
    return rounds.global_material_demand(current_round_dashboard(spark, folder))


def approx_series_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct series and countries per forecast round."""
    i = Inputs(spark, folder)
    return rounds.approx_series_counts(i.model().clean_indicators, i.workbooks)


def approx_growth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate growth percentiles per region and year over final workbooks."""
    i = Inputs(spark, folder)
    return rounds.approx_growth_quantiles(_dashboard_of(i, rounds.final_workbooks(i.workbooks)), i.workbooks)


# ---------------------------------------------------------------- reported output


def latest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reported steel output per country and year."""
    return history.latest_history(Inputs(spark, folder).history)


def history_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Change between the first and latest report per country and year."""
    return history.history_revisions(Inputs(spark, folder).history)


def history_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change and growth of the latest reported output."""
    return history.history_growth(latest_history(spark, folder))


def fit_indicator_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line and correlation from each series to reported output."""
    i = Inputs(spark, folder)
    return history.fit_indicator_regressions(i.model().clean_indicators, history.latest_history(i.history))


def select_best_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """The best-correlated series per workbook and country, as a parameter row."""
    return history.select_best_indicator(fit_indicator_regressions(spark, folder))


def parameter_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Typed parameters against those refitted from the workbook's own data."""
    return history.parameter_drift(_m(spark, folder).clean_parameters, select_best_indicator(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Bias and errors of dashboard forecasts against reported output per method."""
    i = Inputs(spark, folder)
    return history.forecast_backtest(i.model().steel_dashboard, history.latest_history(i.history))


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Each forecast for a reported year with the latest reported output and its error."""
    i = Inputs(spark, folder)
    return history.forecast_vs_actual(i.model().steel_dashboard, history.latest_history(i.history))


# ---------------------------------------------------------------- exports


def export_dashboard_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current dashboards to the folder's store, replacing the rounds and scenarios they hold."""
    return rounds.export_dashboard_by_round(current_round_dashboard(spark, folder), f"{store_root(spark, folder)}/exports/dashboard_by_round")


def round_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Bias and errors of each round's current forecasts against reported output, per scenario."""
    i = Inputs(spark, folder)
    return history.round_accuracy(_current_rows(i, rounds.select_current_workbooks(i.workbooks)), history.latest_history(i.history))


def explain_forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each revision between rounds split into the effects of data, of parameters and of other changes."""
    i = Inputs(spark, folder)
    current = rounds.select_current_workbooks(i.workbooks)
    model = i.model().for_workbooks(current)
    sources = forecast.modeled_forecast(model.clean_indicators, model.clean_parameters, ("indicator", "value"))
    return rounds.explain_forecast_revisions(rounds.current_round_dashboard(model.steel_dashboard, current), current, sources)


# ---------------------------------------------------------------- tests of the method


def walk_forward_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of models fitted only to output reported before each workbook's upload, beside later reports."""
    i = Inputs(spark, folder)
    return history.walk_forward_forecast(i.model().clean_indicators, i.workbooks, i.history)


def accuracy_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast errors by years ahead of the workbook's upload."""
    return history.accuracy_by_horizon(forecast_vs_actual(spark, folder), Inputs(spark, folder).workbooks)


def furnace_share_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook's electric-arc shares against the reported split of output."""
    i = Inputs(spark, folder)
    model = i.model()
    return history.furnace_share_backtest(model.steel_dashboard, model.clean_eaf_ratios, i.furnace_history)


# ---------------------------------------------------------------- what readers see


def fill_forecast_years(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard with missing years inside each country's series filled along straight lines."""
    return outlook.fill_forecast_years(steel_dashboard(spark, folder))


def outlook_report(spark: SparkSession, folder: str) -> DataFrame:
    """The printed outlook of each current forecast: countries, regional totals and the world, with line numbers."""
    return outlook.outlook_report(current_round_dashboard(spark, folder))


def published_forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which forecast stood for each scenario, country and year, from when to when."""
    i = Inputs(spark, folder)
    return outlook.published_forecast_history(_dashboard_of(i, rounds.final_workbooks(i.workbooks)), i.workbooks)


def strict_parameter_load(spark: SparkSession, folder: str) -> DataFrame:
    """Which workbooks a strict load of parameters accepts, and the first bad cell of the others."""
    model = _m(spark, folder)
    return ingest.strict_parameter_load(model.clean_parameters, model.parameter_quarantine)
