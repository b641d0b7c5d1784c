"""Reference SQL that states what each job returns, for checking the Spark jobs with DuckDB.

Each ``sql/<name>.sql`` file is one SELECT over the delivered tables (registered as views under
their own names) or over other files' results. ``statement(name)`` joins a file with everything it
reads into one ``WITH`` statement.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# What each reference query reads besides the delivered tables.
READS: dict[str, tuple[str, ...]] = {
    "sheet_rows": (),
    "sheet_cells": ("sheet_rows",),
    "clean_indicators": ("sheet_cells",),
    "parameter_rows": (),
    "clean_parameters": ("parameter_rows",),
    "parameter_problems": ("parameter_rows",),
    "eaf_ratio_rows": ("sheet_cells",),
    "clean_eaf_ratios": ("eaf_ratio_rows",),
    "modeled_forecast": ("clean_indicators", "clean_parameters"),
    "fallback_forecast": ("clean_parameters",),
    "fallback_by_flag": ("clean_parameters",),
    "crude_forecast": ("modeled_forecast", "fallback_forecast"),
    "furnace_split": ("crude_forecast", "clean_eaf_ratios"),
    "raw_material_demand": ("furnace_split",),
    "regions": (),
    "dashboard_key_counts": ("crude_forecast", "clean_eaf_ratios", "furnace_split", "raw_material_demand"),
    "duplicate_key_report": ("dashboard_key_counts",),
    "steel_dashboard": ("crude_forecast", "dashboard_key_counts", "furnace_split", "raw_material_demand", "regions"),
    "unpivot_years": ("sheet_cells",),
    "classify_cells": ("sheet_cells",),
    "cell_quality_profile": ("classify_cells",),
    "error_token_census": ("classify_cells",),
    "top_unparsed_texts": ("classify_cells",),
    "country_label_map": ("sheet_rows",),
    "junk_row_report": ("sheet_rows",),
    "eaf_keyword_audit": ("sheet_rows", "eaf_ratio_rows"),
    "indicator_catalog": ("sheet_rows", "clean_indicators"),
    "series_coverage": ("clean_indicators",),
    "delivery_summary": (),
    "ingest_indicator_sheets": ("sheet_rows",),
    "ingest_parameter_sheets": (),
    "validate_overrides": (),
    "latest_overrides": (),
    "override_conflicts": (),
    "crude_forecast_latest_overrides": ("modeled_forecast", "fallback_forecast", "latest_overrides"),
    "override_impact": ("crude_forecast", "modeled_forecast", "fallback_forecast"),
    "select_current_workbooks": (),
    "current_round_dashboard": ("steel_dashboard", "select_current_workbooks"),
    "forecast_revisions": ("current_round_dashboard", "select_current_workbooks"),
    "scenario_spread": ("current_round_dashboard",),
    "consensus_forecast": ("steel_dashboard",),
    "furnace_mix_by_region": ("current_round_dashboard",),
    "global_material_demand": ("current_round_dashboard",),
    "export_dashboard_by_round": ("current_round_dashboard",),
    "parameter_routing_summary": ("clean_parameters",),
    "country_coverage_gaps": ("clean_indicators", "clean_parameters"),
    "forecast_gaps": ("clean_indicators", "clean_parameters"),
    "eaf_ratio_anomalies": ("eaf_ratio_rows",),
    "missing_ratio_report": ("crude_forecast", "clean_eaf_ratios"),
    "unmapped_countries": ("steel_dashboard",),
    "regional_totals": ("steel_dashboard",),
    "global_totals": ("steel_dashboard",),
    "top_producers": ("steel_dashboard",),
    "growth_outliers": ("steel_dashboard",),
    "workbook_summary": ("steel_dashboard", "dashboard_key_counts", "crude_forecast"),
    "implied_cagr_check": ("clean_parameters", "steel_dashboard"),
    "crude_by_year_wide": ("steel_dashboard",),
    "latest_history": (),
    "history_revisions": (),
    "history_growth": ("latest_history",),
    "fit_indicator_regressions": ("clean_indicators", "latest_history"),
    "select_best_indicator": ("fit_indicator_regressions",),
    "parameter_drift": ("clean_parameters", "select_best_indicator"),
    "forecast_vs_actual": ("steel_dashboard", "latest_history"),
    "forecast_backtest": ("forecast_vs_actual",),
    "publish_forecast_tables": (
        "clean_indicators", "clean_parameters", "clean_eaf_ratios", "modeled_forecast", "fallback_forecast",
        "crude_forecast", "furnace_split", "raw_material_demand", "steel_dashboard",
    ),
    "publish_roundtrip": ("publish_forecast_tables",),
    "swip_index_forecast": ("fallback_forecast", "latest_history"),
    "walk_forward_forecast": ("clean_indicators", "latest_history"),
    "published_forecast_history": ("steel_dashboard",),
    "strict_parameter_load": ("clean_parameters", "parameter_problems"),
    "fill_forecast_years": ("steel_dashboard",),
    "outlook_report": ("current_round_dashboard",),
    "explain_forecast_revisions": ("forecast_revisions", "current_round_dashboard", "clean_indicators", "clean_parameters"),
    "accuracy_by_horizon": ("forecast_vs_actual",),
    "furnace_share_backtest": ("steel_dashboard", "clean_eaf_ratios"),
    "override_audit": ("validate_overrides",),
    "round_accuracy": ("current_round_dashboard", "latest_history"),
}


@cache
def text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in READS.get(name, ()):
        _order(dep, seen)
        if dep not in seen:
            seen.append(dep)


def statement(name: str) -> str:
    """One self-contained statement for ``name``, its inputs as common table expressions."""
    deps: list[str] = []
    _order(name, deps)
    if not deps:
        return text(name)
    ctes = ",\n".join(f"{d} AS (\n{text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text(name)}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
