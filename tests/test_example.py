"""A small workbook worked out by hand, run through all nine tables.

The sheets below are made up for the test: four countries, a junk row, dirty cells, a repeated
delivery with different content, overrides with NULL, zero and out-of-horizon entries.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from ferroflow.config import SHEET_YEARS
from ferroflow.plans.forecast import ForecastModel
from ferroflow.sources.tables import SCHEMAS

WB = 1
T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 2, 1)


def sheet_row(location, indicator, cells, row_no, loaded_at=T0):
    years = {y: None for y in SHEET_YEARS}
    years.update(cells)
    return (location, indicator, "Metals, basic", "C24.1", "test", None, *years.values(), WB, row_no, loaded_at)


@pytest.fixture(scope="module")
def model(spark):
    sheet = [
        sheet_row("China: mainland", "Production index", {2002: "90", 2022: "100", 2023: "1,050.5", 2024: "#REF!", 2025: "120"}, 2),
        sheet_row("China", "EAF share", {2022: "10", 2023: "12.5", 2024: "n/a", 2025: "45%"}, 3),
        sheet_row("Germany", "Production index", {2022: "80", 2023: "81", 2024: "82", 2025: "83"}, 4),
        sheet_row("Atlantis", "Gross output", {2022: "-50", 2023: "10", 2024: "10-20", 2025: "20"}, 5),
        sheet_row("Total - World", "Production index", {2002: "1", 2022: "1", 2023: "1", 2024: "1", 2025: "1"}, 6),
        # A later, different delivery of row 4; the earliest copy is the one that counts.
        sheet_row("Germany", "Production index", {2022: "999"}, 4, T1),
    ]
    params = [
        ("China", "Production index", "78%", "2.5", "1,000", "1.5%", None, WB, 2, T0),
        ("Germany", "Production index", "69.5%", "1", "0", "n/a", "SWIP", WB, 3, T0),
        ("Atlantis", "Gross output", "0.7", "4", "100", "-2%", None, WB, 4, T0),
        ("Peru", "Production index", "-40%", "#REF!", "#REF!", None, "SWIP", WB, 5, T0),
        ("Peru", "Production index", "-40%", "#REF!", "#REF!", None, "SWIP", WB, 5, T1),
    ]
    overrides = [
        ("China", 2025, Decimal(2000), WB, "a", T0),
        ("China", 2022, None, WB, "a", T0),
        ("Peru", 2023, Decimal(0), WB, "a", T0),
        ("Peru", 2024, Decimal(50), WB, "a", T0),
        ("Peru", 2040, Decimal(9), WB, "a", T0),
        (None, 2022, Decimal(7), WB, "a", T0),
        ("Peru", 2024, Decimal(50), WB, "a", T0),
    ]
    return ForecastModel(
        spark.createDataFrame(sheet, SCHEMAS["indicator_sheet"]),
        spark.createDataFrame(params, SCHEMAS["parameter_sheet"]),
        spark.createDataFrame(overrides, SCHEMAS["steel_overrides"]),
    )


def test_row_counts(model):
    counts = {name: df.count() for name, (_, df) in model.tables().items()}
    assert counts == {
        "clean_indicators": 13,
        "clean_parameters": 4,
        "clean_eaf_ratios": 2,
        "modeled_forecast": 6,
        "fallback_forecast": 2,
        "crude_forecast": 10,
        "furnace_split": 10,
        "raw_material_demand": 7,
        "steel_dashboard": 9,
    }


def q(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.000001"))


def test_dashboard_values(model):
    rows = {(r.country, r.year): r for r in model.steel_dashboard.collect()}
    expected = [
        # country, region, year, crude, bof, eaf, ratio, ore, coal, scrap, method, change, growth
        ("Atlantis", "Other", 2022, -100, -100, 0, 0, None, None, None, "modeled", None, None),
        ("Atlantis", "Other", 2023, 140, 140, 0, 0, 224, 112, 0, "modeled", 240, None),
        ("Atlantis", "Other", 2025, 180, 180, 0, 0, 288, 144, 0, "modeled", 40, 0.285714),
        ("China", "Asia", 2022, 1250, 1125, 125, "0.1", 1800, 900, "137.5", "modeled", None, None),
        ("China", "Asia", 2023, "3626.25", "3172.96875", "453.28125", "0.125", "5076.75", "2538.375", "498.609375",
         "modeled", "2376.25", 1.901),
        ("China", "Asia", 2025, 2000, 2000, 0, 0, 3200, 1600, 0, "manual_override", "-1626.25", -0.448466),
        ("Germany", "Europe", 2023, 1000, 1000, 0, 0, 1600, 800, 0, "swip_fallback", None, None),
        ("Peru", "South America", 2023, 0, 0, 0, 0, None, None, None, "manual_override", None, None),
        ("Peru", "South America", 2024, 50, 50, 0, 0, 80, 40, 0, "manual_override", 50, None),
    ]
    assert len(rows) == len(expected)
    for country, region, year, crude, bof, eaf, ratio, ore, coal, scrap, method, chg, growth in expected:
        r = rows[(country, year)]
        assert r.region == region
        assert r.crude_steel_tons_thousands == q(crude)
        assert r.bof_production == q(bof) and r.eaf_production == q(eaf)
        assert r.eaf_ratio == Decimal(str(ratio)).quantize(Decimal("0.00000001"))
        assert (r.iron_ore_demand_thousands_tons, r.coking_coal_demand_thousands_tons,
                r.scrap_demand_thousands_tons) == (q(ore), q(coal), q(scrap))
        assert r.forecast_method == method
        assert r.year_on_year_change_tons == q(chg)
        assert (r.yoy_growth_rate is None) == (growth is None)
        if growth is not None:
            assert r.yoy_growth_rate == pytest.approx(growth, abs=1e-6)


def test_precedence_and_null_keys(model):
    crude = model.crude_forecast.collect()
    methods = sorted((r.country or "", r.year, r.method) for r in crude)
    assert ("", 2022, "manual_override") in methods
    assert ("China", 2025, "manual_override") in methods and ("China", 2025, "modeled") not in methods
    # A NULL override value hides nothing: China 2022 stays modeled.
    assert ("China", 2022, "modeled") in methods
    # The repeated override row counts once.
    assert sum(1 for r in crude if r.country == "Peru" and r.year == 2024) == 1


def test_parts_add_up(model):
    for r in model.furnace_split.collect():
        assert r.bof_production + r.eaf_production == r.crude_steel_tons_thousands


def test_parameter_quarantine_is_empty_for_clean_tokens(model):
    assert model.parameter_quarantine.count() == 0


def test_swip_index_forecast_compounds_the_stated_growth(model):
    rows = {(r.country, r.year): r for r in model.swip_index_forecast.collect()}
    # Germany and Peru are flagged; Peru states no growth rate and stays flat.
    assert {c for c, _ in rows} == {"Germany", "Peru"}
    assert len(rows) == 2 * 31
    assert rows[("Peru", 2003)].crude_steel_tons_thousands == q(1000)
    assert rows[("Germany", 2023)].crude_steel_tons_thousands == q(1000)
    assert rows[("Germany", 2030)].crude_steel_tons_thousands == q(1000)
