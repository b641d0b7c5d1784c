"""Gap-free series, the outlook table, published history, strict loads and honest tests, worked out by hand.

All countries, values and workbooks are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal as D

import pytest

from ferroflow.plans import forecast, history, ingest, outlook, rounds
from ferroflow.sources.store import read_stored

DASHBOARD = "workbook_id long, country string, region string, year int, crude_steel_tons_thousands decimal(18,6), forecast_method string"


def day(n: int) -> datetime:
    return datetime(2024, 1, n)


def test_index_forecast(spark):
    fallback = [(1, c, 2023, D(1000), "SWIP") for c in ("A", "A", "B", "C", "D", "E")]
    latest = [("A", 2023, D("10.000001")), ("A", 2022, D(9)), ("D", 2023, D(5))]
    index = [
        ("A ", 2023, D(3), day(1)), ("A", 2024, D(7), day(1)), ("A", 2024, D(2), day(2)), ("A", 2024, None, day(3)), ("A", 2050, D(9), day(2)),
        ("B", 2024, D(7), day(1)),  # no index for 2023
        ("C", 2023, D(0), day(1)), ("C", 2024, D(7), day(1)),
        ("E", 2023, D(100), day(1)), ("E", 2025, D(110), day(1)), ("E", 2025, D(105), day(1)),
    ]
    found = forecast.swip_index_forecast(
        spark.createDataFrame(fallback, "workbook_id long, country string, year int, crude_steel_tons_thousands decimal(18,6), method string"),
        spark.createDataFrame(latest, "country string, year int, crude_steel_kt decimal(18,6)"),
        spark.createDataFrame(index, "country string, year int, index_value decimal(18,6), published_at timestamp"),
    )
    a = [("A", 2023, D("10.000001")), ("A", 2024, D("6.666667"))]
    expected = [*a, *a, ("B", 2023, D(1000)), ("C", 2023, D(1000)), ("D", 2023, D(1000)), ("E", 2023, D(1000)), ("E", 2025, D(1100))]
    assert sorted(tuple(r)[1:4] for r in found.collect()) == sorted(expected)


def test_missing_years_lie_on_a_line(spark):
    rows = [(1, "A", "R", 2003, D(1), "modeled"), (1, "A", "R", 2006, D(2), "manual_override"), (1, "A", "R", 2007, D(-3), "modeled"), (1, "A", "R", 2009, D("-3.000001"), "modeled"), (2, "A", "R", 2003, D(5), "modeled")]
    found = {(r.workbook_id, r.year): tuple(r)[4:] for r in outlook.fill_forecast_years(spark.createDataFrame(rows, DASHBOARD)).collect()}
    assert found[1, 2004] == (D("1.333333"), "interpolated", 2003, 2006) and found[1, 2005][0] == D("1.666667")
    assert found[1, 2008] == (D("-3.000001"), "interpolated", 2007, 2009)
    assert found[1, 2006] == (D(2), "manual_override", None, None)
    assert sorted(found) == [(1, y) for y in range(2003, 2010)] + [(2, 2003)]


def test_published_history(spark):
    # Workbook 4 is replaced by 5 at the same moment, 6 has no row for the key, 9 is a draft.
    books = [(1, "base", day(1)), (2, " Base", day(1)), (3, "base", day(2)), (4, "base", day(3)), (5, "base", day(3)), (6, "base", day(5)), (7, "base", day(6)), (8, None, day(2)), (9, "base", day(4))]
    workbooks = [(k, "2024Q1", s, at, "draft" if k == 9 else "Final ") for k, s, at in books]
    values = {1: 7, 2: 5, 3: 5, 4: 1, 5: 6, 7: 6, 8: 5, 9: 3}
    found = outlook.published_forecast_history(
        spark.createDataFrame([(k, "A", "R", 2030, D(v), "modeled") for k, v in values.items()], DASHBOARD),
        spark.createDataFrame(workbooks, "workbook_id long, forecast_round string, scenario string, uploaded_at timestamp, status string"),
    )
    assert sorted((r.scenario or "", r.valid_from, r.valid_to, int(r.crude_steel_tons_thousands), r.workbook_id, r.workbooks) for r in found.collect()) == [
        ("", day(2), None, 5, 8, 1), ("base", day(1), day(3), 5, 2, 2), ("base", day(3), day(5), 6, 5, 1), ("base", day(6), None, 6, 7, 1),
    ]


def test_outlook_lines(spark):
    demand = "bof_production, eaf_production, iron_ore_demand_thousands_tons, coking_coal_demand_thousands_tons, scrap_demand_thousands_tons".split(", ")
    rows = [("2024Q1", None, 2030, region, country, D(v), D(v), D(0), None, D(1), D(1)) for region, country, v in [("Other", "b", 2), ("Asia", "z", 3), ("Asia", "B", 5)]]
    columns = "forecast_round string, scenario string, year int, region string, country string, crude_steel_tons_thousands decimal(18,6), " + ", ".join(f"{c} decimal(18,6)" for c in demand)
    lines = sorted(outlook.outlook_report(spark.createDataFrame(rows, columns)).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.level, r.region, r.country, int(r.crude_steel), r.world_share) for r in lines] == [
        (1, "country", "Asia", "B", 5, 0.5), (2, "country", "Asia", "z", 3, 0.3), (3, "region", "Asia", None, 8, 0.8),
        (4, "country", "Other", "b", 2, 0.2), (5, "region", "Other", None, 2, 0.2), (6, "world", None, None, 10, 1.0),
    ]
    assert {r.iron_ore for r in lines} == {None} and lines[-1].scrap == 3


def parameters(spark, cells):
    problems = [(book, row, column, cell) for book, row, column, cell in cells if cell]
    rows = spark.createDataFrame([(book, row, float(book)) for book, row, *_ in cells], "workbook_id long, row_no int, slope double")
    return rows, ingest.strict_parameter_load(rows, spark.createDataFrame(problems, "workbook_id long, row_no int, column_name string, cell string"))


def test_a_rejected_workbook_keeps_what_was_stored(spark, scratch):
    rows, loads = parameters(spark, [(1, 2, "", ""), (2, 2, "", ""), (2, 3, "", "")])
    ingest.write_accepted_parameters(rows, loads, scratch)
    rows, loads = parameters(spark, [(1, 9, "", ""), (2, 7, "cagr", "x"), (2, 7, "slope", "y z"), (2, 8, "corr", "?")])
    assert {tuple(r) for r in loads.collect()} == {(1, True, 1, 0, None, None, None), (2, False, 3, 3, 7, "slope", "y z")}
    ingest.write_accepted_parameters(rows, loads, scratch)
    stored = read_stored(spark, scratch, "silver", ingest.STRICT_PARAMETERS, rows.schema)
    assert {(r.workbook_id, r.row_no) for r in stored.collect()} == {(1, 9), (2, 2), (2, 3)}


@pytest.mark.parametrize("later", [D(77), D(500)])
def test_later_reports_never_change_a_forecast(spark, later):
    uploaded = day(10)
    reports = [("A ", 2010 + k, D(10 * k), day(1), "p") for k in range(6)]
    # The last report before the upload counts; those at or after it are the future.
    reports += [("A", 2012, D(20), day(9), "p"), ("A", 2012, D(99), day(8), "p"), ("A", 2013, later, day(10), "p"), ("A", 2016, later, day(11), "p")]
    series = [(1, row, "A", f"s{row}", None, 2010 + k, D(k if row == 2 else k % 3)) for row in (2, 3) for k in range(8)]
    found = history.walk_forward_forecast(
        spark.createDataFrame(series, "workbook_id long, row_no int, country string, indicator string, sector string, year int, value decimal(18,6)"),
        spark.createDataFrame([(1, uploaded)], "workbook_id long, uploaded_at timestamp"),
        spark.createDataFrame(reports, "country string, year int, crude_steel_kt decimal(18,6), reported_at timestamp, publisher string"),
    )
    assert sorted((r.year, r.row_no, r.points, round(r.forecast, 6), r.actual) for r in found.collect()) == [(2016, 2, 6, 60.0, later), (2017, 2, 6, 70.0, None)]


def test_effects_add_up_to_the_revision(spark):
    current = [("2024Q1", "base", 1), ("2024Q2", "base", 2)]
    states = {  # country: (value, method, indicator, indicator value, slope) in both rounds
        "data and slope": [(20, "modeled", "i", 10, 2), (45, "modeled", "i", 15, 3)],
        "other series": [(20, "modeled", "i", 10, 2), (30, "modeled", "j", 10, 3)],
        "now typed": [(20, "modeled", "i", 10, 2), (7, "manual_override", None, None, None)],
        "typed again": [(8, "manual_override", None, None, None), (7, "manual_override", None, None, None)],
    }
    rows = [(*current[k][:2], current[k][2], country, 2030, D(s[0]), s[1]) for country, both in states.items() for k, s in enumerate(both)]
    modeled = [(k + 1, country, 2030, D(s[0]), s[2], D(s[3]), D(s[4])) for country, both in states.items() for k, s in enumerate(both) if s[2]]
    found = rounds.explain_forecast_revisions(
        spark.createDataFrame(rows, "forecast_round string, scenario string, workbook_id long, country string, year int, crude_steel_tons_thousands decimal(18,6), forecast_method string"),
        spark.createDataFrame(current, "forecast_round string, scenario string, workbook_id long"),
        spark.createDataFrame(modeled, "workbook_id long, country string, year int, crude_steel_tons_thousands decimal(18,6), indicator string, value decimal(18,6), slope decimal(18,6)"),
    )
    assert {r.country: (r.cause, *map(int, r[7:])) for r in found.collect()} == {
        "data and slope": ("model", 10, 15, 0), "other series": ("indicator", 0, 0, 10), "now typed": ("method", 0, 0, -13), "typed again": ("manual_override", 0, 0, -1),
    }
