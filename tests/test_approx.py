"""Approximate jobs against exact answers computed by brute force on the same rows."""

from collections import defaultdict

import pytest

from ferroflow import jobs
from ferroflow.plans import rounds
from ferroflow.plans.inputs import Inputs


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_series_estimates_within_five_percent(spark, folder):
    got = {r.forecast_round: r for r in jobs.approx_series_counts(spark, folder).collect()}
    i = Inputs(spark, folder)
    rows = i.model().clean_indicators.join(i.workbooks.select("workbook_id", "forecast_round"), "workbook_id")
    series, countries, counts = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in rows.select("forecast_round", "country", "indicator", "sector").collect():
        series[r.forecast_round].add((r.country, r.indicator, r.sector))
        countries[r.forecast_round].add(r.country)
        counts[r.forecast_round] += 1
    assert set(got) == set(counts)
    for rnd, r in got.items():
        assert r.rows == counts[rnd]
        assert abs(r.series_estimate - len(series[rnd])) <= 0.05 * len(series[rnd])
        assert abs(r.country_estimate - len(countries[rnd])) <= 0.05 * len(countries[rnd])


def test_growth_quantiles_within_rank_tolerance(spark, folder):
    got = jobs.approx_growth_quantiles(spark, folder).collect()
    i = Inputs(spark, folder)
    finals = rounds.final_workbooks(i.workbooks).select("workbook_id")
    dash = i.model().steel_dashboard.where("yoy_growth_rate IS NOT NULL").join(finals, "workbook_id", "left_semi")
    groups = defaultdict(list)
    for r in dash.select("region", "year", "yoy_growth_rate").collect():
        groups[(r.region, r.year)].append(r.yoy_growth_rate)
    assert {(r.region, r.year) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.region, r.year)])
        assert r.rows == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            share = sum(1 for x in values if x <= v) / len(values)
            # A returned value must be one of the group's values whose rank is within 1% of q,
            # or the nearest rank available in a small group.
            assert v in values
            step = 1 / len(values)
            assert abs(share - q) <= max(0.01, step)
