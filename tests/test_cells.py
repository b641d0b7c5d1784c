"""Cell and label rules on small hand-made cells, including awkward ones."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ferroflow.config import BASE_TOKENS, PIPE_RULE, WIDE_TOKENS
from ferroflow.functions import cells, labels


def apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def d(x):
    return Decimal(x).quantize(Decimal("0.000001"))


def f8(x):
    return Decimal(x).quantize(Decimal("0.00000001"))


def test_parse_measure_numbers(spark):
    got = apply(spark, ["2050", "0", "-7", "$1,050.5", "-1,234.5", "1 200", "45%", "1.5E3", " 98.1 ", "1.2345675"],
                cells.parse_measure)
    assert got == [d(2050), d(0), d(-7), d("1050.5"), d("-1234.5"), d(1200), d(45), d(1500), d("98.1"), d("1.234568")]


def test_parse_measure_rejects(spark):
    bad = list(WIDE_TOKENS) + ["#DIV/0!", "10-20", "NaN", "12d", "1_000", "1e30", "−12.5", "about 12", None,
                               "12\n"]
    assert apply(spark, bad, cells.parse_measure) == [None] * len(bad)


def test_parse_percent(spark):
    got = apply(spark, ["1.5%", "-2%", "0.03", "3", "n/a", None, "-2.0%", " 3.1 %"], cells.parse_percent)
    assert got == [f8("0.015"), f8("-0.02"), f8("0.03"), f8(3), None, None, f8("-0.02"), f8("0.031")]


def test_parse_correlation(spark):
    got = apply(spark, ["78%", "0.7", "69.5%", "-40%", "-", "#N/A", "", "abc"], cells.parse_correlation)
    assert got == [f8("0.78"), f8("0.7"), f8("0.695"), None, None, None, None, None]
    problems = apply(spark, ["78%", "-40%", "#N/A", "abc", None, "1 2"], cells.correlation_problem)
    assert problems == [False, False, False, True, False, True]


def test_parse_grouped(spark):
    got = apply(spark, ["1,000", "-0.4", "#REF!", "#DIV/0!", " 3.125", "1 200", "$1,200"], cells.parse_grouped)
    assert got == [d(1000), d("-0.4"), None, None, d("3.125"), None, None]
    problems = apply(spark, ["1,000", "#REF!", "#DIV/0!", "1 200", "$1,200", None], cells.grouped_problem)
    assert problems == [False, False, True, True, True, False]


def test_parse_share(spark):
    df = spark.createDataFrame([("12.5",), ("120",), ("45%",), ("1,050.5",), (" 7 ",), ("n/a",)], "v string")
    rows = df.select(cells.parse_share("v").alias("p")).select("p", cells.share_to_ratio("p").alias("r")).collect()
    assert [(r.p, r.r) for r in rows] == [
        (d("12.5"), f8("0.125")), (d(120), f8("1.2")), (None, None), (None, None), (d(7), f8("0.07")), (None, None),
    ]


def test_cell_kind(spark):
    values = [None, "#REF!", "", "NA", "|", "1,234.5", "45%", "10-20", " 1.5-2e3 ", "#DIV/0!", "12.5d", "−12.5"]
    kinds = apply(spark, values, cells.cell_kind)
    assert kinds == ["missing", "token", "token", "token", "token", "number", "number", "range", "range", "other",
                     "other", "other"]


def test_labels(spark):
    assert apply(spark, ["China : mainland", "Peru", ":x", None, "  Germany: total"], labels.country_of) == [
        "China", "Peru", "", None, "Germany"]
    assert apply(spark, ["Metals, basic", "Construction", None], labels.sector_of) == ["Metals", "Construction", None]
    assert apply(spark, ["C24.1", "24-25", "none", "C24.10", None], labels.extract_code) == [
        d("24.1"), d(24), None, d("24.1"), None]


@pytest.mark.parametrize(
    "location, rule",
    [
        (None, "null"), ("", "empty"), ("|| notes", "pipes"), (PIPE_RULE, "pipes"), ("ID# 7", "id_marker"),
        ("=====", "rule_line"), ("Total #2", "hash"), ("Manufacturing", "listed"), ("Total - World", "listed"),
        ("Total - World: all", "after_cleaning"), (": x", "after_cleaning"), ("China: mainland", None),
        ("Türkiye", None),
    ],
)
def test_indicator_junk_rule(spark, location, rule):
    got = apply(spark, [location], labels.indicator_junk_rule)[0]
    assert got == rule
    kept = apply(spark, [location], labels.keeps_indicator_label)[0]
    assert bool(kept) == (rule in (None, "after_cleaning"))


def test_parameter_labels_and_keywords(spark):
    kept = apply(spark, ["Total - World", "", None, PIPE_RULE, "Manufacturing", "Peru"], labels.keeps_parameter_label)
    assert [bool(k) for k in kept] == [False, False, False, False, True, True]
    match = apply(spark, ["EAF share", "Electric Arc Furnace", "Seafood processing", "Production index", None],
                  lambda c: labels.matches_keywords(c, ("eaf", "arc furnace")))
    assert match == [True, True, True, False, None]


def test_tokens_are_exact(spark):
    assert apply(spark, list(BASE_TOKENS) + [" n/a", "N/A"], cells.is_token) == [True] * len(BASE_TOKENS) + [False, False]


def test_bare_percent_and_strict_modes(spark):
    assert apply(spark, ["3", "1.5%", "0.5"], lambda c: cells.parse_percent(c, bare="percent")) == [
        f8("0.03"), f8("0.015"), f8("0.005")]
    assert apply(spark, ["#REF!", "n/a", "7"], cells.null_tokens) == [None, None, "7"]
    ok = apply(spark, ["1,000", "#REF!", None], lambda c: cells.parse_grouped(c, strict_mode=True))
    assert ok == [d(1000), None, None]
    with pytest.raises(Exception, match="unreadable coefficient cell: #DIV/0!"):
        apply(spark, ["1,000", "#DIV/0!"], lambda c: cells.parse_grouped(c, strict_mode=True))
