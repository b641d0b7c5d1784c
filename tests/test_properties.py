"""Properties checked against brute-force Python versions on generated cells and rows."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ferroflow.functions import cells
from ferroflow.operators import first_copies, merge_by_priority, unpivot_years

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
LIMIT = Decimal("1e12")


def measure_by_hand(text):
    """Plain-Python reading of an indicator cell, written from the rule, not from the code."""
    if text is None:
        return None
    s = "".join(ch for ch in text if ch not in " ,$%")
    if not NUMBER.fullmatch(s):
        return None
    try:
        value = Decimal(s).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < LIMIT else None


cell_text = st.one_of(
    st.none(),
    st.sampled_from(["#REF!", "n/a", "", "-", "|", "NA", "10-20", "1,234.5", "$1,050.5", "45%", " 98.1 ", "1.2E+03",
                     "−12.5", "12.5d", "1e30", ".5", "5.", "+3", "0.0000005"]),
    st.text(alphabet="0123456789.,-+eE $%", max_size=12),
    st.decimals(allow_nan=False, allow_infinity=False, places=7, min_value=-10**13, max_value=10**13).map(str),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(cell_text, min_size=1, max_size=40))
def test_parse_measure_matches_hand_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(cells.parse_measure("v")).collect()]
    assert got == [measure_by_hand(t) for t in texts]


keyed_rows = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["A", "B", None]), st.integers(0, 5)),
    max_size=30,
)


@SETTINGS
@given(keyed_rows, keyed_rows, keyed_rows)
def test_merge_by_priority_equals_window_form(spark, t1, t2, t3):
    schema = "k1 int, k2 string, v int"
    tiers = [spark.createDataFrame(t, schema).withColumn("tier", F.lit(i)) for i, t in enumerate((t1, t2, t3))]
    merged = merge_by_priority(tiers, ["k1", "k2"])
    union = tiers[0].unionByName(tiers[1]).unionByName(tiers[2])
    best = union.withColumn("best", F.min("tier").over(Window.partitionBy("k1", "k2")))
    null_key = F.col("k1").isNull() | F.col("k2").isNull()
    window_form = best.where(null_key | (F.col("tier") == F.col("best"))).drop("best")
    assert sorted(merged.collect(), key=repr) == sorted(window_form.collect(), key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(0, 1000), st.text(max_size=3)), max_size=40))
def test_first_copies_keeps_the_earliest(spark, rows):
    df = spark.createDataFrame(rows, "workbook_id int, row_no int, loaded_at int, payload string")
    got = {(r.workbook_id, r.row_no): r.payload for r in first_copies(df).collect()}
    earliest = {}
    for wb, row, t, payload in rows:
        if (wb, row) not in earliest or t < earliest[(wb, row)][0]:
            earliest[(wb, row)] = (t, payload)
    assert set(got) == set(earliest)
    for key, (t, payload) in earliest.items():
        ties = {p for w, r, tt, p in rows if (w, r) == key and tt == t}
        assert got[key] in ties


def test_unpivot_yields_rows_times_years(spark):
    df = spark.createDataFrame([(1, "a", None, "x"), (2, "b", "y", None)], "id int, name string, y2001 string, `2002` string")
    long = unpivot_years(df, ["id", "name"])
    assert long.count() == 2 * 2
    assert sorted((r.id, r.year, r.cell) for r in long.collect()) == [(1, 2001, None), (1, 2002, "x"), (2, 2001, "y"), (2, 2002, None)]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from ferroflow.plans.forecast import ForecastModel
    from ferroflow.sources.tables import read_table

    folder = str(data_dir / "sf0.001")
    sheet = read_table(spark, folder, "indicator_sheet")
    params = read_table(spark, folder, "parameter_sheet")
    overrides = read_table(spark, folder, "steel_overrides")
    base = ForecastModel(sheet, params, overrides).steel_dashboard.collect()
    shuffled = ForecastModel(sheet.repartition(7), params.repartition(3), overrides.repartition(5)).steel_dashboard
    assert sorted(base) == sorted(shuffled.collect())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50)), min_size=1, max_size=300))
def test_exact_median_matches_sorting(spark, rows):
    from statistics import median

    from ferroflow.plans.rounds import exact_median

    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.n, r.median, r.low, r.high) for r in exact_median(df, ["g"], "v", buckets=4, accuracy=100).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: (len(vs), float(median(vs)), min(vs), max(vs)) for g, vs in groups.items()}
    assert got == want
