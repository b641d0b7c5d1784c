"""Streaming jobs over made-up deliveries: late copies, restarts and replacement of touched rows."""

from datetime import datetime
from decimal import Decimal

from ferroflow.config import SHEET_YEARS
from ferroflow.functions import cells
from ferroflow.operators import read_years
from ferroflow.operators.reshape import PACKED_COL, pack_years
from ferroflow.plans.forecast import ForecastModel, clean_indicators
from ferroflow.sources.store import read_stored
from ferroflow.sources.tables import SCHEMAS
from ferroflow.streaming import jobs as streams


def sheet_row(location, row_no, value, loaded_at, workbook_id=1):
    years = {y: None for y in SHEET_YEARS}
    years[2010] = value
    return (location, "Production index", "Metals, basic", "C24", "test", None, *years.values(), workbook_id,
            row_no, loaded_at)


def land(spark, rows, path):
    spark.createDataFrame(rows, SCHEMAS["indicator_sheet"]).coalesce(1).write.mode("append").parquet(path)


def test_late_copies_add_nothing_across_restarts(spark, scratch):
    landing, output, ckpt = f"{scratch}/landing", f"{scratch}/series", f"{scratch}/ckpt"
    first = [sheet_row("Peru", 2, "10", datetime(2024, 1, 1)), sheet_row("Chile", 3, "20", datetime(2024, 1, 1)),
             sheet_row("Chile", 3, "20", datetime(2024, 1, 1))]
    land(spark, first, landing)
    streams.stream_clean_indicators(spark, landing, output, ckpt).awaitTermination()
    # After a restart: a late, different copy of row 2 and a new row 4.
    later = [sheet_row("Peru", 2, "99", datetime(2024, 3, 1)), sheet_row("Total - World", 4, "1", datetime(2024, 3, 1))]
    land(spark, later, landing)
    streams.stream_clean_indicators(spark, landing, output, ckpt).awaitTermination()
    got = sorted((r.row_no, r.country, str(r.value)) for r in streams.read_stream_output(spark, output).collect())
    assert got == [(2, "Peru", "10.000000"), (3, "Chile", "20.000000")]
    batch = clean_indicators(spark.read.parquet(landing))
    assert sorted((r.row_no, r.country, str(r.value)) for r in batch.collect()) == got


def test_cell_quality_counts_each_sheet_row_once(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    land(spark, [sheet_row("Peru", 2, "10", datetime(2024, 1, 1)), sheet_row("Peru", 3, "#REF!", datetime(2024, 1, 1))],
         landing)
    streams.stream_cell_quality(spark, landing, scratch, ckpt).awaitTermination()
    land(spark, [sheet_row("Peru", 2, "n/a", datetime(2024, 2, 1)), sheet_row("Peru", 5, "1-2", datetime(2024, 2, 1))],
         landing)
    streams.stream_cell_quality(spark, landing, scratch, ckpt).awaitTermination()
    rows = {r.year: r for r in read_stored(spark, scratch, "marts", "cell_quality").collect()}
    assert rows[2010].cells == 3 and rows[2010].number == 1 and rows[2010].token == 1 and rows[2010].range == 1
    assert rows[1995].cells == 3 and rows[1995].missing == 3


def test_packed_cells_read_like_columns(spark):
    texts = ["1,050", None, "", "12\n", "\n12", "45%", " 30 ", "n/a", "7"]
    years = {y: texts[i % len(texts)] for i, y in enumerate(SHEET_YEARS)}
    row = ("Peru", "Production index", "Metals, basic", "C24", "test", None, *years.values(), 1, 2, datetime(2024, 1, 1))
    rows = spark.createDataFrame([row], SCHEMAS["indicator_sheet"])
    packed = rows.select("row_no", pack_years(rows, SHEET_YEARS).alias(PACKED_COL))
    for read in (cells.parse_measure, cells.parse_share):
        for wanted in (SHEET_YEARS, range(2003, 2034)):
            expected = read_years(rows, ["row_no"], wanted, read).select("row_no", "year", "value").collect()
            assert expected and sorted(read_years(packed, ["row_no"], wanted, read).select("row_no", "year", "value").collect()) == sorted(expected)


def test_dashboard_follows_late_rows_and_keeps_cells_packed(spark, scratch):
    # Deliveries made up for this test: parameters and an override come after the sheet rows they belong to.
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    batches = [
        {"indicator_sheet": [sheet_row("Peru", 2, "10", early), sheet_row("Chile", 2, "20", early, 2005)]},
        {"parameter_sheet": [("Peru", "Production index", "0.9", "2", "1", "1%", None, 1, 2, late)],
         "indicator_sheet": [sheet_row("Peru", 2, "99", late)]},
        {"steel_overrides": [("Chile", 2012, Decimal(7), 2005, "analyst", late)]},
    ]
    landings = {n: f"{scratch}/landing/{n}" for n in streams.DASHBOARD_INPUTS}
    for batch in batches:
        for name, path in landings.items():
            spark.createDataFrame(batch.get(name, []), SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)
        streams.stream_dashboard_refresh(spark, landings, scratch, f"{scratch}/ckpt").awaitTermination()
    expected = ForecastModel(*[spark.read.schema(SCHEMAS[n]).parquet(landings[n]) for n in streams.DASHBOARD_INPUTS]).steel_dashboard
    stored = read_stored(spark, scratch, "marts", "steel_dashboard").select(*expected.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
    assert sorted((r.country, r.year, int(r.crude_steel_tons_thousands)) for r in stored.collect()) == [("Chile", 2012, 7), ("Peru", 2010, 21)]
    # Year cells are kept as one text, whatever the number of years.
    kept = spark.read.parquet(f"{scratch}/ckpt/bronze").columns
    assert PACKED_COL in kept and "y2010" not in kept
