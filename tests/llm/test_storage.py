"""Results stored on the way."""

from ferroflow.llm.storage import stored


def test_stored_results_are_the_same_rows_in_small_files(spark):
    rows = spark.createDataFrame([(1, "one"), (2, None), (2, None)], "id long, text string")
    found = stored(rows)
    assert found.schema == rows.schema and sorted(map(tuple, found.collect()), key=str) == [(1, "one"), (2, None), (2, None)]
    assert found.inputFiles() and all(name.endswith(".zstd.parquet") for name in found.inputFiles())
