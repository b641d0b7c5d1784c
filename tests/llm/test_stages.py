"""Every pipeline stage on odd rows: null and repeated keys, clashing column names, empty tables."""

import pytest

from ferroflow.llm import mixture, stages
from tests.llm.sample_texts import documents, rows


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(k, 1, 0) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def odd(spark, data):
    return documents(spark, data).withColumnsRenamed({"score": "spans", "component_id": "kept"})


def test_good_text_is_judged_row_by_row(spark, folder):
    good = [(k, *row[1:]) for k, row in enumerate(rows(seed=5, count=400)[:400])]
    shouted = " ".join(f"{w.upper()}!!" for w in good[1][1].split() * 5)
    # The same key stands for a good and a bad text, and two rows have none. All texts are made up.
    more = [(900, shouted, "en", "a", 1, "x", "y"), (900, good[5][1], "en", "a", 1, "x", "y"), (None, good[3][1], "en", "a", 1, "x", "y"), (None, shouted, "en", "a", 1, "x", "y"), (7, None, "en", "a", 1, "x", "y")]
    kept = stages.keep_good_text(spark, odd(spark, good + more), folder)
    found = [tuple(r) for r in kept.collect()]
    assert kept.columns == odd(spark, []).columns
    assert not [r for r in found if r[1] in (shouted, None)]
    assert {more[1], more[2]} <= {*found} and len(found) > 380 and set(found) <= {*good, *more}


def test_one_near_copy_stays(spark, folder):
    text, other = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    data = [(None, text), (None, text), (3, text), (4, other), (4, other), (4, "a " + text + " " + other), (5, None), (None, "")]
    found = stages.keep_one_near_copy(spark, odd(spark, [(*r, None, "a", 1, "x", "y") for r in data]), folder).collect()
    assert sorted(r.text or "" for r in found) == sorted(["", "", text, other, "a " + text + " " + other])


def test_personal_data_is_masked_in_every_row(spark, folder):
    # Addresses made up for the test.
    data = [(None, "write to jo@example.org now"), (2, "plain words here"), (2, "jo@example.org or 10.0.0.1"), (3, None), (4, "")]
    found = stages.mask_personal_data(spark, odd(spark, [(*r, "en", None, 99, "x", "y") for r in data]), folder)
    expected = {(None, "write to <email> now", 20), (2, "plain words here", 99), (2, "<email> or <ip>", 15), (3, None, 99), (4, "", 99)}
    assert {(r.doc_id, r.text, r.n_chars) for r in found.collect()} == expected
    assert {(r.kept, r.spans) for r in found.collect()} == {("x", "y")}


def test_offsets_differ_between_sources_and_seeds(spark):
    # Twenty large sources and one-word ones that expect less than half a copy each.
    data = [(k, "w " * 10, None, f"s{k % 40:02}", 1, "x", "y") for k in range(40)]
    docs = documents(spark, data).withColumn("size", mixture.word_count("text"))
    taken = [frozenset(r.kept_row.doc_id for r in mixture.with_copies(docs, weights=(9, 1), seed=seed).collect() if r.copies) for seed in range(4)]
    assert len(set(taken)) > 1 and any(k % 2 for k in frozenset.union(*taken))


def test_empty_documents(spark, folder, data_dir):
    docs = odd(spark, [])
    for stage in (stages.keep_good_text, stages.keep_one_near_copy, stages.mask_personal_data, stages.mix_sources):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.count() == 0
    assert stages.encode(spark, docs, folder).count() == 0
