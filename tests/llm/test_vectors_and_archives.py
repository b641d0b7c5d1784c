"""Vector search against brute force, and web archives written and read back."""

import base64
import hashlib
import io

import numpy as np

from ferroflow.llm import nearest, webarchive


def test_clustered_vectors_need_few_visits(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 2000)] + rng.normal(size=(2000, 16)) / 20
    assert nearest.share_for(nearest.fit(vectors, 32), vectors, 5, 0.95) < 0.2
    # Small blocks and groups, so that crowded cells of vectors and of queries are spread.
    monkeypatch.setattr(nearest, "BLOCK", 30)
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 4)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.search(rows, rows.where("vec_id % 20 = 0"), centroids=32).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = units[::20] @ units.T
    cosines[np.arange(100), np.arange(0, 2000, 20)] = -1
    exact = {(20 * k, int(j)) for k, row in enumerate(np.argsort(-cosines, axis=1)[:, :5]) for j in row}
    assert len(found) == len(exact) and len(found & exact) >= 0.9 * len(exact)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:160] = vectors[100]
    data = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    rows = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest.search(rows, rows.where("vec_id % 20 = 0"), share=1.0, centroids=8).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float)
    assert sorted(found) == list(range(0, 600, 20))
    for query, best in found.items():
        scores = (exact * exact[query]).sum(1) / (np.sqrt((exact * exact).sum(1)) * np.sqrt((exact[query] ** 2).sum()))
        order = [k for k in np.lexsort((np.arange(600), -scores)) if k != query][:5]
        assert [k for k, _ in best] == order and np.allclose([s for _, s in best], scores[order])
    partial = nearest.search(rows, rows.where("vec_id % 20 = 0"), centroids=8).collect()
    assert sum((r.vec_id, r.score) in found[r.query_id] for r in partial) >= 0.9 * 5 * len(found)
    assert nearest.search(rows.limit(0), rows).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, None, "same"), (3, "http://c", "same"), (4, "http://d\r\nX: y", None), (5, "http://e", ""), (6, "http://f", "x" * 3_000_000)]
    webarchive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/pages")
    found = {r.record_id: r for r in webarchive.read_archives(spark, f"{scratch}/pages").collect()}
    for key, _, html in pages:
        row, payload = found[f"<urn:page:{key}>"], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == {3: "<urn:page:2>", 5: "<urn:page:4>"}.get(key)
        assert row.payload == (None if row.refers_to else payload)
    some = webarchive.read_archives(spark, f"{scratch}/pages", payload=False).where("record_type = 'revisit'")
    assert {r.record_id for r in some.collect()} == {"<urn:page:3>", "<urn:page:5>"}


def test_filtered_records_are_passed_over():
    # A small archive made up for the test.
    record = lambda kind, body: f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    source = io.BytesIO(record("warcinfo", "WARC/1.1") + record("resource", "two") + record("metadata", ""))
    assert [(r[0], r[-1]) for r in webarchive.read_records(source, [("warc-type", "is", "resource")])] == [("resource", b"two")]
