"""Importance resampling against a plain Python version."""

import hashlib
import math
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from ferroflow.llm import importance
from tests.llm.sample_texts import documents, rows

RUN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = RUN.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def expected(data, target, percent):
    corpus, wanted = Counter(), Counter()
    for row in data:
        corpus.update(buckets(row[1])[1])
    for text in target:
        wanted.update(buckets(text)[1])
    s, t = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in corpus}
    found = {}
    for key, text, *_ in data:
        words, runs = buckets(text)
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        found[key] = [words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((k for k in found if found[k][0] >= 20), key=lambda k: (-found[k][3], k))
    drawn = {k: n for n, k in enumerate(able[: percent * len(able) // 100], 1)}
    return {k: (*x[1:], drawn.get(k)) for k, x in found.items()}


@pytest.mark.parametrize("percent", [5, 40, 100])
def test_drawn_documents(spark, monkeypatch, percent):
    monkeypatch.setattr(importance, "PIECE", 100)
    data = rows(count=120)
    data = [(k, *row[1:]) for k, row in enumerate(data)]
    target = [row[1] for row in data[:7]] + [None, "", "Déjà VU 42"]
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance.resample(documents(spark, data), wanted, percent=percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(data, target, percent)


def test_the_bracket_widens_until_it_holds_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(importance, "MARGIN", 1e-9)
    # Many equal scores: the cutoff lies within a tie.
    scores = spark.createDataFrame([(k, k % 7) for k in range(5000)], "doc_id long, score long")
    order = sorted(range(5000), key=lambda k: (-(k % 7), k))
    for wanted in (1, 714, 2500, 5000):
        assert tuple(importance.cutoff(scores, wanted, 5000)) == (order[wanted - 1] % 7, order[wanted - 1])


def test_odd_rows_and_empty_tables(spark):
    data = [(None, "word " * 30, None, None, None, None, None), (1, "word " * 30, None, None, None, None, None), (1, "word " * 30, None, None, None, None, None)]
    found = importance.resample(documents(spark, data), documents(spark, []), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2]
    assert next(r for r in found if r.doc_id is None).score is None
    assert importance.resample(documents(spark, []), documents(spark, data)).collect() == []


def test_pieces_do_not_change_runs(monkeypatch):
    text = ("ab é cdé-f  1 2 3 " * 50).encode()
    whole = np.sort(np.concatenate([found for _, found in importance.run_buckets(text)]))
    for piece in (1, 2, 7, 64):
        monkeypatch.setattr(importance, "PIECE", piece)
        assert (np.sort(np.concatenate([found for _, found in importance.run_buckets(text)])) == whole).all()
    assert len(whole) == sum(len(list(x)) for x in ([*range(350)], pairwise(range(350)), range(348)))
