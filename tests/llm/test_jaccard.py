"""The shingle join against a plain Python version that compares all pairs."""

import random
import re

import pytest

from ferroflow.llm import jaccard, nearcopies
from tests.llm.sample_texts import documents, rows


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()


def expected(data):
    sets = {row[0]: shingle_set(row[1]) for row in data}
    parent = {key: key for key in sets}

    def top(key):
        while parent[key] != key:
            key = parent[key]
        return key

    keys = sorted(sets)
    for a in keys:
        for b in keys:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                one, other = sorted((top(a), top(b)))
                parent[other] = one
    return {(key, len(found), top(key)) for key, found in sets.items()}


def family(rng, words, copies, edits):
    """Copies of one made-up text, each with a few words changed, added or left out."""
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            at = rng.randrange(len(text))
            text[at : at + rng.choice([0, 1, 1])] = rng.choice([[], [f"w{rng.randrange(5000)}"]])
        yield " ".join(text)


@pytest.mark.parametrize("crowded", [False, True])
def test_components(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(nearcopies, "LEAF", 8)
    rng = random.Random(3)
    texts = [row[1] for row in rows()]
    for words in (1, 3, 4, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 22, 25, 40, 90, 300):
        texts += family(rng, words, 14, 1 + words // 25)
    passage = " ".join(f"p{k}" for k in range(60))
    texts += [f"{text} {passage}" for text in family(rng, 30, 20, 3)] + [f"{k} {passage} {k}" for k in range(30)]
    data = [(11 * k % 1009, text, None, None, None, None, None) for k, text in enumerate(texts)]
    found = [tuple(r) for r in jaccard.join_similar(documents(spark, data)).collect()]
    assert len(found) == len(data) and set(found) == expected(data)


def test_odd_keys_and_empty_tables(spark):
    # The same made-up text without a key, and twice under one.
    data = [(key, "one two three four five", None, None, None, None, None) for key in (None, 3, 3, 5)]
    found = jaccard.join_similar(documents(spark, data)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found if r.doc_id) == [(3, 2, 3), (3, 2, 3), (5, 2, 3)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert jaccard.join_similar(documents(spark, [])).collect() == []


def test_sizes_of_small_sets():
    assert jaccard.subsets(jaccard.SMALL) <= 2 * jaccard.SMALL < jaccard.subsets(jaccard.SMALL + 1)
    assert 100 * jaccard.ENTERED >= 85 * (jaccard.SMALL + 1) > 100 * (jaccard.ENTERED - 1)
