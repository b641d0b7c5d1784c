"""Spelling variants against a plain Python version that compares all pairs."""

import random
import re
from collections import Counter

from ferroflow.llm import spelling
from tests.llm.sample_texts import documents


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts):
    lower = ["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") for text in texts]
    counts = Counter(w for text in lower for w in re.findall(r"[a-zÀ-ÿ]+", text))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


def made_up(seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 11))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, range(1, 251), k=200)) for _ in range(40)]
    return [*texts, None, "", "ABBAé abbaé-ABBAé ÀBBAÉ×÷ 'abbaé", "b" * 5000 + " " + "b" * 4999, ("b" * 5000 + " " + "b" * 4999 + " ") * 3]


def grouped(spark, texts):
    data = [(k, text, None, None, None, None, None) for k, text in enumerate(texts)]
    return [tuple(r) for r in spelling.group_variants(documents(spark, data)).collect()]


def test_variants(spark):
    texts = made_up()
    found = grouped(spark, texts)
    assert len(found) == len(set(found)) and set(found) == expected(texts)


def test_crowded_blocks_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 4)
    texts = made_up(2)
    assert set(grouped(spark, texts)) == expected(texts)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaaaaaa"[: 9 - k] + "b" * k for k in range(7)]
    texts = [" ".join([word] * (3 << k)) for k, word in enumerate(chain)]
    assert {(r[0], r[2]) for r in grouped(spark, texts)} == {(word, chain[-1]) for word in chain}


def test_no_words(spark):
    assert grouped(spark, []) == grouped(spark, [None, "", "word ab"]) == []
