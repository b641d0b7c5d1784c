"""Each text operator against a plain Python version on small texts, odd rows and empty tables."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferroflow.llm import chunks, language, mixture, nearcopies, personal, quality, repeats, tokens
from tests.llm.sample_texts import documents, rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = r"[^\x20\x09-\x0d]+"


def test_tokens_equal_the_tokenizers_library(spark):
    # Texts made up for the test: special tokens, unusual white space, characters outside the first plane.
    odd = ["a<|endoftext|>b", "a\x1c\x85　b  c", "😀é" * 50, "don't  I'll 12²", "՘a"]
    data = rows() + [(200 + k, t, None, None, None, None, None) for k, t in enumerate(odd)]
    model = Tokenizer.from_file(VOCABULARY)
    for row in tokens.with_tokens(documents(spark, data), VOCABULARY).collect():
        expected = model.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens == expected
        assert row.decoded == model.decode(expected, skip_special_tokens=False)


def test_long_words_are_encoded_in_windows():
    coder = tokens.encoder(open(VOCABULARY, encoding="utf-8").read())
    text = "".join(np.random.default_rng(1).choice(list("theinandr-="), 3 * coder.window))
    whole = coder.merged(text.encode())
    assert list(coder.long_word(text.encode())) == whole
    assert coder.decode(np.array(whole)) == text


def test_fingerprints(spark):
    docs = documents(spark).selectExpr("*", "text as same", "concat(text, ' and more') as longer")
    found = chunks.with_fingerprints(docs, "text", {"same": "likeness", "longer": "part"}).collect()
    for row in found:
        assert row.text_fingerprint == row.same_fingerprint and row.likeness == 1
        assert 0 <= row.part <= 1 and (len(row.text or "") < 2000 or row.part > 0.5)
    data = np.random.default_rng(2).integers(0, 255, 5000, np.uint8).tobytes()
    assert sum(chunks.chunks(data).values()) == len(data)
    shifted = chunks.share(chunks.chunks(data), chunks.chunks(b"in front" + data))
    assert shifted > 0.9


def test_language_of_held_out_texts(spark):
    filters = language.learn_filters(documents(spark))
    assert filters.languages == ["en", "fr"]
    held_out = documents(spark, [r for r in rows(seed=9) if r[1] and len(r[1]) > 40])
    found = [r for r in language.identify(held_out, filters, "text", "lang").collect() if r.lang]
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    short = [(k, text, None, None, None, None, None) for k, text in enumerate(("a", "ok", "Ω", "?"))]
    for row in language.identify(documents(spark, rows() + short), filters, "text", "text").collect():
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not re.search("[^\\W\\d_]", row.text or ""))


def test_repeats_are_removed_after_their_first_document(spark):
    data = sorted(rows())
    first, words = {}, {r[0]: re.findall(WORD, r[1] or "") for r in data}
    for key, found in words.items():
        for k in range(len(found) - 12):
            first.setdefault(tuple(found[k : k + 13]), key)
    for row in repeats.remove_repeats(documents(spark)).collect():
        found = words[row.doc_id]
        gone = {j for k in range(len(found) - 12) if first[tuple(found[k : k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(found), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(found) if k not in gone)


def test_near_copies_equal_all_pairs(spark):
    sets = {}
    for key, text, *_ in rows():
        found = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    for row in nearcopies.group_copies(documents(spark)).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_crowded_nodes_keep_copies_together(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "LEAF", 8)
    base = [f"w{k}" for k in range(200)]
    data = [(k, " ".join(base[:k] + ["other"] + base[k + 1 :]), *[None] * 5) for k in range(60)]
    assert {r.component_id for r in nearcopies.group_copies(documents(spark, data)).collect()} == {0}


def template_pages(shared: int, own: int, pages: int) -> list[tuple]:
    """Pages of one template that are no near copies, but for each page and the one half the pages later."""
    rng = np.random.default_rng(4)
    start = " ".join(f"t{k}" for k in range(shared))
    ends = [[f"p{k}x{j}" for j in range(own)] for k in range(pages // 2)]
    data = [(k, f"{start} {' '.join(end)}") for k, end in enumerate(ends)]
    data += [(k + len(ends), f"{start} {' '.join(end[: own // 2])} {' '.join(f'q{k}x{j}' for j in range(own - own // 2))}") for k, end in enumerate(ends)]
    return [(*data[k], *[None] * 5) for k in rng.permutation(pages)]


def test_copies_among_pages_of_one_template(spark):
    found = {r.doc_id: r.component_id for r in nearcopies.group_copies(documents(spark, template_pages(200, 42, 600))).collect()}
    assert found == {k: k % 300 for k in range(600)}


def test_copies_between_parts_of_a_crowded_node(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "LEAF", 32)
    found = {r.doc_id: r.component_id for r in nearcopies.group_copies(documents(spark, template_pages(200, 42, 600))).collect()}
    assert found == {k: k % 300 for k in range(600)}


def test_mix_meets_targets_and_reruns_agree(spark):
    data = [(k, "w " * (1 + k % 9), None, "abc"[k % 3] if k % 7 else None, None, None, None) for k in range(900)]
    docs = documents(spark, data).withColumn("size", mixture.word_count("text"))
    found, again = ([(r.kept_row.doc_id, r.kept_row.source, r.size, r.source_size, r.target, r.copies) for r in mixture.with_copies(docs).collect()] for _ in range(2))
    assert sorted(found, key=str) == sorted(again, key=str) and len(found) == 900
    taken, total = Counter(), sum(x[2] for x in found)
    for _, source, size, _, _, copies in found:
        taken[source] += size * copies
        assert 0 <= copies <= 3
    targets = {x[1]: (x[3], x[4]) for x in found}
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    for source, (size, target) in targets.items():
        assert target <= 3 * size and abs(taken[source] - target) <= 20


def valid_card(value: str) -> bool:
    numbers = [int(c) for c in re.sub("[^0-9]", "", value)]
    return 14 <= len(numbers) <= 19 and sum(sum(divmod(n * (1 + k % 2), 10)) for k, n in enumerate(reversed(numbers))) % 10 == 0


PERSONAL = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", valid_card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
]


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    texts = [
        "mail a.b@c.de_x@y.org, +1 (555) 123-4567.", "4111 1111 1111 1111 and 10.0.0.256 or 10.0.0.25.7.8.9.1", None, "a@b", "1" * 5000, "é😀 a@b.co +49-30-1234567",
        "300.1.1.1.5.6.7 4111-1111-1111-1111-1 41111111111111112 4 4111111111111111", "x" * 50000 + "@a.b", "a@b.c. " * 300, "write jo (at) host (dot) com",
    ]
    docs = documents(spark, [(k, t, *[None] * 5) for k, t in enumerate(texts)])
    for row in personal.find_personal(docs).collect():
        text = texts[row.doc_id] or ""
        expected = sorted((m.start(), kind, m.end()) for kind, (rule, valid) in enumerate(PERSONAL) for m in re.finditer(rule, text) if valid(m[0]))
        assert [(s.start, s.kind, s.stop) for s in row.spans if s.sure] == expected
    hidden = docs.join(personal.find_personal(docs), "doc_id").withColumn("hidden", personal.masked(personal.F.col("text"), personal.F.col("spans")))
    assert hidden.where("doc_id = 0").first().hidden == "mail <email><email>, <phone>."


def test_credentials_are_told_from_other_codes(spark):
    # Credentials and commit ids made up for the test.
    codes = [f"{k * 7919 + 13:05d}abcdef{k * 104729 + 7:09d}fedcba{k:04d}90e1" for k in range(40)]
    forms = ['the token = "{}" in it', "api_key: {}", "see commit {} for it", "files/{} are new", "Authorization: Bearer {}"]
    texts = [forms[k % 5].format(code) for k, code in enumerate(codes)] + ["Rechtsschutzversicherungsgesellschaften 4111 1111 1111 1112"]
    for row in personal.find_personal(documents(spark, [(k, t, *[None] * 5) for k, t in enumerate(texts)])).collect():
        code = codes[row.doc_id] if row.doc_id < 40 and row.doc_id % 5 in (0, 1, 4) else None
        assert [(s.kind, s.value) for s in row.spans] == ([(4, code)] if code else [])


def test_quality_tells_shouting_from_prose(spark):
    good = rows(seed=5, count=400)[:400]
    bad = [(1000 + k, " ".join(f"{w.upper()}!!" for w in r[1].split()), *r[2:]) for k, r in enumerate(good) if len(r[1]) > 200][:40]
    good = [(k, *r[1:]) for k, r in enumerate(good)]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r.good for r in quality.judge(documents(spark, good + bad + [(2000, None, *[None] * 5)]), labels).collect()}
    assert np.mean([judged[k] for k in range(1, 400, 2)]) > 0.95
    assert np.mean([judged[r[0]] for r in bad]) < 0.1 and not judged[2000]


def plain_model(texts):
    """The probability of a byte after those before it, by a model of whole texts in plain Python."""
    grams = Counter(padded[k : k + 5] for padded in (b"\n" * 4 + t.encode() for t in texts) for k in range(len(padded) - 4))
    levels = [grams]
    while len(levels) < 5:
        levels.insert(0, Counter(g[1:] for g in levels[0]))
    tables = []
    for level in levels:
        n1, n2, n3, n4 = (max(1, sum(n == k for n in level.values())) for k in (1, 2, 3, 4))
        scale = n1 / (n1 + 2 * n2)
        off = [0] + [min(k, max(0.1, k - (k + 1) * scale * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        total, freed = Counter(), Counter()
        for gram, n in level.items():
            total[gram[:-1]] += n
            freed[gram[:-1]] += off[min(n, 3)]
        tables.append((level, off, total, freed))

    def chance(gram):
        if not gram:
            return 1 / 256
        level, off, total, freed = tables[len(gram) - 1]
        lower, n = chance(gram[1:]), level[gram]
        return (n - off[min(n, 3)] + freed[gram[:-1]] * lower) / total[gram[:-1]] if total[gram[:-1]] else lower

    return chance


def test_quality_equals_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "GATHER", 1000)
    monkeypatch.setattr(quality, "MOST_GRAMS", 3000)
    data = [(k, *r[1:]) for k, r in enumerate(rows(seed=3, count=60)[:60])] + [(60, "ü", *[None] * 5), (61, "", *[None] * 5), (None, "no key", *[None] * 5), (62, "long text " * 900, *[None] * 5)]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 3)] + [(1, 1, 1), (2, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    chance = plain_model([r[1] or "" for r in data[:60:3] if zlib.crc32(str(r[0]).encode()) % 4])
    judged = {r.doc_id: r.perplexity for r in quality.judge(documents(spark, data), labels).collect()}
    assert len(judged) == len(data)
    for key, text, *_ in data:
        padded = b"\n" * 4 + (text or "").encode()
        bits = [-math.log2(chance(padded[k : k + 5])) for k in range(len(padded) - 4)]
        assert judged[key] == (pytest.approx(2 ** (sum(bits) / len(bits)), rel=1e-4) if bits else None)


def test_quality_tells_shuffled_and_repeated_words_from_prose(spark):
    # Sentences made up for the test, from a few hundred invented words.
    dice = np.random.default_rng(4)
    vocabulary = ["".join(dice.choice(["ta", "ri", "mo", "shen", "lo", "ver", "ki"], dice.integers(1, 4))) for _ in range(300)]
    sentence = lambda: " ".join(dice.choice(vocabulary, dice.integers(5, 12))).capitalize() + "."
    good = [" ".join(sentence() for _ in range(20)) for _ in range(600)]
    shuffled = [" ".join(dice.permutation(t.split())) for t in good[:100]]
    repeated = [" ".join(t.split()[:2] * 80) for t in good[:100]]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 600, 2)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r.good for r in quality.judge(documents(spark, [(k, t, "en", *[None] * 4) for k, t in enumerate(good + shuffled + repeated)]), labels).collect()}
    passed = [np.mean([judged[k] for k in group]) for group in (range(1, 600, 2), range(600, 700), range(700, 800))]
    assert passed[0] > 0.97 and max(passed[1:]) < 0.2, passed


def test_a_language_keeps_its_own_bounds_where_length_classes_are_small(spark, monkeypatch):
    monkeypatch.setattr(quality, "LEAST_GROUP", 201)
    good = [(k, *r[1:]) for k, r in enumerate(rows(seed=5, count=200)[:200])]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(200)], "doc_id long, quality int, toxic int")
    judged = quality.judge(documents(spark, good), labels).collect()
    bounds = {lang: {(r.lowest, r.highest) for r in judged if good[r.doc_id][2] == lang} for lang in ("en", "fr")}
    assert len(bounds["en"]) == len(bounds["fr"]) == 1 and bounds["en"] != bounds["fr"]


def test_empty_tables(spark):
    empty = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        tokens.with_tokens(empty, VOCABULARY), repeats.remove_repeats(empty), nearcopies.group_copies(empty), personal.find_personal(empty), quality.judge(empty, labels),
        mixture.with_copies(empty.withColumn("size", mixture.word_count("text"))), language.identify(empty, language.learn_filters(empty), "text", "doc_id"),
        chunks.with_fingerprints(empty, "text", {"lang": "likeness"}),
    ]
    assert [r.count() for r in results] == [0] * len(results)
