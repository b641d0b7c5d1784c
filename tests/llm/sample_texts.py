"""Small made-up documents for the text operators, odd rows included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, score string"
SYLLABLES = {"en": "the ing and tion er or wh".split(), "fr": "le eau ç é que ment oi".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def rows(seed: int = 1, count: int = 60) -> list[tuple]:
    """Prose in two languages, copies, near copies, a shared passage, nulls, empty, very long and very short texts."""
    rng = random.Random(seed)
    texts = [(prose(rng, lang, rng.randint(5, 120)), lang) for lang in ("en", "fr") for _ in range(count // 2)]
    passage = prose(rng, "en", 20)
    near = texts[0][0].split()
    near[len(near) // 2] = "changed"
    texts += [texts[0], texts[0], (" ".join(near), "en"), (f"{texts[3][0]} {passage}", "en"), (f"{passage} {texts[4][0]}", None)]
    texts += [(None, "en"), ("", "fr"), (" \n\t", None), ("one", "en"), ("123 !!", "en"), ("ab " * 30000, "en"), ("x" * 70000, None)]
    return [(7 * k % 101, text, lang, [None, "a", "b", ""][k % 4], None if text is None else len(text), "clash", "clash") for k, (text, lang) in enumerate(texts)]


def documents(spark: SparkSession, data: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(3)
