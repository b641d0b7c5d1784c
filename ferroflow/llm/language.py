"""Language identification with one Bloom filter for all languages.

Each position of the filter holds a mask with a bit per language, so looking up an n-gram's positions and
combining their masks tells every language that contains it. A text is given the language that most of its
n-grams belong to, after taking off the hits that chance alone would give in that language's filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferroflow.llm.columns import byte_rows, map_batches
from ferroflow.llm.words import LOWER, mix

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BLOCK = 1 << 18


def grams(data: np.ndarray) -> np.ndarray:
    """The 4 bytes at each place of a text, in one number each; A to Z count as lower case."""
    padded = np.full(len(data) + 2, ord(" "), np.uint32)
    padded[1:-1] = LOWER[data]
    return padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)


@dataclass
class Filters:
    """The languages in order, and a mask for each position; languages beyond 64 use further rows of masks.

    usual: the language that most documents have, for texts that fit none.
    """

    languages: list[str]
    masks: np.ndarray
    hashes: int
    usual: str = UNKNOWN

    @classmethod
    def build(cls, languages: list[str], codes: np.ndarray, owner: np.ndarray, hashes: int = 3, bits_each: int = 16) -> Filters:
        """codes and owner: an n-gram and the index of a language that contains it, in each place."""
        size = 1 << max(10, int(len(codes) * bits_each / max(1, len(languages))).bit_length())
        filters = cls(languages, np.zeros((max(1, -(-len(languages) // 64)), size), np.uint64), hashes)
        for places in filters.places(codes):
            np.bitwise_or.at(filters.masks, (owner // 64, places), np.uint64(1) << (owner % 64).astype(np.uint64))
        return filters

    def places(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        spread, last = mix(codes.astype(np.uint64)), np.uint64(self.masks.shape[1] - 1)
        for k in range(self.hashes):
            yield (spread >> np.uint64(20 * k)) & last

    def chance(self) -> np.ndarray:
        """For each language, how often an n-gram that it does not contain is found all the same."""
        return np.array([((self.masks[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(self.languages))]) ** self.hashes

    def hits(self, data: np.ndarray) -> tuple[int, np.ndarray]:
        """The number of n-grams of a text, and how many each language contains."""
        total, found = 0, np.zeros(len(self.languages))
        for at in range(0, len(data), BLOCK):
            codes = grams(data[at : at + BLOCK])
            total += len(codes)
            places = list(self.places(codes))
            for row, masks in enumerate(self.masks):
                common = masks[places[0]]
                for more in places[1:]:
                    common = common & masks[more]
                kinds, counts = np.unique(common, return_counts=True) if len(self.languages) > 8 else (np.arange(256, dtype=np.uint64), np.bincount(common.astype(np.int64), minlength=256))
                for k in range(64 * row, min(64 * row + 64, len(self.languages))):
                    found[k] += counts[(kinds >> np.uint64(k % 64)) & np.uint64(1) == 1].sum()
        return total, found


def learn_filters(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = 4000) -> Filters:
    """Fit the filters on about ``per_language`` documents of each language, chosen by a hash of their text.

    An n-gram belongs to each language where it is at least a third as frequent as in the language that uses
    it most. The bounded number of documents also bounds the n-grams that reach the driver.
    Rows without text or language are passed over; without any rows there are no languages.
    """
    known = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Filters([], np.zeros((1, 1024), np.uint64), 3)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    chosen = known.where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            rows = [grams(x) for x in byte_rows(batch.column(0))]
            for name in set(names.tolist()):
                codes, counts = np.unique(np.concatenate([rows[k] for k in np.flatnonzero(names == name)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    counts = map_batches(chosen, count, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rate = F.col("n") / F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("lang")]
    rates = counts.where("n > 1").groupBy("gram").agg(F.collect_list(F.struct("lang", rate.alias("rate"))).alias("uses"), F.max(rate).alias("top"))
    belongs = rates.select("gram", F.explode(F.filter("uses", lambda u: u["rate"] * 3 >= F.col("top"))["lang"]).alias("lang")).toArrow()
    languages = sorted(totals)
    index = {name: k for k, name in enumerate(languages)}
    filters = Filters.build(languages, belongs["gram"].to_numpy(), np.array([index[x] for x in belongs["lang"].to_pylist()], np.int64))
    filters.usual = min(sizes, key=lambda name: (-sizes[name], name))
    return filters


def identify(docs: DataFrame, filters: Filters, text: str = "text", *keep: str | Column) -> DataFrame:
    """The columns ``keep``, then lang_pred and score (0 to 1: the winner's part of all corrected hits).

    Whole texts count. A text that is null or has no letter is ``und`` with score 0. One whose
    n-grams belong to no language gets the most frequent language, with score 0; ties go to the first language in order.
    """
    rows = docs.select(F.col(text).alias("text"), F.struct(*keep).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept_type = rows.schema["kept"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        chance = filters.chance()
        for batch in batches:
            names, scores = [], []
            for data in byte_rows(batch.column(0)):
                name, score = UNKNOWN, 0.0
                if filters.languages and any(LETTER.search(data[k : k + BLOCK].tobytes().decode(errors="ignore")) for k in range(0, len(data), BLOCK)):
                    name = filters.usual
                    total, hits = filters.hits(data)
                    likely = np.maximum(hits - total * chance, 0) / (1 - np.minimum(chance, 0.999))
                    if likely.any():
                        name, score = filters.languages[int(likely.argmax())], float(likely.max() / likely.sum())
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["kept", "lang_pred", "score"])

    return map_batches(rows, run, f"kept {kept_type}, lang_pred string, score double").select("kept.*", "lang_pred", "score")
