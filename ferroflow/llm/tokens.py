"""Byte-pair tokens: a streaming encoder that emits a token as soon as later text cannot change it.

Merges are applied by rank. When text is appended, a merge of rank r can only disturb the last settled
token if its right part begins with a token that an earlier merge has disturbed. Following these chains
through the merge list once gives the *lookahead*: the number of bytes behind a token after which it is
final, whatever follows. So a word of any length is encoded in windows of bounded size.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferroflow.llm.columns import map_batches

# The split pattern of byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space after other text always begins a new word, so a text can be cut there.
CUT = regex.compile(r"(?<=\S)(?=\s)")
BLOCK = 1 << 18
REMEMBERED = 1 << 19
SHORT = 48
# The same pattern for the built-in, faster engine; it treats the characters in UNUSUAL differently.
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
UNUSUAL = re.compile("[\x1c-\x1f\u00b2\u00b3\u00b9\u00bc-\u00be\u0530-\U0010ffff]")


# Letters and digits added after Unicode 16 (hexadecimal): vocabularies split them like symbols.
NEWER = """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959
10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11df1 16ea0-16eb8 16ebb-16ed3 16ff2-16ff3 187f8-187ff 18cd6-18cda
18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96
1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e
2cea2-2cead 323b0-33479 3d000-3fc3f
"""
AS_SYMBOL = {c: "\u00a4" for a, _, b in (x.partition("-") for x in NEWER.split()) for c in range(int(a, 16), int(b or a, 16) + 1)}


def split_words(text: str) -> list[str]:
    """The words that merges are confined to; together they are the text."""
    if text.isascii() and text.isprintable() or not UNUSUAL.search(text):
        return PLAIN_WORDS.findall(text)
    ends = list(accumulate(map(len, WORDS.findall(text.translate(AS_SYMBOL)))))
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Lists:
    """Many short lists of numbers in one array, read back in any order."""

    def __init__(self, lists: list | None = None, kind: type = np.int32):
        self.values, self.starts, self.sizes = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if lists:
            self.add(np.concatenate([np.asarray(x, kind) for x in lists]), np.array([len(x) for x in lists]))

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, np.cumsum(sizes) - sizes + len(self.values)])
        self.values, self.sizes = np.concatenate([self.values, values]), np.concatenate([self.sizes, sizes])

    def joined(self, which: np.ndarray) -> np.ndarray:
        """The chosen lists one after another."""
        sizes = self.sizes[which]
        shift = self.starts[which] - (np.cumsum(sizes) - sizes)
        return self.values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


class Encoder:
    """Encodes texts to token ids and decodes them, for one byte-level vocabulary file's content."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        letters = byte_alphabet()
        ids = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        merges = [tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs]
        self.single = np.array([ids[bytes([b])] for b in range(256)])
        self.product = np.array([*(ids[a + b] for a, b in merges), 0])
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in merges])
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        named = ids | {text.encode(): i for text, i in self.special.items()}
        content = [b""] * (max(named.values()) + 1)
        for token, i in named.items():
            content[i] = token
        self.length = [len(token) for token in content]
        self.content = Lists([np.frombuffer(token, np.uint8) for token in content], np.uint8)
        self.lookahead = lookahead(merges)
        self.window = max(4096, 4 * (self.lookahead + max(map(len, ids))))
        names = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, int] = {}
        self.tokens = Lists()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, or the number of merges where there is none."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_of[at], len(self.keys))

    def merged_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to many short pieces side by side: in each, the lowest rank and leftmost pair first.

        Returns the tokens of all pieces in a row, and how many each piece has.
        """
        sizes = np.array([len(p) for p in pieces])
        tokens = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner, none = np.repeat(np.arange(len(pieces)), sizes), len(self.keys)

        def pair_ranks(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(tokens) - 1)
            return np.where((after > at) & (owner[at] == owner[after]), self.ranks(tokens[at], tokens[after]), none)

        rank = pair_ranks(np.arange(len(tokens)))
        while True:
            lowest = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            found = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank < none))
            if not len(found):
                break
            at = found[np.r_[True, owner[found[1:]] != owner[found[:-1]]]]
            tokens[at] = self.product[rank[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            sizes[owner[at]] -= 1
            tokens, owner, rank = tokens[keep], owner[keep], rank[keep]
            at -= np.arange(len(at))
            changed = np.concatenate([at, np.maximum(at - 1, 0)])
            rank[changed] = pair_ranks(changed)
        return tokens, sizes

    def merged(self, piece: bytes) -> list[int]:
        """Apply the merges to one long piece, with a heap of pairs."""
        tokens = self.single[np.frombuffer(piece, np.uint8)].tolist()
        merges, count = self.merges, len(tokens)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < count and (m := merges.get((tokens[left], tokens[after[left]]))):
                heapq.heappush(heap, (m[0], left, m[1], tokens[left], tokens[after[left]]))

        for k in range(count):
            offer(k)
        while heap:
            _, k, product, left, right = heapq.heappop(heap)
            gone = after[k]
            if tokens[k] != left or gone >= count or tokens[gone] != right:
                continue
            tokens[k], tokens[gone], after[k] = product, -1, after[gone]
            if after[k] < count:
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [t for t in tokens if t >= 0]

    def long_word(self, piece: bytes) -> Iterator[int]:
        """Token ids of a long word, window by window; a token leaves once the lookahead behind it is read."""
        start = 0
        while len(piece) - start > self.window:
            stable = start + self.window - self.lookahead
            for token in self.merged(piece[start : start + self.window]):
                if start + self.length[token] > stable:
                    break
                start += self.length[token]
                yield token
        yield from self.merged(piece[start:])

    def learn(self, pieces: set[str]) -> None:
        """Remember the tokens of words that were not met before."""
        new = {p for p in pieces if p not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.tokens, new = {}, Lists(), pieces
        short, long = [p for p in new if len(p) <= SHORT], [p for p in new if len(p) > SHORT]
        self.known.update(zip([*short, *long], range(len(self.known), len(self.known) + len(new)), strict=True))
        if short:
            self.tokens.add(*self.merged_all([p.encode() for p in short]))
        for piece in long:
            tokens = np.fromiter(self.long_word(piece.encode()), np.int32)
            self.tokens.add(tokens, np.array([len(tokens)]))

    def blocks(self, text: str) -> Iterator[list[str] | int]:
        """The words of a text in blocks of bounded size, and the ids of special tokens between them."""
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                yield self.special[part]
                continue
            at = 0
            while at < len(part):
                cut = CUT.search(part, at + BLOCK) if len(part) - at > BLOCK else None
                end = cut.start() if cut else len(part)
                yield split_words(part[at:end])
                at = end

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text; the vocabulary's special tokens are recognised where they stand."""
        result: list[list[np.ndarray]] = []
        waiting: list[tuple[list[np.ndarray], list[str] | int]] = []
        size = 0

        def flush() -> None:
            self.learn(set().union(*(words for _, words in waiting if isinstance(words, list))))
            for parts, words in waiting:
                if isinstance(words, int):
                    parts.append(np.array([words], np.int32))
                else:
                    parts.append(self.tokens.joined(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))))
            waiting.clear()

        for text in texts:
            result.append([np.zeros(0, np.int32)])
            for words in self.blocks(text):
                waiting.append((result[-1], words))
                size += len(words) if isinstance(words, list) else 1
                if size > BLOCK:
                    flush()
                    size = 0
        flush()
        return [np.concatenate(parts).astype(np.int32) for parts in result]

    def decode(self, tokens: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters.

        The decoder is a state machine over bytes, so characters may be split between tokens and blocks.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [machine.decode(self.content.joined(tokens[k : k + BLOCK]).tobytes()) for k in range(0, len(tokens), BLOCK)]
        return "".join([*parts, machine.decode(b"", True)])


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token after which it is final. ``merges``: left and right part, by rank.

    ``reach`` holds, for each left part, how far back from the end of the text a change can have come
    once that part was disturbed. A later merge carries it on if its right part begins with that part.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        carried = max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), carried + len(left))
    return max(reach.values(), default=0) + max((len(a + b) for a, b in merges), default=1)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def with_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add each text's token ids and the text decoded from them again.

    docs: any columns; a null text counts as empty; an existing column named like an added one is replaced.
    vocabulary_file: a byte-level BPE vocabulary in JSON, read on the driver.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (tokens, decoded) or c == text])
    source = kept.columns.index(text)
    columns = [f for f in kept.schema.fields if f.name not in (tokens, decoded)]
    places = [kept.columns.index(f.name) for f in columns]
    schema = T.StructType([*columns, T.StructField(tokens, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary.value)
        for batch in batches:
            for k in range(0, len(batch), 1024):
                rows = batch.slice(k, 1024)
                found = coder.encode_all(x or "" for x in rows.column(source).to_pylist())
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = pa.array(np.concatenate(found))
                arrays = [rows.column(k) for k in places]
                arrays += [pa.ListArray.from_arrays(pa.array(ends), values), pa.array([coder.decode(x) for x in found], pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return map_batches(kept, run, schema)
