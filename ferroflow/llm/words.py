"""Words, word runs and their 64-bit hashes, computed for whole texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Texts are hashed in pieces of about this many bytes, so that memory does not grow with their length.
PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C13
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


#: One random value per byte; white space adds nothing.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
BYTE_VALUES[WHITE] = 0


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


FORWARD = powers(BASE, PIECE)
BACKWARD = powers(pow(BASE, -1, 1 << 64), PIECE)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of a text start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~WHITE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, the same wherever the word stands."""
    found = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + PIECE, "right")))
        piece = data[begin : int(ends[last - 1])]
        if len(piece) <= PIECE:
            at = starts[first:last] - begin
            found[first:last] = np.add.reduceat(BYTE_VALUES[piece] * FORWARD[: len(piece)], at) * BACKWARD[at]
        else:  # a single word longer than a piece
            total, scale = 0, 1
            for k in range(0, len(piece), PIECE):
                part = piece[k : k + PIECE]
                total += int((BYTE_VALUES[part] * FORWARD[: len(part)]).sum()) * scale
                scale = scale * pow(BASE, PIECE, 1 << 64) % (1 << 64)
            found[first] = total % (1 << 64)
        first = last
    return mix(found)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; empty if there are fewer words."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + count]
    return mix(total)
