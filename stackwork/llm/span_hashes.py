"""64-bit hashes of words, pieces and shingles for whole Arrow batches.

A batch of texts is one byte buffer. The hash of every span of it comes from
one running polynomial sum, so the cost is a few vector passes over the bytes
whatever the number of words, and memory is bounded by ``BLOCK`` bytes (or by
the longest single word). Hashes do not depend on the position of a span, on
the batch, or on the machine.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 1)
# The same values with A-Z read as a-z.
LOWERED_VALUES = BYTE_VALUES.copy()
LOWERED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One hash for each span ``data[start:end]``; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK, side="right")))
        size = int(ends[j - 1] - base)
        up, down = power_tables(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[base:base + size]] * up[:size], out=sums[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[last] - sums[first]) * down[first]
        i = j
    return mix(out, 2)


_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def find_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one byte array, where each word starts and ends, and the words of each text.

    Words are runs of anything but space and the control characters 0x09 to
    0x0D. An empty text has no words.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    gap = _SEPARATOR[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return data, starts, ends, counts


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, A-Z read as a-z, and the words of each text."""
    data, starts, ends, counts = find_words(texts)
    return span_hashes(data, starts, ends, LOWERED_VALUES), counts


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of hashed ``width``-word shingles, sorted, end to end, and the set sizes.

    A text with fewer words is one shingle of all its words; a text without
    words has an empty set.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    shingles = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        shingles[:max(0, len(words) - k)] += mix(words[k:], 10 + k)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        start = end - n
        if n >= width:
            found = np.sort(mix(shingles[start:end - width + 1], 3))
            keep = np.empty(len(found), dtype=bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif n:
            whole = sum(int(mix(words[start + k:start + k + 1], 10 + k)[0]) for k in range(n))
            sets.append(mix(np.array([whole % (1 << 64)], dtype=np.uint64), 3 + n))
        else:
            sets.append(words[:0])
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return (np.concatenate(sets) if sets else words[:0]), sizes


def text_blocks(texts, limit: int = BLOCK):
    """Cut a column of texts into (start, end) row ranges of at most ``limit`` characters, one row at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
