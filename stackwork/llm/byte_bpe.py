"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A text is cut into pieces (words with their leading space, digits, symbols,
white space), and each distinct piece is encoded once. The tokens of a piece
start as its bytes. A segment tree holds, for every pair of adjacent tokens,
the rank of their merge; its root is the leftmost pair of lowest rank. Merging
that pair changes three leaves and the paths above them, so a piece of n bytes
takes O(n log n) steps. The trees of all new pieces of a batch have the same
few shapes and are worked side by side as array rows.

Results equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from stackwork.llm.span_hashes import span_hashes, text_blocks

# Pieces kept per Python worker; beyond this the table starts anew.
CACHED_PIECES = 250_000
_NONE = np.int64(1) << np.int64(62)
# Leaves of the trees worked at once, so that they stay in the processor's cache.
_CELLS = 1 << 16

# White_Space of Unicode.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Texts of ASCII and of U+00C0 to U+024F without the two signs there are cut by byte class.
_BEYOND_LATIN = regex.compile(r"[^\x00-\x7f\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]")
_CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
_CLASS = np.full(256, _SIGN, dtype=np.uint8)
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[[32, *range(9, 14)]] = _BLANK


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in ``tokenizers`` JSON."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, alphabet = spec["model"], byte_alphabet()
        vocab = model["vocab"]
        size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(alphabet[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.rank_of = np.argsort(keys)
        self.keys = np.append(keys[self.rank_of], _NONE)
        self.rank_of = np.append(self.rank_of, 0)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.start_cache()

    def start_cache(self) -> None:
        """Forget all pieces. Tasks end with it: their worker may stay and do other work."""
        # Token ids of the pieces seen so far, by piece hash.
        self.known: dict[int, bytes] = {}
        for token, i in self.special.items():
            data = np.frombuffer(token.encode(), dtype=np.uint8)
            key = span_hashes(data, np.array([0]), np.array([len(data)]))[0]
            self.known[int(key)] = np.array([i], dtype="<u4").tobytes()

    # -- cutting texts into pieces

    def _segments(self, text: str) -> list[str]:
        """The text between special tokens, and the special tokens."""
        if self._specials is None or not any(s in text for s in self.special):
            return [text] if text else []
        return [s for s in self._specials.split(text) if s]

    def _piece_starts(self, segments: list[str], encoded: list[bytes], data: np.ndarray) -> np.ndarray:
        """Byte offsets at which the pieces of all segments start."""
        kind = _CLASS[data]
        blank, space = kind == _BLANK, data == 32
        first = np.zeros(len(data) + 1, dtype=bool)
        offsets = np.cumsum([0] + [len(e) for e in encoded])
        first[offsets] = True
        start = np.ones(len(data) + 1, dtype=bool)
        before_blank = blank[:-1]
        # a sign, digit or letter starts a piece unless a space or its own kind is before it
        start[1:-1] = np.where(
            blank[1:],
            # white space starts one after other text, and the last of a run stands apart from the rest
            ~before_blank | ~(np.append(blank[2:], True) | first[2:]),
            np.where(before_blank, ~space[:-1], kind[1:] != kind[:-1]),
        )
        buffer = data.tobytes()
        for m in _CONTRACTION.finditer(buffer) if b"'" in buffer else ():
            at, end = m.span()
            # after a space or a sign the apostrophe belongs to a run of signs
            free = first[at] or not (space[at - 1] or kind[at - 1] == _SIGN)
            if free and not first[at + 1:end].any():
                start[at + 1:end] = False
                if not blank[end:end + 1].any():
                    start[end] = True
        start |= first
        for i, segment in enumerate(segments):
            at, end = offsets[i], offsets[i + 1]
            if segment in self.special:
                start[at + 1:end] = False
            elif len(segment) != end - at and _BEYOND_LATIN.search(segment):
                sizes = [len(p.encode("utf-8", "surrogatepass")) for p in _PIECES.findall(segment)]
                start[at:end] = False
                start[at + np.cumsum([0] + sizes[:-1])] = True
        return np.flatnonzero(start[:-1])

    # -- merging

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each token pair; ``_NONE`` where the pair does not merge."""
        wanted = left << 32 | right
        at = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[at] == wanted, self.rank_of[at], _NONE)

    def _merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> list[bytes]:
        """Token ids of pieces of at most ``width`` bytes, ``width`` a power of two."""
        count, lanes = len(starts), np.arange(width)
        inside = lanes < sizes[:, None]
        # column ``width`` stands for "no token" and never merges
        ids = np.full((count, width + 1), -1, dtype=np.int64)
        ids[:, :width][inside] = self.byte_ids[data[(starts[:, None] + lanes)[inside]]]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        after[np.arange(count), sizes - 1] = width
        before = np.tile(np.arange(-1, width), (count, 1))
        before[:, 0] = width
        tree = np.full((count, 2 * width), _NONE, dtype=np.int64)
        pair = inside[:, 1:]
        ranks = self._ranks(ids[:, :width - 1][pair], ids[:, 1:width][pair])
        leaves = np.where(ranks == _NONE, _NONE, ranks * width + np.broadcast_to(lanes[:-1], pair.shape)[pair])
        tree[:, width:-1][pair] = leaves
        level = width
        while level > 1:
            np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
            level //= 2
        rows = np.arange(count)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best < _NONE], best[best < _NONE]
            if not len(rows):
                break
            at, rank = best % width, best // width
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            ids[rows, at] = self.merged[rank]
            ids[rows, gone] = -1
            after[rows, at] = right
            before[rows, right] = at
            for place, a, b in ((gone, gone, gone), (at, at, right), (left, left, at)):
                real = place < width
                r, p = rows[real], place[real]
                left_id, right_id = ids[r, a[real]], ids[r, b[real]]
                found = np.full(len(r), _NONE)
                both = (left_id >= 0) & (right_id >= 0)
                if place is not gone:
                    found[both] = self._ranks(left_id[both], right_id[both])
                tree[r, width + p] = np.where(found == _NONE, _NONE, found * width + p)
                node = (width + p) >> 1
                while len(node) and node[0]:
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
                    node = node >> 1
        ids = ids[:, :width]
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Encode new pieces and keep their ids."""
        widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64))
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width)
            step = max(1, _CELLS // width)
            for i in range(0, len(chosen), step):
                part = chosen[i:i + step]
                found = self._merge(data, starts[part], sizes[part], width)
                self.known.update(zip(keys[part].tolist(), found))

    # -- whole texts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end (uint32), and the number of ids of each text."""
        parts = [self._segments(t) for t in texts]
        segments = [s for p in parts for s in p]
        if not segments:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        encoded = [s.encode("utf-8", "surrogatepass") for s in segments]
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        starts = self._piece_starts(segments, encoded, data)
        ends = np.append(starts[1:], len(data))
        keys, first, where = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > CACHED_PIECES:
            self.start_cache()
        new = np.flatnonzero([k not in self.known for k in keys.tolist()])
        if len(new):
            self._learn(data, keys[new], starts[first[new]], (ends - starts)[first[new]])
        pieces = list(map(self.known.__getitem__, keys.tolist()))
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // 4
        flat, begins = np.frombuffer(b"".join(pieces), dtype="<u4"), np.cumsum(sizes) - sizes
        counts = sizes[where]
        totals = np.cumsum(counts)
        index = np.arange(totals[-1]) + np.repeat(begins[where] - (totals - counts), counts)
        lengths = iter(map(len, encoded))
        text_ends = np.cumsum([sum(next(lengths) for _ in p) for p in parts])
        upto = np.concatenate(([0], totals))[np.searchsorted(starts, text_ends)]
        return flat[index], np.diff(upto, prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def load(definition: str) -> ByteBpe:
    """The encoder for a vocabulary, made once in each Python worker."""
    if definition not in _loaded:
        _loaded[definition] = ByteBpe(definition)
    return _loaded[definition]


def encode_texts(docs: DataFrame, definition: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``token_ids`` of every text.

    ``token_ids`` are unsigned 32-bit little-endian integers, end to end. A
    null text counts as empty and has no ids; repeated rows give repeated rows.
    ``definition`` is the content of the vocabulary file, which the driver
    sends to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(shared.value)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in text_blocks(texts):
                ids, counts = bpe.encode(texts[a:b])
                data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
                yield pd.DataFrame({"key": batch["key"].iloc[a:b].to_numpy(),
                                    "token_ids": [data[x:y] for x, y in zip([0, *ends], ends)]})
        bpe.start_cache()

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInPandas(run, f"key {kind}, token_ids binary").withColumnRenamed("key", key)


def decode_tokens(tokens: DataFrame, definition: str, key: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to the key and ids of ``tokens``."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(shared.value)
        for batch in batches:
            batch["decoded"] = [bpe.decode(np.frombuffer(x, dtype="<u4")) for x in batch["token_ids"]]
            yield batch

    kind = tokens.schema[key].dataType.simpleString()
    rows = tokens.select(tokens[key].alias("key"), "token_ids")
    return rows.mapInPandas(run, f"key {kind}, token_ids binary, decoded string").withColumnRenamed("key", key)
