"""Best-fit packing of tokenized documents into fixed-length training sequences.

The packing runs in bulk-synchronous rounds. Documents are range-sorted by
length and gaps by free space. A round takes the longest documents that are
left, finds their successor among the gaps (the tightest that is large enough),
settles conflicts by rank (the first document of a length gets the first gap of
a size, the second the second), updates the gaps and goes on.

Documents of one length, and gaps of one size, are interchangeable, so the
sweep works on runs: one row for each length, at most ``capacity`` of them
however many documents there are. The rows themselves are sorted, ranked and
placed by Spark, each with one look at the list of matched runs.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.llm.byte_bpe import load
from stackwork.llm.span_hashes import text_blocks
from stackwork.llm.workspace import Workspace, rank_in_runs

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's token ids and ``end_id``, cut only where longer than ``capacity``.

    The first piece of a longer document takes what full pieces leave over. A
    null or empty text is the single ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(shared.value)
        for batch in batches:
            texts, keys = batch["text"].fillna("").tolist(), batch["doc_id"].tolist()
            for a, b in text_blocks(texts):
                ids, counts = bpe.encode(texts[a:b])
                data, at, rows = memoryview(ids.astype("<u4").tobytes()), 0, []
                for key, count in zip(keys[a:b], counts.tolist()):
                    start, piece = 0, 0
                    while start <= count:
                        length = (count - start) % capacity + 1 if piece == 0 else capacity
                        stop = start + length
                        crc = zlib.crc32(data[4 * (at + start):4 * (at + min(stop, count))])
                        rows.append((key, piece, start, length, zlib.crc32(end, crc) if stop > count else crc))
                        start, piece = stop, piece + 1
                    at += count
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        bpe.start_cache()

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)


def match_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match runs of equally long pieces with runs of equally large gaps.

    Gives (length, first rank, first sequence, sequences, offset): the pieces
    of that length from that rank on go to consecutive sequences, one each, at
    that offset.
    """
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    opened, matches = 0, []

    def add(free: int, first: int, number: int) -> None:
        if free and number:
            if not gaps[free]:
                insort(sizes, free)
            gaps[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left // (capacity // length))
                add(capacity, opened, number)
                opened += number
                continue
            free = sizes[at]
            first, number = gaps[free].pop()
            if not gaps[free]:
                sizes.pop(at)
            taken = min(number, left)
            matches.append((length, rank, first, taken, capacity - free))
            add(free, first + taken, number - taken)
            add(free - length, first, taken)
            rank, left = rank + taken, left - taken
    return matches


def pack_sequences(pieces: DataFrame, capacity: int, work: Workspace) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Offsets within a sequence start at 0 and leave no gap. Equal lengths are
    ranked by document and piece; exact repeats of a row get places of their
    own. An empty table gives an empty table.
    """
    saved = work.save(pieces)
    counts = {r["length"]: r["count"] for r in saved.groupBy("length").count().collect()}
    # bounded: the matches depend on the number of lengths, not on the number of pieces
    table = np.array(sorted(match_runs(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 48) + table[:, 1]
    ranked = rank_in_runs(work, saved, "length", ["doc_id", "piece"], "rank")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            match = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            batch["sequence_id"] = match[:, 2] + rank - match[:, 1]
            batch["offset"] = match[:, 4]
            yield batch

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "rank"]
    return ranked.select(*columns).mapInPandas(place, f"{PIECES}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize all documents and pack them; see ``token_pieces`` and ``pack_sequences``."""
    work = Workspace(docs.sparkSession, "packing")
    return pack_sequences(token_pieces(docs, definition, capacity, end_id), capacity, work)
