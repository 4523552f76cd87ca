"""Passages repeated across documents, found by difference-cover anchors.

Anchors are short runs of words that start at some places only: those whose
number, modulo a period, is in a difference cover. Any two places then have an
offset within the period at which both are in the cover, so two equal windows
share an anchor at the same place in each, however they lie in their
documents. Only one word in five starts an anchor, and only anchors that come
in several documents are extended: to every window that holds one. The
extended windows are compared whole, by one smallest document for each, so no
pairs of documents are made however many share a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.llm.bloom import MOST_KEYS, ShardedBloom
from stackwork.llm.span_hashes import find_words, mix, power_tables, span_hashes, text_blocks
from stackwork.llm.workspace import Workspace, rows_with_ids

# Every difference modulo 31 is one between two of these places.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
# Documents whose cuts may be sent to every executor.
_FEW = 100_000


class _Words:
    """The words of some texts, with hashes of any run of them."""

    def __init__(self, texts: list[str]):
        self.data, self.starts, self.ends, self.counts = find_words(texts)
        self.last = np.cumsum(self.counts)
        self.first = self.last - self.counts
        words = span_hashes(self.data, self.starts, self.ends)
        self.up, self.down = power_tables(len(words) + 1)
        self.sums = []
        for seed in (80, 81):
            self.sums.append(np.concatenate(([np.uint64(0)], np.cumsum(mix(words, seed) * self.up[:len(words)]))))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        return mix((self.sums[seed][ends] - self.sums[seed][starts]) * self.down[starts], 82 + seed)

    def names(self) -> np.ndarray:
        """32 bits that tell texts with the same doc_id apart."""
        return (self.hashes(self.first, self.last) >> np.uint64(32)).astype(np.int64)

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and first word of every anchor."""
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        at = np.arange(len(owner))
        chosen = _IN_COVER[(at - self.first[owner]) % PERIOD] & (at + size <= self.last[owner])
        return owner[chosen], at[chosen]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[str], _Words]]:
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        for a, b in text_blocks(texts):
            yield batch.iloc[a:b], texts[a:b], _Words(texts[a:b])


def _profiles(docs: DataFrame) -> DataFrame:
    """Number of words, two digests of them, and the SHA-256 of the text with single spaces."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, texts, words in _blocks(batches):
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_words": words.counts, "name": words.names(),
                "digest_a": words.hashes(words.first, words.last).astype(np.int64),
                "digest_b": words.hashes(words.first, words.last, 1).astype(np.int64),
                "kept_sha256": [hashlib.sha256(b" ".join(t.encode("utf-8", "surrogatepass").split())).hexdigest() for t in texts]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_words bigint, name bigint, digest_a bigint, digest_b bigint, kept_sha256 string")


def _anchors(docs: DataFrame, size: int) -> DataFrame:

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, _, words in _blocks(batches):
            owner, at = words.anchors(size)
            yield pd.DataFrame({
                "hash": words.hashes(at, at + size).astype(np.int64), "doc_id": batch["doc_id"].to_numpy()[owner],
                "name": words.names()[owner], "at": at - words.first[owner]})

    return docs.select("doc_id", "text").mapInPandas(run, "hash bigint, doc_id bigint, name bigint, at bigint")


def _extended(docs: DataFrame, shared: DataFrame, window: int, size: int) -> DataFrame:
    """All windows that hold one of the anchors ``shared``: two hashes, doc_id, and name and first word in one number.

    Anchors are looked up in a Bloom filter, so texts stay where they are; if
    there are too many for one, each text gets its own by a join.
    """
    few = shared.count()
    bloom = None
    if few <= MOST_KEYS:
        bloom = docs.sparkSession.sparkContext.broadcast(
            ShardedBloom({0: few}).fill(shared.select(F.lit(0).cast("bigint").alias("shard"), "hash")))
        texts = docs.select("doc_id", "text")
    else:
        own = _anchors(docs, size).join(shared, "hash").groupBy("doc_id").agg(F.collect_set(F.struct("name", "at")).alias("own"))
        texts = docs.select("doc_id", "text").join(own, "doc_id").select(
            "doc_id", "text", F.col("own.name").alias("names"), F.col("own.at").alias("places"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, _, words in _blocks(batches):
            names = words.names()
            if bloom is not None:
                owner, at = words.anchors(size)
                at = at[bloom.value.holds(np.zeros(len(at), dtype=np.int64), words.hashes(at, at + size))]
            else:
                at = np.concatenate([first + places[own == name] for first, name, own, places in zip(
                    words.first, names, batch["names"], batch["places"])])
            # a window holds an anchor if one starts among its first words
            marks = np.zeros(len(words.starts) + 1, dtype=np.int64)
            marks[at + 1] = 1
            marks = np.cumsum(marks)
            start = np.arange(max(0, len(words.starts) - window + 1))
            owner = np.searchsorted(words.last, start, side="right")
            near = (marks[start + window - size + 1] > marks[start]) & (start + window <= words.last[owner])
            start, owner = start[near], owner[near]
            yield pd.DataFrame({
                "hash": words.hashes(start, start + window).astype(np.int64),
                "check": (words.hashes(start, start + window, 1) >> np.uint64(33)).astype(np.int32),
                "doc_id": batch["doc_id"].to_numpy()[owner],
                "place": (names[owner] << 31) + start - words.first[owner]})

    return texts.mapInPandas(run, "hash bigint, check int, doc_id bigint, place bigint")


def _cut(docs: DataFrame, starts: DataFrame, window: int) -> DataFrame:
    """Texts without the windows of ``starts`` (doc_id, name, starts): doc_id, name, n_removed, kept_sha256."""
    few = starts.count() <= _FEW
    wanted = docs if few else rows_with_ids(docs, starts.select("doc_id").distinct())
    joined = wanted.select("doc_id", "text").join(F.broadcast(starts) if few else starts, "doc_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, texts, words in _blocks(batches):
            rows = []
            for text, key, name, own, wanted, n in zip(
                    texts, batch["doc_id"], batch["name"], words.names().tolist(), batch["starts"], words.counts.tolist()):
                if own != name:
                    continue
                steps = np.zeros(n + 1, dtype=np.int64)
                steps[wanted] += 1
                steps[wanted + window] -= 1
                gone = np.cumsum(steps)[:n] > 0
                kept = [w for w, out in zip(text.encode("utf-8", "surrogatepass").split(), gone.tolist()) if not out]
                rows.append((key, name, int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "name", "n_removed", "kept_sha256"])

    return joined.mapInPandas(run, "doc_id bigint, name bigint, n_removed bigint, kept_sha256 string").distinct()


def unrepeated_text(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each document without the passages that documents of smaller doc_id have too.

    A word goes if it is in a run of ``window`` words (more than 31) that also
    starts in a document with a smaller doc_id; the texts as given decide, not
    what is left of them. Words are runs of anything but white space and keep
    their case. Returns doc_id, n_words, n_removed and kept_sha256, the digest
    of the words left with single spaces.

    Null, empty and short texts keep all words. A document without a doc_id
    keeps all of its own and takes none from others. Different texts of one
    doc_id don't take from each other; repeated rows are returned as often as
    they come. An empty table gives an empty one.
    """
    size = window - PERIOD + 1
    work = Workspace(docs.sparkSession, "passages")
    profiles = work.save(_profiles(docs))
    same = ["digest_a", "digest_b", "n_words"]
    classes = profiles.where(F.col("n_words") >= window).groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copied = work.save(classes.where("first < last").drop("last"))
    # copies of whole texts are settled: all words go
    judged = profiles.join(copied, same, "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)))
    settled = work.save(judged.groupBy("doc_id").agg(F.min("copy").alias("copy")).where("copy").select("doc_id"))
    search = rows_with_ids(docs.where("doc_id is not null"), settled, how="left_anti")

    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    shared = work.save(_anchors(search, size).groupBy("hash").agg(*ends).where("first < last").select("hash"))
    windows = work.save(_extended(search, shared, window, size))
    twice = windows.groupBy("hash", "check").agg(*ends).where("first < last").drop("last")
    repeated = windows.join(twice, ["hash", "check"]).where("doc_id > first")
    starts = work.save(repeated.groupBy("doc_id", F.shiftright("place", 31).alias("name")).agg(
        F.collect_set(F.col("place").bitwiseAND(0x7FFFFFFF).cast("int")).alias("starts")))
    cut = _cut(search, starts, window).withColumnRenamed("kept_sha256", "rest")
    nothing = hashlib.sha256(b"").hexdigest()
    return judged.join(cut, ["doc_id", "name"], "left").select(
        "doc_id", "n_words", F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), nothing).otherwise(F.coalesce("rest", "kept_sha256")).alias("kept_sha256"))
