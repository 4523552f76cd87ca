"""Repeated phrases (collocations) from a weighted de Bruijn graph of words.

Nodes are runs of words, edges the longest phrases: an edge leads from its
first words to its last words, and weighs as often as it comes in the texts.
Only edges are counted. Every place in a text is the start of one edge, which
is shorter where a piece of text ends, so the count of a shorter phrase is
what flows out of its node: the sum over all edges that begin with it, those
cut short by the end of a piece included.

A node that passes most of its flow along one edge, forwards or backwards, is
an unary path: the phrase hardly stands without that further word, and is
merged into the longer one.

Pairs of words that come too seldom can't be within a repeated phrase, so
edges also end there. They are told by a Bloom filter of the frequent pairs;
a pair that passes by mistake costs a longer edge, not a wrong count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwork.llm.bloom import ShardedBloom
from stackwork.llm.span_hashes import mix, span_hashes, text_blocks
from stackwork.llm.workspace import Workspace

# Characters worked on at once: repeated phrases of one block are counted before they leave it.
_STEP = 1 << 21
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _ENDS.copy()
_GAPS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Block:
    """The words of some texts, A-Z in lower case, one space between any two."""

    def __init__(self, texts: list[str], groups: np.ndarray):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = _LOWER[np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8)]
        gap = _GAPS[data]
        ends_piece = np.cumsum(_ENDS[data], dtype=np.int64)
        # one byte of every gap stays, as a space
        keep = ~gap
        keep[1:] |= ~gap[:-1]
        first = np.flatnonzero(~gap[1:] & gap[:-1]) + 1
        self.piece = ends_piece[first]
        text_ends = np.cumsum([len(e) + 1 for e in encoded]) + 1
        self.group = groups[np.searchsorted(text_ends, first, side="right")] if len(first) else groups[:0]
        self.data = np.where(gap, np.uint8(0x20), data)[keep]
        space = self.data == 0x20
        self.ends = np.flatnonzero(space[1:]) + 1 if len(space) else np.zeros(0, dtype=np.int64)
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if len(self.ends) else self.ends
        self.words = span_hashes(self.data, self.starts, self.ends)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word but the last: the hash of it and the next, by group, and whether both are in one piece."""
        hashes = mix(self.words[:-1], 20) + mix(self.words[1:], 21) + mix(self.group[:-1].astype(np.uint64), 22)
        return mix(hashes, 23), self.piece[:-1] == self.piece[1:]


def _blocks(batches: Iterator[pd.DataFrame], lang_codes: list[str]) -> Iterator[_Block]:
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        codes = {lang: i for i, lang in enumerate(lang_codes)}
        groups = batch["lang"].map(codes).to_numpy(dtype=np.int64)
        for a, b in text_blocks(texts, _STEP):
            yield _Block(texts[a:b], groups[a:b])


def _pair_counter(langs: list[str]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches, langs):
            if len(block.words) > 1:
                hashes, together = block.pairs()
                found, n = np.unique(hashes[together], return_counts=True)
                yield pd.DataFrame({"hash": found.astype(np.int64), "n": n})

    return run


def _edge_counter(langs: list[str], frequent, longest: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches, langs):
            count = len(block.words)
            if not count:
                continue
            goes_on = np.zeros(count, dtype=bool)
            hashes, together = block.pairs()
            at = np.flatnonzero(together)
            goes_on[at] = frequent.value.holds(np.zeros(len(at), dtype=np.int64), hashes[at])
            length = np.ones(count, dtype=np.int64)
            run_on, key = goes_on.copy(), mix(block.words, 30) + mix(block.group.astype(np.uint64), 29)
            for k in range(1, longest):
                here = np.flatnonzero(run_on)
                length[here] += 1
                key[here] += mix(block.words[here + k], 30 + k)
                if k + 1 < longest:
                    run_on[here] = goes_on[here + k]
            _, first, n = np.unique(mix(key, 40), return_index=True, return_counts=True)
            data = block.data.tobytes()
            spans = zip(block.starts[first].tolist(), block.ends[first + length[first] - 1].tolist())
            yield pd.DataFrame({
                "lang": np.array(langs, dtype=object)[block.group[first]],
                "phrase": [data[a:b].decode("utf-8", "surrogatepass") for a, b in spans],
                "words": length[first], "n": n})

    return run


def phrase_counts(docs: DataFrame, work: Workspace, longest: int = 4, times: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words with at least ``times`` occurrences, and all words of each language.

    Gives (lang, phrase, words, a) and (lang, n).
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    langs = sorted(r["lang"] for r in texts.select("lang").distinct().collect())
    pairs = texts.mapInPandas(_pair_counter(langs), "hash bigint, n bigint")
    often = work.save(pairs.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= times).select(
        F.lit(0).cast("bigint").alias("shard"), "hash"))
    frequent = work.spark.sparkContext.broadcast(ShardedBloom({0: often.count()}).fill(often))
    counted = texts.mapInPandas(_edge_counter(langs, frequent, longest), "lang string, phrase string, words int, n bigint")
    edges = work.save(counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))
    nodes = edges.select("lang", "n", "phrase", F.explode(F.sequence(F.lit(1), "words")).alias("words")).groupBy(
        "lang", F.expr("substring_index(phrase, ' ', words)").alias("phrase"), "words").agg(F.sum("n").alias("a"))
    return work.save(nodes.where(F.col("a") >= times)), edges.groupBy("lang").agg(F.sum("n").alias("n"))


def _top(scored: DataFrame, limit: int) -> DataFrame:
    """The first rows of each language, ranked from 1: those of 64 parts first, then those of the parts together."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= limit)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(
        F.col("rank") <= limit)


def collocations(docs: DataFrame, longest: int = 4, times: int = 30, percent: int = 80, limit: int = 2000) -> DataFrame:
    """The phrases of each language whose parts come together most of the time.

    Words are runs of anything but space and tab, A-Z in lower case, within
    pieces that end at ``.,;:!?`` or a line break. A phrase of 2 to ``longest``
    words with a >= ``times`` occurrences is cut in two where its parts, of l
    and r occurrences, give the least floor(2000000 * a / (l + r)), its score;
    of equal cuts the first counts. Phrases within a longer one that has at
    least ``percent`` of their occurrences are merged into it. Returns lang,
    rank, phrase, a, l, r, n (all words of the language), score.

    A null lang is ``und``; null and empty texts have no words; repeated rows
    count as often as they come. No phrases give an empty table.
    """
    work = Workspace(docs.sparkSession, "phrases")
    phrases, totals = phrase_counts(docs, work, longest, times)
    long = phrases.where("words > 2")
    # a longer phrase reaches the share only if one with a single further word does
    merged = long.select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("along"))
    wide = F.col("a").cast("decimal(20,0)")
    candidates = phrases.where("words > 1").join(merged, ["lang", "phrase"], "left").where(
        F.col("along").isNull() | (F.col("along").cast("decimal(20,0)") * 100 < wide * percent))
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    part = phrases.select("lang", "phrase", "a")
    scored = cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    return _top(best, limit).join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
