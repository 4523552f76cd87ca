"""Spelling variants of a vocabulary, found by Bloom-guided neighbourhoods.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Every word generates its edits: letters deleted, and letters
replaced by later ones of the alphabet (the other half of all pairs is found
from their other word). An edit is first looked up in the Bloom filter of its
length, which all tasks have; only those that may be words are spelled out and
shuffled to an exact join with the vocabulary, which removes the filter's
mistakes. So the hundreds of edits of each word never leave their task.

A vocabulary too large for one array of filters is done in turns, each with
the filters of some of the lengths.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwork.llm.bloom import MOST_KEYS, ShardedBloom
from stackwork.llm.span_hashes import mix, power_tables
from stackwork.llm.workspace import Workspace

# Words whose edits are generated by one task, and code points worked on at once.
_TASK_WORDS, _STEP = 50_000, 1 << 17


def letter_runs(text: str | Column) -> Column:
    """All runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of a text, A-Z in lower case."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def count_words(lists: DataFrame, column: str, letters: int = 6, times: int = 5) -> DataFrame:
    """``word`` and ``n`` for words of at least ``letters`` code points that come at least ``times`` in lists of words."""
    words = lists.select(F.explode(column).alias("word")).where(F.char_length("word") >= letters)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


class _Words:
    """A batch of words as one array of code points, with a hash that edits change in constant time."""

    def __init__(self, words: list[str]):
        self.words = words
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(self.lengths)
        self.starts = ends - self.lengths
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        self.at = np.arange(len(self.codes)) - self.starts[self.owner]
        self.up, self.down = power_tables(int(self.lengths.max(initial=0)) + 1)
        self.values = mix(self.codes.astype(np.uint64), 91)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(self.values * self.up[self.at])))
        self.hashes = sums[ends] - sums[self.starts]
        self.before = sums[:-1] - sums[self.starts][self.owner]

    def shard(self, owner: np.ndarray, hashes: np.ndarray, shorter: int, slices: int) -> np.ndarray:
        return (self.lengths[owner] - shorter) * slices + (mix(hashes, 92) % np.uint64(slices)).astype(np.int64)

    def edits(self, bloom: ShardedBloom, alphabet: list[str], slices: int) -> Iterator[tuple[int, str]]:
        """(word, edit) for the edits that may be words."""
        last = np.ones(len(self.codes), dtype=bool)  # of equal letters in a row, one is deleted
        last[:-1] = (self.codes[1:] != self.codes[:-1]) | (self.owner[1:] != self.owner[:-1])
        cut = np.flatnonzero(last & (self.lengths[self.owner] > 1))
        owner = self.owner[cut]
        after = self.hashes[owner] - self.before[cut] - self.values[cut] * self.up[self.at[cut]]
        hashes = self.before[cut] + after * self.down[1]
        for i in cut[self._known(bloom, owner, hashes, 1, slices)].tolist():
            word, at = self.words[self.owner[i]], self.at[i]
            yield self.owner[i], word[:at] + word[at + 1:]
        for letter in alphabet:
            value = mix(np.array([ord(letter)], dtype=np.uint64), 91)
            put = np.flatnonzero(self.codes < ord(letter))
            owner = self.owner[put]
            hashes = self.hashes[owner] + (value - self.values[put]) * self.up[self.at[put]]
            for i in put[self._known(bloom, owner, hashes, 0, slices)].tolist():
                word, at = self.words[self.owner[i]], self.at[i]
                yield self.owner[i], word[:at] + letter + word[at + 1:]

    def _known(self, bloom, owner, hashes, shorter, slices):
        shards = self.shard(owner, hashes, shorter, slices)
        return bloom.holds(np.minimum(shards, len(bloom.blocks) - 1), hashes)


def _batches(words: pd.Series) -> Iterator[list[str]]:
    """Lists of about ``_STEP`` code points, one word at least."""
    part, size = [], 0
    for word in words:
        part.append(word)
        size += len(word)
        if size >= _STEP:
            yield part
            part, size = [], 0
    if part:
        yield part


def _turns(shards: dict[int, int]) -> Iterator[dict[int, int]]:
    """Shards (and their keys) whose filters fit into one array."""
    turn: dict[int, int] = {}
    for shard, keys in sorted(shards.items()):
        if turn and sum(turn.values()) + keys > MOST_KEYS:
            yield turn
            turn = {}
        turn[shard] = keys
    if turn:
        yield turn


def near_words(work: Workspace, vocabulary: DataFrame) -> DataFrame:
    """All pairs (a, b) of near words of a saved table with distinct ``word``, each pair in one order."""
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.char_length("word")).count().collect()}
    alphabet = sorted(r[0] for r in vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect() if r[0])
    slices = -(-max(lengths.values(), default=1) // MOST_KEYS)
    dealt = vocabulary.select("word").repartition(-(-sum(lengths.values()) // _TASK_WORDS) or 1)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _batches(batch["word"]):
                words = _Words(part)
                shards = words.shard(np.arange(len(part)), words.hashes, 0, slices)
                yield pd.DataFrame({"shard": shards, "hash": words.hashes.astype(np.int64)})

    hashed = vocabulary.select("word").mapInPandas(keys, "shard bigint, hash bigint")
    sizes = {r[0]: r[1] for r in hashed.groupBy("shard").count().collect()} if slices > 1 else lengths
    found = None
    for turn in _turns(sizes):
        own = hashed if len(turn) == len(sizes) else hashed.where(F.col("shard").isin(list(turn)))
        bloom = work.spark.sparkContext.broadcast(ShardedBloom(turn).fill(own))

        def edits(batches: Iterator[pd.DataFrame], bloom=bloom) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part in _batches(batch["word"]):
                    pairs = [(part[i], edit) for i, edit in _Words(part).edits(bloom.value, alphabet, slices)]
                    yield pd.DataFrame(pairs, columns=["a", "b"])

        maybe = dealt.mapInPandas(edits, "a string, b string")
        pairs = work.save(maybe.join(vocabulary.select(F.col("word").alias("b")), "b", "left_semi").select("a", "b"))
        found = pairs if found is None else found.union(pairs)
    return vocabulary.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0) if found is None else found


def _roots(work: Workspace, forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the saved steps (word, form) end. Each pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = work.save(roots.join(onward, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word's near words and the spelling it probably stands for.

    ``counts`` has distinct ``word`` and ``n``; rows without a word are left
    out, an empty table gives an empty one. Returns word, form, root, n,
    n_near, form_n. ``form`` is the near word of largest n (ties: the smallest
    in code-point order), if it comes at least ``ratio`` times as often as the
    word, else null; ``root`` is where the forms lead in the end.
    """
    work = Workspace(counts.sparkSession, "spelling")
    words = work.save(counts.select("word", "n").where("word is not null"))
    pairs = near_words(work, words)
    both = pairs.union(pairs.select("b", "a"))
    number = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"))
    near = both.join(number, "b").groupBy("a").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("best"))
    joined = words.join(near, words["word"] == near["a"], "left")
    fits = -F.col("best.less") >= ratio * F.col("n")
    judged = work.save(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(fits, F.col("best.b")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")))
    roots = _roots(work, judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
