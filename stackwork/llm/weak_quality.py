"""Text quality from weak labels.

Six simple rules each call a document good or bad, or abstain. How often each
is right is not known beforehand: expectation-maximisation estimates it from
how the rules agree over all documents. The resulting label probabilities
train a linear scorer on hashed words and word shapes, which also judges
documents on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.llm.span_hashes import LOWERED_VALUES, find_words, span_hashes, text_blocks

# (name, bad beyond, good within) on the share of words with a property.
RULES = (
    ("repeated", 0.10, 0.02),   # the same word again
    ("shouted", 0.50, 0.10),    # capitals only
    ("bare_signs", 0.15, 0.03), # no letter or digit
    ("many_signs", 0.40, 0.30), # ends in a sign
    ("monotone", 0.60, 0.40),   # has come before in its window
    ("sign_runs", 0.20, 0.05),  # letters with two signs or more
)
# Words in which repetition is looked for at once, so that long texts do not seem more monotone than short ones.
WINDOW = 200
SHAPES, WORDS = 64, 4096
# Documents that the scorer is trained on, at most.
SAMPLE = 8000
# Of these, documents whose frequencies are in memory together.
TRAINED_AT_ONCE = 500
_UPPER, _ALNUM = np.zeros(256, dtype=np.int32), np.zeros(256, dtype=np.int32)
_UPPER[65:91] = 1
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _properties(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: word count and rule shares. Per word: shape and hash bucket."""
    data, starts, ends, counts = find_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    hashes = span_hashes(data, starts, ends, LOWERED_VALUES)
    upper, alnum = (np.concatenate(([0], np.cumsum(t[data]))) for t in (_UPPER, _ALNUM))
    uppers, alnums, sizes = upper[ends] - upper[starts], alnum[ends] - alnum[starts], ends - starts
    last = data[ends - 1]
    again = np.zeros(len(starts), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    shout, bare, sign = (uppers == alnums) & (uppers > 1), alnums == 0, _ALNUM[last] == 0
    runs = (sizes - alnums > 1) & ~bare
    place = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    window = np.cumsum(place % WINDOW == 0).astype(np.uint64)
    known = np.ones(len(starts), dtype=bool)
    known[np.unique(hashes ^ (window * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]] = False
    share = lambda mask: np.bincount(owner, mask, len(texts)) / np.maximum(counts, 1)
    shares = np.stack([share(again), share(shout), share(bare), share(sign), share(known), share(runs)], axis=1)
    shape = again + 2 * shout + 4 * bare + 8 * sign + 16 * runs + 32 * (sizes > 20)
    return counts, shares, shape, (hashes % np.uint64(WORDS)).astype(np.int64)


def votes(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Each rule's vote on each text: 2 good, 0 bad, 1 abstains; all abstain on fewer than 8 words."""
    bad, good = (np.array([r[i] for r in RULES]) for i in (1, 2))
    vote = np.where(shares > bad, 0, np.where(shares <= good, 2, 1))
    return np.where(counts[:, None] < 8, 1, vote)


def estimate_accuracies(patterns: np.ndarray, weights: np.ndarray, turns: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many documents have each.

    Returns the probability of being good for each pattern, and for each class
    and rule the chances of voting bad and good when it votes. Where all abstain
    nothing is known but the share of good documents.
    """
    good = np.clip(0.5 + (patterns - 1).sum(axis=1) / (2 * patterns.shape[1]), 0.05, 0.95)
    kinds = patterns[:, :, None] == np.array([0, 2])
    for _ in range(turns):
        classes = np.stack([1 - good, good]) * weights
        prior = (classes.sum(axis=1) + 1) / (weights.sum() + 2)
        chances = np.einsum("cp,prk->crk", classes, kinds) + 1
        chances /= chances.sum(axis=2, keepdims=True)
        log = np.log(prior)[:, None] + np.einsum("prk,crk->cp", kinds, np.log(chances))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return good, chances


def train_scorer(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, turns: int = 150) -> np.ndarray:
    """Logistic regression on feature frequencies; the last weight is the constant.

    ``rows``: for each document its features and how often each occurs. Every
    word counts twice, by its shape and by itself. Documents are taken a block
    at a time, so frequencies exist for one block only.
    """
    weights, squares = np.zeros(SHAPES + WORDS + 1), np.full(SHAPES + WORDS + 1, 1e-8)
    blocks = []
    for at in range(0, len(rows), TRAINED_AT_ONCE):
        index, number = (np.concatenate(x) for x in zip(*rows[at:at + TRAINED_AT_ONCE]))
        sizes = np.array([len(r[0]) for r in rows[at:at + TRAINED_AT_ONCE]])
        words = np.array([r[1].sum() / 2 for r in rows[at:at + TRAINED_AT_ONCE]])
        blocks.append((index, number, sizes, words, labels[at:at + TRAINED_AT_ONCE]))
    for _ in range(turns if rows else 0):
        slope = 1e-6 * weights
        slope[-1] = 0
        for index, number, sizes, words, goal in blocks:
            owner = np.repeat(np.arange(len(goal)), sizes)
            value = number / words[owner]
            score = np.bincount(owner, weights[index] * value, len(goal)) + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - goal) / len(rows)
            slope += np.bincount(index, error[owner] * value, len(weights))
            slope[-1] += error.sum()
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


class QualityModel:
    """Label probabilities by vote pattern, and the trained scorer."""

    def __init__(self, label_of: np.ndarray, weights: np.ndarray):
        self.label_of, self.weights = label_of, weights

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weak label, score and ``keep`` of each text."""
        counts, shares, shape, word = _properties(texts)
        owner = np.repeat(np.arange(len(texts)), counts)
        sums = np.bincount(owner, self.weights[shape] + self.weights[SHAPES + word], len(texts))
        score = 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + self.weights[-1], -50, 50)))
        return self.label_of[_pattern(counts, shares)], score, (score >= 0.5) | (counts == 0)


def _pattern(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return votes(counts, shares) @ 3 ** np.arange(len(RULES))


def fit_quality(docs: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Estimate the rules' accuracies over all documents and train the scorer.

    ``sample`` bounds the documents that train the scorer: those with the
    smallest hashes of doc_id and text, so documents with null and repeated ids
    are drawn like others. Repeated rows count once.
    """

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in text_blocks(texts):
                found, number = np.unique(_pattern(*_properties(texts[a:b])[:2]), return_counts=True)
                yield pd.DataFrame({"pattern": found, "documents": number})

    # at most 3 ** 6 patterns
    seen = docs.select("text").mapInPandas(vote, "pattern int, documents bigint").groupBy("pattern").agg(
        F.sum("documents")).collect()
    codes, weights = (np.array([r[i] for r in seen], dtype=np.int64) for i in (0, 1))
    label_of = np.full(3 ** len(RULES), 0.5)
    if len(seen):
        label_of[codes] = estimate_accuracies(codes[:, None] // 3 ** np.arange(len(RULES)) % 3, weights)[0]

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in text_blocks(texts):
                counts, shares, shape, word = _properties(texts[a:b])
                draws = batch["draw"].iloc[a:b].to_numpy()
                labels, ends, rows = label_of[_pattern(counts, shares)], np.cumsum(counts), []
                for i in np.flatnonzero(counts).tolist():
                    own = slice(ends[i] - counts[i], ends[i])
                    index, number = np.unique(np.concatenate([shape[own], SHAPES + word[own]]), return_counts=True)
                    rows.append((draws[i], index.astype(np.uint16).tobytes(), number.astype(np.uint32).tobytes(), labels[i]))
                yield pd.DataFrame(rows, columns=["draw", "index", "number", "label"])

    # a little over the bound is drawn, so that nearly always enough are
    part = min(1.0, (1.05 * sample + 100) / max(int(weights.sum()), 1))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("train")), F.lit(1 << 40))
    drawn = docs.select("text", draw.alias("draw")).where(F.col("draw") < int(part * (1 << 40)))
    found = drawn.mapInPandas(features, "draw bigint, index binary, number binary, label double")
    rows = found.dropDuplicates(["draw"]).orderBy("draw").limit(sample).toPandas()
    features_of = [(np.frombuffer(i, np.uint16), np.frombuffer(n, np.uint32)) for i, n in zip(rows["index"], rows["number"])]
    return QualityModel(label_of, train_scorer(features_of, rows["label"].to_numpy(dtype=float)))


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, weak_label and score (chances of being good) and ``keep`` (a score of a half or more).

    A null text counts as empty; a text without words is kept. Repeated rows
    are judged alike; an empty table gives an empty table.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in text_blocks(texts):
                label, score, keep = model.judge(texts[a:b])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "weak_label": label,
                                    "score": score, "keep": keep})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, weak_label double, score double, keep boolean")


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model keeps, with all their columns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in text_blocks(texts):
                yield batch.iloc[a:b][model.judge(texts[a:b])[2]]

    return docs.mapInPandas(run, docs.schema)
