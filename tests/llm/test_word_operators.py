"""Spelling variants, repeated phrases and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from stackwork.llm import bloom, passages, phrases, spelling

LETTERS = "abcdeé"


def near(a, b):
    """One inserted, deleted or replaced code point apart."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return long[start + 1:] == short[start + (len(a) == len(b)):]


def plain_variants(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 5 * n else None
        rows[word] = (n, len(close), counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root] is not None:
            root = forms[root]
        rows[word] = (forms[word], root, *rows[word])
    return rows


@pytest.mark.parametrize("most_keys", [bloom.MOST_KEYS, 60])
def test_variants_equal_brute_force(spark, monkeypatch, most_keys):
    monkeypatch.setattr(spelling, "MOST_KEYS", most_keys)  # 60: several turns, and lengths cut into slices
    draw = random.Random(3)
    words = {"".join(draw.choices(LETTERS, k=draw.choice((1, 3, 4, 5)))) for _ in range(400)} | {"a" * 3000, "a" * 2999, "日本", "日"}
    counts = {w: draw.choice((1, 1, 5, 5, 25, 130, 700, 10**12)) for w in words}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 3, "x")], "word string, n long, form string")
    rows = spelling.spelling_variants(table).collect()
    assert len(rows) == len(counts)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert got == plain_variants(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = [(1, "Ab1ÀÉx  don't×y ab"), (2, None), (3, ""), (4, "ab " * 4000), (4, "日本ab")]
    lists = spark.createDataFrame(texts, "id long, text string").select(spelling.letter_runs("text").alias("words"))
    assert [r["words"] for r in lists.collect()][0] == ["ab", "ÀÉx", "don", "t×y", "ab"]
    assert Counter({r["word"]: r["n"] for r in spelling.count_words(lists, "words", 2, 2).collect()}) == {"ab": 4003}
    assert spelling.spelling_variants(spelling.count_words(lists.limit(0), "words")).count() == 0


def plain_collocations(docs, times, limit):
    """Everything counted phrase by phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(4, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i:i + k])] += 1
    rows = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= times}
        found = []
        for p, a in often.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in often.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def test_collocations_equal_brute_force(spark):
    draw = random.Random(8)
    fixed = ["New  York\tCity is", "à la carte", "the end. Of", "日本 x×y", "a b a b a b a", "\x1c\x85w \xa0v"]
    docs = [(1, None, "en"), (2, "", None), (3, " .\n", "en"), (4, "of the " * 3000, "xx")]
    for i in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.5 else draw.choice("abcdefgh") for _ in range(draw.randint(1, 30))]
        docs.append((i // 2, "".join(p + draw.choice((" ", " ", " ", "  ", "\t", ", ", ".", "\r\n")) for p in parts), draw.choice(("en", "fr", None))))
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, phrase string, n int")
    for times, limit in ((5, 2000), (2, 7)):
        got = phrases.collocations(table.repartition(5), times=times, limit=limit).collect()
        assert sorted(map(tuple, got)) == plain_collocations(docs, times, limit)
    assert phrases.collocations(table.limit(0)).count() == 0


def plain_passages(docs, window=50):
    """Every window looked up in every other document."""
    words = [re.findall(r"[^ \t-\r]+", text or "") for _, text in docs]
    least = {}
    for (key, _), own in zip(docs, words):
        for i in range(len(own) - window + 1 if key is not None else 0):
            run = tuple(own[i:i + window])
            least[run] = min(key, least.get(run, key))
    rows = []
    for (key, _), own in zip(docs, words):
        gone = set()
        for i in range(len(own) - window + 1 if key is not None else 0):
            if least[tuple(own[i:i + window])] < key:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        rows.append((key, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return Counter(rows)


def test_the_cover_has_every_difference():
    gaps = {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER}
    assert gaps == set(range(passages.PERIOD))


@pytest.mark.parametrize("most_keys", [passages.MOST_KEYS, 1])
def test_passages_equal_brute_force(spark, monkeypatch, most_keys):
    monkeypatch.setattr(passages, "MOST_KEYS", most_keys)  # 1: anchors are joined to their texts
    draw = random.Random(4)
    pool = [f"w{i}" for i in range(500)] + ["été", "日本", "\x85"]
    fixed = [draw.choices(pool, k=n) for n in (49, 50, 51, 80, 200)] + [["la"] * 70]
    docs = [(None, " ".join(fixed[4])), (500, None), (501, ""), (502, "\n"), (503, "x " * 49), (504, "x " * 49), (505, " ".join(pool * 40))]
    for i in range(120):
        parts = []
        for _ in range(draw.randint(1, 6)):
            part = list(draw.choice(fixed)) if draw.random() < 0.5 else draw.choices(pool, k=draw.randint(1, 60))
            if draw.random() < 0.3:
                part[draw.randrange(len(part))] = "Changed"
            parts += part
        docs.append((i, "".join(w + draw.choice((" ", "\n", "\t ")) for w in parts)))
    docs += [(200 + i, docs[20][1].replace("\n", "  ")) for i in range(5)] + docs[30:33] + [(40, docs[60][1]), (41, docs[20][1])]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, name string, starts int")
    got = passages.unrepeated_text(table.repartition(4)).collect()
    assert Counter(map(tuple, got)) == plain_passages(docs)
    assert passages.unrepeated_text(table.limit(0)).count() == 0
