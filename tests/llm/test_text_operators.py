"""Hashing, tokenization, packing, sharding, pseudonyms and quality on small odd tables."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stackwork.llm import fragment_join, pseudonyms, sequence_packing, shard_packing, weak_quality
from stackwork.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from stackwork.llm.jobs import vocabulary
from stackwork.llm.span_hashes import shingle_sets

SCHEMA = "doc_id long, text string, rank int, shard string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts], SCHEMA)


# Made-up texts: odd white space, scripts, signs and special tokens.
ODD = ["", " ", "a", "a  b\n\n c ", "don't 'sabc ''s x'll'd", "日本語 ½ x² <|endoftext|> ok  <|endoftext|>'s",
       "\x1c a\x85b\xa0c\u2003d", "a" * 5000, "e\u0301 clé ª ×÷ 👍🏽", "\t\tif x:\n\t\t\treturn 'm"]


def test_encoding_equals_the_tokenizers_library():
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(5)
    letters = [*"ab'strevlmd 5\n\t  .,!é×", "日", "½", "<|endoftext|>"]
    texts = ODD + ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(3000)]
    ours = ByteBpe(vocabulary())
    ids, counts = ours.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        wanted = theirs.encode(text, add_special_tokens=False).ids
        assert own.tolist() == wanted, text
        assert ours.decode(own) == theirs.decode(wanted, skip_special_tokens=False)


def test_texts_survive_encoding_and_decoding(spark):
    docs = table(spark, [*enumerate(ODD), (99, None), (2, "a")])
    tokens = encode_texts(docs, vocabulary())
    got = Counter((r["doc_id"], r["decoded"]) for r in decode_tokens(tokens, vocabulary()).collect())
    assert got == Counter([*enumerate(ODD), (99, ""), (2, "a")])
    assert encode_texts(docs.limit(0), vocabulary()).count() == 0


def check_packing(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packing_cuts_only_long_documents_and_fills_sequences(spark):
    texts = [*enumerate(ODD), (99, None), (2, "a"), (100, "word " * 500), (101, "one two three")]
    rows = sequence_packing.pack_documents(table(spark, texts), vocabulary(), 64, 0).collect()
    check_packing(rows, 64)
    bpe, pieces = ByteBpe(vocabulary()), {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
    for key, text in texts:
        ids = np.append(bpe.encode([text or ""])[0], 0).astype("<u4")
        own = sorted({(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in pieces[key]})
        assert [p[0] for p in own] == list(range(-(-len(ids) // 64)))
        assert all(n == 64 for _, _, n, _ in own[1:]) and sum(p[2] for p in own) == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == crc for _, s, n, crc in own)
    assert sequence_packing.pack_documents(table(spark, texts).limit(0), vocabulary(), 64).count() == 0


def test_runs_are_packed_like_best_fit_decreasing():
    draw = random.Random(2)
    for _ in range(30):
        sizes = [min(100, int(draw.expovariate(0.03)) + 1) for _ in range(300)]
        free = []
        for size in sorted(sizes, reverse=True):
            fitting = [g for g in free if g >= size]
            if fitting:
                free.remove(min(fitting))
            free.append((min(fitting) if fitting else 100) - size)
        matches = sequence_packing.match_runs(Counter(sizes), 100)
        assert sum(m[3] for m in matches) == len(sizes)
        assert len({s for _, _, first, n, _ in matches for s in range(first, first + n)}) == len(free)


def test_copies_share_a_shard_and_shards_are_level(spark):
    draw = random.Random(1)
    texts = [(i, "x" * draw.randint(0, 300)) for i in range(400)] + [(500 + i, "hot copy" * 9) for i in range(60)]
    texts += [(700, None), (701, ""), (3, texts[3][1])]
    rows = shard_packing.shard_documents(table(spark, texts), 4).collect()
    assert len(rows) == len(texts)
    text_of, shard_of = dict(texts), {}
    for r in rows:
        text = text_of[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text.encode()))
        assert shard_of.setdefault(text, r["shard"]) == r["shard"]
    for shard in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 16
    assert shard_packing.shard_documents(table(spark, texts).limit(0), 4).count() == 0


def test_oversized_group_gets_a_shard_of_its_own():
    placed = shard_packing.level_shards([(1000, 1), (10, 30)], 4)
    room = Counter()
    for i, (size, rank, shard) in enumerate(placed):
        after = [p[1] for p in placed[i + 1:] if p[0] == size]
        room[shard] += size * ((min(after) if after else {1000: 1, 10: 30}[size]) - rank)
    assert sorted(room.values()) == [100, 100, 100, 1000]


def brute_components(texts, width, percent):
    sets = {}
    for key, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {k: (len(sets[k]), label[k]) for k in sets}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    draw = random.Random(width)
    word = lambda: draw.choice("abcdefgh") + str(draw.randint(0, 60))
    texts = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "one two"), (6, "two one")]
    for group in range(12):
        base = [word() for _ in range(draw.choice([12, 30, 80, 300]))]
        for _ in range(9):  # chains of edits: members link to some, not all others
            if draw.random() < 0.8:
                base[draw.randrange(len(base))] = word()
            texts.append((100 + len(texts), " ".join(base)))
    texts.append(texts[-1])
    wanted = brute_components(texts, width, percent)
    got = fragment_join.similar_documents(table(spark, texts), width, percent).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == wanted
    kept = fragment_join.distinct_documents(table(spark, texts), width, percent)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in wanted.values()})


def test_documents_without_an_own_id_stay(spark):
    # made-up texts
    long = " ".join(f"w{i}" for i in range(60))
    texts = [(None, "alone and without an id"), (None, "another one without an id"), (5, "one text of this id"), (5, "quite another text"),
             (None, f"{long} end"), (9, f"{long} stop"), (8, long), (8, long), (None, long)]
    kept = fragment_join.distinct_documents(table(spark, texts), 5, 80)
    assert kept.columns == table(spark, texts).columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([*texts[:4], (8, long)])


def test_columns_named_like_inner_ones_stay(spark):
    docs = table(spark, [(1, "one text"), (2, "another"), (2, "another")]).selectExpr("*", "doc_id AS _key", "'x' AS _id", "7 AS component_id")
    kept = fragment_join.distinct_documents(docs, 5, 80)
    assert kept.columns == docs.columns and sorted(r["_key"] for r in kept.collect()) == [1, 2]


def test_all_pairs_of_a_small_group_are_compared(spark, monkeypatch):
    # groups of five that have a single fragment in common, so no other one can make up for a missed pair
    profiles = fragment_join._profiles
    monkeypatch.setattr(fragment_join, "_profiles", lambda *args: profiles(*args).withColumn(
        "fragments", F.array(F.expr("doc_id div 5"))))
    text = lambda i: " ".join(f"g{i // 5}m{max(1, i % 5)}w{w}" for w in range(40)) + (" end" if i % 5 else " stop")
    rows = fragment_join.similar_documents(table(spark, [(i, text(i)) for i in range(1000)]), 3, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - (i % 5 == 1) for i in range(1000)}


def test_near_duplicates_of_an_empty_table(spark):
    assert fragment_join.similar_documents(table(spark, [(1, "a")]).limit(0)).count() == 0


def test_shingles_do_not_depend_on_the_batch():
    texts = ["a b c d e", "", "B c D", "x " * 3000]
    hashes, sizes = shingle_sets(texts, 3)
    alone = [shingle_sets([t], 3)[0].tolist() for t in texts]
    assert sizes.tolist() == [3, 0, 1, 1]
    assert hashes.tolist() == [h for a in alone for h in a]
    assert alone[2][0] in alone[0]


# Invented personal data.
PRIVATE = {
    "4539 1488 0343 6467": r"\d{4} \d{4} \d{4} \d{4}", "4539148803436467": r"\d{16}", "+1 (212) 555-0199": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "192.168.7.41": r"(\d{1,3}\.){3}\d{1,3}", "2024-02-29": r"\d{4}-\d{2}-\d{2}", "12/31/1999": r"\d{2}/\d{2}/\d{4}",
    "jo.Doe7@mail3.example.org": r"[a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\d\.[a-z]{7}\.org",
}


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    texts = [(i, f"Ask {v} today, or {v}.") for i, v in enumerate(PRIVATE)] + [(50, None), (51, ""), (52, "no. 12 of 345"),
                                                                                (53, 'token = "a1b2c3d4e5f6a7b8"')]
    docs = table(spark, texts).withColumn("n_chars", F.lit(0).cast("long"))
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymize_documents(docs, "k").collect()}
    for i, (value, shape) in enumerate(PRIVATE.items()):
        found = re.fullmatch(rf"Ask ({shape}) today, or ({shape})\.", rows[i]["text"])
        assert found and value not in rows[i]["text"] and rows[i]["replaced"] == 2, rows[i]["text"]
        assert rows[i]["n_chars"] == len(rows[i]["text"])
        assert rows[i]["text"].count(re.search(shape, rows[i]["text"])[0]) == 2
    digits = re.sub(r"\D", "", rows[0]["text"])[:16]
    assert pseudonyms.check_digit(digits[:-1]) == int(digits[-1]) and digits in rows[1]["text"]
    assert (rows[50]["text"], rows[51]["text"], rows[52]["text"]) == (None, "", "no. 12 of 345")
    assert "a1b2c3d4" not in rows[53]["text"]


@pytest.mark.parametrize("run", [
    ["+1 (212) 555-0199", " ", "192.168.7.41"], ["(212) 555-0199", " ", "(212) 555-0198"], ["4539 1488 0343 6467", " ", "2024-02-29"],
    ["12 ", "212 555 0199", " (", "2024-02-29", ") 7"], ["2024-02-29", "/", "2024-03-01"], ["1.2.3.4.5 ", "+1 (212) 555-0199"[1:], " 3"],
])
def test_every_value_in_a_run_of_numbers_gets_its_pseudonym(run):
    # invented personal data
    permuter = pseudonyms.Permuter("k")
    alone = [pseudonyms.pseudonymize(v, permuter) for v in run]
    assert pseudonyms.pseudonymize("".join(run), permuter) == ("".join(t for t, _ in alone), sum(n for _, n in alone))
    assert sum(n for _, n in alone) >= 1


def test_permutations_are_bijections():
    permuter = pseudonyms.Permuter("k")
    assert len({permuter.number(i, 10, 7, "t") for i in range(70)}) == 70
    assert len({permuter.characters(f"{i:03d}", "t") for i in range(1000)}) == 1000
    days = [date.fromordinal(date(2020, 1, 1).toordinal() + i) for i in range(500)]
    assert len({permuter.day(d) for d in days}) == 500


def test_quality_model_agrees_with_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judged = weak_quality.judge_quality(docs, weak_quality.fit_quality(docs))
    rows = judged.join(labels, "doc_id").collect()
    good = [r["keep"] for r in rows if r["quality"] == 1]
    poor = [r["keep"] for r in rows if r["quality"] == 0]
    assert sum(good) / len(good) > 0.98 and sum(poor) / len(poor) < 0.1


def test_repetition_counts_wherever_it_stands_in_a_text():
    # made-up texts
    fresh, worn = " ".join(f"w{i}" for i in range(200)), " ".join(["the same few words again"] * 200)
    place = [r[0] for r in weak_quality.RULES].index("monotone")
    votes = weak_quality.votes(*weak_quality._properties([fresh, worn, f"{fresh} {worn}", f"{worn} {fresh}", fresh * 5])[:2])
    assert votes[:4, place].tolist() == [2, 0, 0, 0]


def test_training_sample_is_bounded_for_null_and_repeated_ids(spark, monkeypatch):
    # made-up texts: a third have no id, a third share one, a third are one repeated row
    docs = table(spark, [(None, f"a text number {i}") for i in range(1000)] + [(1, f"some text number {i}") for i in range(1000)]
                 + [(2, "the same row")] * 1000)
    seen = []
    train = weak_quality.train_scorer
    monkeypatch.setattr(weak_quality, "train_scorer", lambda rows, labels: seen.append(len(rows)) or train(rows, labels))
    weak_quality.fit_quality(docs, 300)
    weak_quality.fit_quality(docs, 5000)
    assert 150 <= seen[0] <= 300 and seen[1] == 2001


def test_quality_of_odd_rows(spark):
    docs = table(spark, [(1, None), (2, ""), (3, "   "), (3, "   ")])
    model = weak_quality.fit_quality(docs)
    assert [r["keep"] for r in weak_quality.judge_quality(docs, model).collect()] == [True] * 4
    assert weak_quality.good_documents(docs, model).columns == docs.columns
    assert weak_quality.judge_quality(docs.limit(0), weak_quality.fit_quality(docs.limit(0))).count() == 0


def test_scorer_is_trained_in_little_memory():
    draw = np.random.default_rng(3)
    rows = [(np.sort(draw.choice(4000, 300, replace=False)).astype(np.uint16), draw.integers(1, 4, 300).astype(np.uint32)) for _ in range(4000)]
    labels = np.array([float(r[0][0] < 10) for r in rows])
    tracemalloc.start()
    weights = weak_quality.train_scorer(rows, labels, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.isfinite(weights).all() and weights.any()
    assert peak < 15 * 300 * len(rows)
