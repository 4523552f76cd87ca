"""Components, URL verdicts, sketches, fixity audit and vector filters on small tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stackwork.llm import cap_filters, fixity, scaled_sketch, url_blocks
from stackwork.llm.components import connected_components
from stackwork.llm.workspace import Workspace, rank_in_runs


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (8, None), (5, 6), (6, 5)]
    got = connected_components(Workspace(spark, "test"), spark.createDataFrame(edges, "a long, b long")).collect()
    wanted = {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)} | {5: 5, 6: 5}
    assert len(got) == len(wanted) and {r["node"]: r["component"] for r in got} == wanted


def test_ranks_have_no_gaps(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 700, 1).otherwise(F.col("id") % 3).alias("run"), "id")
    rows = rank_in_runs(Workspace(spark, "test"), df.repartition(7), "run", ["id"], "rank").collect()
    for run in range(3):
        own = sorted((r["id"], r["rank"]) for r in rows if r["run"] == run)
        assert [rank for _, rank in own] == list(range(len(own)))


def test_blocks_reach_aliases_unless_allowed(spark):
    rules = {"bad.org/": "block", "bad.org/press/": "allow", "net/es/": "block"}
    link = '<html><link rel="canonical" href="{}"></html>'
    pages = [
        (1, "http://bad.org/a", ""), (2, "https://Mirror.io/a?x=1#top", link.format("https://bad.org/a")),
        (3, "http://third.io/", '<meta http-equiv="refresh" content="0; url=http://mirror.io/a?x=1">'),
        (4, "http://fine.io/", link.format("/b")), (5, "http://news.io/1", link.format("http://bad.org/press/1")),
        (6, "http://a.b.net/es/1", None), (7, None, None), (8, "no scheme", ""), (9, "http://notbad.org/a", ""),
        (10, "http://bad.org", ""), (2, "https://Mirror.io/a?x=1#top", link.format("https://bad.org/a")),
    ]
    rows = url_blocks.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert len(rows) == len(pages)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got[1] == ("bad.org", "/a", "bad.org/", "block")
    assert got[2] == ("mirror.io", "/a", None, "block") and got[3][3] == "block"
    assert got[4][3] == got[5][3] == "allow" and got[6][2:] == ("net/es/", "block")
    assert got[7] == got[8] == ("", "", None, "allow") and got[9][2] is None and got[10][1:3] == ("", None)


def test_sketches_estimate_similarity_and_merge(spark):
    words = [f"w{i}" for i in range(4000)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:2000])), (3, None), (4, ""), (5, "One two"), (6, "one  two")]
    df = scaled_sketch.add_sketches(spark.createDataFrame(texts, "doc_id long, text string"), {"sketch": "text"})
    pairs = df.alias("a").join(df.alias("b"), F.lit(True))
    got = {(r[0], r[1]): r[2:] for r in pairs.select(
        "a.doc_id", "b.doc_id", scaled_sketch.likeness(F.col("a.sketch"), F.col("b.sketch")),
        scaled_sketch.containment(F.col("a.sketch"), F.col("b.sketch")),
        scaled_sketch.merged(F.col("a.sketch"), F.col("b.sketch")) == F.col("b.sketch")).collect()}
    assert abs(got[1, 2][0] - 0.5) < 0.06 and abs(got[2, 1][1] - 1) < 0.01 and abs(got[1, 2][1] - 0.5) < 0.06
    assert got[2, 1][2] and got[5, 6][0] == got[3, 4][0] == 1 and got[1, 5][0] == 0


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a.io").alias("url"),
                                     F.repeat(F.lit("x"), (F.col("id") % 900).cast("int")).alias("html"))
    records = fixity.warc_records(pages, 1000).cache()
    assert fixity.audit(records, records).count() == 0
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0
    some = [(r["file"], r["offset"]) for r in records.orderBy("file", "offset").collect()][7::700]
    hit = F.struct("file", "offset").isin([F.struct(F.lit(f), F.lit(o).cast("long")) for f, o in some])
    changed = records.withColumn("digest", F.when(hit, "0").otherwise(F.col("digest")))
    assert {(r["file"], r["offset"], r["fault"]) for r in fixity.audit(records, changed).collect()} == {
        (*s, "changed") for s in some}
    assert {r["fault"] for r in fixity.audit(records, records.where(~hit)).collect()} == {"missing"}
    assert {r["fault"] for r in fixity.audit(records.where(~hit), records).collect()} == {"extra"}


def test_vector_links_reach_the_recall_of_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((150, 32))
    rows = np.repeat(centres, 6, axis=0) + 0.2 * draw.standard_normal((900, 32))
    rows = rows.astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 32), (1003, [float("nan")] * 32), (1004, [None] * 32),
           (1005, [1.0, 2.0]), (1006, rows[0].tolist()), (1006, rows[0].tolist())]
    got = cap_filters.similar_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), 0.95)
    by_id = {r["vec_id"]: r for r in got.collect()}
    unit = np.vstack([rows, rows[:1], rows[:1]]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1)[:900] - 1
    found = np.array([by_id[i]["n_links"] for i in range(900)])
    assert true.sum() > 500 and (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert all(by_id[i]["n_links"] == 0 and by_id[i]["kept"] for i in range(1000, 1006))
    assert by_id[1006]["component_id"] == by_id[0]["component_id"]


def test_vectors_link_within_their_own_length(spark):
    draw = np.random.default_rng(5)
    many = [(i, draw.standard_normal(3).tolist(), "x") for i in range(300)]
    few = [(1000, [1.0, 2.0], "x"), (1001, [2.0, 4.1], "x"), (1002, [2.0, -1.0], "x"), (1003, [5.0], "x"), (1004, [0.5], "x"), (1005, [-1.0], "x")]
    table = spark.createDataFrame(many + few, "vec_id long, embedding array<float>, filter string")
    got = {r["vec_id"]: r for r in cap_filters.similar_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(1000, 1006)] == [1, 1, 0, 1, 1, 0]
    assert [got[i]["component_id"] for i in range(1000, 1006)] == [1000, 1000, 1002, 1003, 1003, 1005]
    rows = np.array([v for _, v, _ in many])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    true = (rows @ rows.T >= 0.95).sum() - 300
    assert 0.9 * true <= sum(got[i]["n_links"] for i in range(300)) <= true
    assert cap_filters.similar_vectors(table.limit(0)).count() == 0


def test_similar_vectors_share_a_filter_in_tables_of_any_size():
    draw = np.random.default_rng(1)
    one = draw.standard_normal((1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = draw.standard_normal((1000, 64))
    away -= (away * one).sum(axis=1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    two = 0.95 * one + (1 - 0.95**2) ** 0.5 * away
    for vectors in (100, 20_000, 20_000_000):
        caps = cap_filters.CapFilters(64, vectors)
        first, second = (set(zip(*(x.tolist() for x in caps.decode(rows)))) for rows in (one, two))
        assert len({row for row, _ in first & second}) >= 980
