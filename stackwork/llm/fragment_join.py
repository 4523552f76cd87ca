"""Near-duplicate documents by a Jaccard join over fragments of the n-gram order.

All n-grams stand in one global order, that of their hashes, and the order is
cut into fragments. Two sets that differ in d n-grams agree in all but d
fragments, so with d + 1 fragments at least one is the same in both; documents
that share a fragment are candidates. The overlap of a candidate pair is then
counted in each fragment by itself and summed per pair.

Nothing is paired within a whole group of copies. Equal sets collapse to one
representative first. Then documents that share a fragment are compared with
one of them, and links join them to components; only documents of different
components that still share a fragment are compared again, with another one.
When this no longer joins many, the documents left over are paired by their
rarest n-grams (a pair at the threshold has one of them in common), again only
across components, so no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwork.llm.bloom import ShardedBloom
from stackwork.llm.components import connected_components
from stackwork.llm.span_hashes import mix, shingle_sets, text_blocks
from stackwork.llm.workspace import Workspace, rows_with_ids

# Fragments looked at for each document. A long document has more; each of the first ones is equal in a
# pair at the threshold with a chance of 1/e, so such a pair is missed with a chance of 0.63 ** 32 < 1e-6.
FRAGMENTS = 32
# Sizes within this ratio are cut into the same number of fragments.
_SIZE_STEP = 1.5
# Documents of a fragment that all others are compared with in one turn.
LEADS = 4
# Hashes in one row when overlaps are counted.
_PART = 1024


def _fragment_counts(classes: np.ndarray, percent: int) -> np.ndarray:
    """Fragments for each size class: one more than the n-grams in which a pair can differ."""
    largest = _SIZE_STEP ** (classes + 1)
    return (2 * largest * (100 - percent) / (100 + percent)).astype(np.int64) + 1


def fragment_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fragments of all sets (end to end in ``hashes``): set index and 64-bit key.

    Equal keys mean equal fragments. A set also has the keys of the next size
    class when a partner of that size can reach ``percent``.
    """
    owners, keys = [], []
    classes = np.floor(np.log(np.maximum(sizes, 1)) / math.log(_SIZE_STEP)).astype(np.int64)
    reach = np.floor(np.log(np.maximum(sizes * 100 / percent, 1)) / math.log(_SIZE_STEP)).astype(np.int64)
    values = mix(hashes, 50)
    low, high = (values & np.uint64(0xFFFFFFFF)).astype(np.float64), (values >> np.uint64(32)).astype(np.float64)
    for step in (0, 1):
        size_class = classes + step
        parts = np.where((sizes > 0) & (size_class <= reach), _fragment_counts(size_class, percent), 0)
        # one fragment would mean equal sets, which have been collapsed
        orders = np.where(parts > 1, -(-FRAGMENTS // np.maximum(parts, 1)), 0)
        for order in range(int(orders.max(initial=0))):
            active = np.flatnonzero(orders > order)
            chosen = np.flatnonzero(np.repeat(orders > order, sizes))
            index = np.repeat(np.arange(len(active)), sizes[active])
            place = mix(hashes[chosen], 60 + order) >> np.uint64(32)
            fragment = ((place * parts[active][index].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            near = fragment < FRAGMENTS
            cell, taken = index[near] * FRAGMENTS + fragment[near], chosen[near]
            total = len(active) * FRAGMENTS
            filled = np.flatnonzero(np.bincount(cell, minlength=total))
            # exact sums modulo 2 ** 64 from two halves
            sums = np.bincount(cell, low[taken], total)[filled].astype(np.uint64) + (
                np.bincount(cell, high[taken], total)[filled].astype(np.uint64) << np.uint64(32))
            owner = active[filled // FRAGMENTS]
            tag = (size_class[owner] * 64 + order) * FRAGMENTS + filled % FRAGMENTS
            owners.append(owner)
            keys.append(mix(sums ^ mix(tag.astype(np.uint64), 51), 52))
    if not owners:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(owners), np.concatenate(keys)


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Set size, set digest and fragment keys of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in text_blocks(texts):
                hashes, sizes = shingle_sets(texts[a:b], width)
                owners, keys = fragment_keys(hashes, sizes, percent)
                order = np.argsort(owners, kind="stable")
                upto = np.cumsum(np.bincount(owners, minlength=b - a)).tolist()
                keys = keys[order].astype(np.int64)
                ends = np.cumsum(sizes)
                sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes, s)))) for s in (70, 71)]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "n": sizes,
                    "digest_a": (sums[0][ends] - sums[0][ends - sizes]).astype(np.int64),
                    "digest_b": (sums[1][ends] - sums[1][ends - sizes]).astype(np.int64),
                    "fragments": [keys[x:y] for x, y in zip([0, *upto], upto)]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n bigint, digest_a bigint, digest_b bigint, fragments array<bigint>")


def _level(n):
    """Halvings that bring ``n`` hashes below ``_PART`` a row."""
    return F.greatest(F.lit(0), F.floor(F.log2(n / _PART)) + 1).cast("int")


def _set_parts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The n-gram hashes of documents in rows of bounded length: id, level, part, hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].fillna("").tolist(), batch["doc_id"].tolist()
            for a, b in text_blocks(texts):
                hashes, sizes = shingle_sets(texts[a:b], width)
                rows, end = [], 0
                for key, n in zip(ids[a:b], sizes.tolist()):
                    found, end = hashes[end:end + n], end + n
                    # a partner may be larger and then needs finer parts
                    for level in {max(0, math.floor(math.log2(m / _PART)) + 1) for m in (n or 1, max(1, n * 100 // percent))}:
                        part = (found >> np.uint64(64 - level)).astype(np.int64) if level else np.zeros(n, dtype=np.int64)
                        cuts = np.flatnonzero(np.diff(part)) + 1
                        for piece, at in zip(np.split(found, cuts), [0, *cuts.tolist()]):
                            if len(piece):
                                rows.append((key, level, int(part[at]), piece.astype(np.int64)))
                yield pd.DataFrame(rows, columns=["id", "level", "part", "hashes"])

    return docs.select("doc_id", "text").mapInPandas(run, "id bigint, level int, part bigint, hashes array<bigint>")


def _links(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach ``percent``: overlaps counted part by part, then summed."""
    wanted = pairs.withColumn("level", _level(F.greatest("n_a", "n_b")))
    first = parts.select(F.col("id").alias("b"), "level", "part", F.col("hashes").alias("hashes_b"))
    second = parts.select(F.col("id").alias("a"), "level", "part", F.col("hashes").alias("hashes_a"))
    counted = wanted.join(first, ["b", "level"]).join(second, ["a", "level", "part"]).select(
        "a", "b", "n_a", "n_b", "part", F.size(F.array_intersect("hashes_a", "hashes_b")).alias("common"))
    # repeated rows of a document count once
    once = counted.groupBy("a", "b", "n_a", "n_b", "part").agg(F.max("common").alias("common"))
    total = once.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return total.where(F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")).select("a", "b")


def _shared_grams(own: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``own`` with only those hashes that may be in the saved table ``shared`` (gram), by a Bloom filter."""
    keys = shared.select(F.lit(0).cast("bigint").alias("shard"), F.col("gram").alias("hash"))
    bloom = own.sparkSession.sparkContext.broadcast(ShardedBloom({0: shared.count()}).fill(keys))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ends = np.cumsum(batch["hashes"].map(len))[:-1]
                hashes = np.concatenate(batch["hashes"].to_numpy())
                known = bloom.value.holds(np.zeros(len(hashes), dtype=np.int64), hashes.astype(np.uint64))
                batch["hashes"] = [h[k] for h, k in zip(np.split(hashes, ends), np.split(known, ends))]
                yield batch

    return own.mapInPandas(run, "id bigint, n bigint, component bigint, hashes array<bigint>")


def _rare_pairs(work: Workspace, members: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of ``members`` (id, n, component) in different components.

    Of n n-grams, a pair at the threshold has one of the n - ceil(percent * n) + 1
    rarest in common. n-grams of a single component come first in that order and
    can't be common, so only the others are looked at, by their frequency.
    """
    own = parts.join(members, "id").where(F.col("level") == _level(F.col("n"))).select("id", "n", "component", "hashes")
    counts = work.save(own.select("component", F.explode("hashes").alias("gram")).groupBy("gram").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("documents")).where(
        "low < high").select("gram", "documents"))
    grams = _shared_grams(own, counts).select("id", "n", "component", F.explode("hashes").alias("gram")).distinct().join(counts, "gram")
    whole = Window.partitionBy("id")
    rare = grams.withColumn("place", F.row_number().over(whole.orderBy("documents", "gram")) + F.col("n") - F.count(F.lit(1)).over(whole)).where(
        f"place <= n - ceil({percent} * n / 100) + 1").select("gram", "id", "n", "component", "place")
    rare = work.save(rare)
    # the largest component of an n-gram is never paired with itself
    sizes = rare.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("members"))
    main = sizes.groupBy("gram").agg(F.max(F.struct("members", "component")).alias("main"), F.count(F.lit(1)).alias("kinds"))
    outer = rare.join(main.where("kinds > 1"), "gram").where("component != main.component").select(
        "gram", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("other"),
        F.col("place").alias("place_a"))
    # what comes before the first common n-gram is in one set only
    return rare.join(outer, "gram").where("component != other").where(
        f"{100 + percent} * (1 + least(n - place, n_a - place_a)) >= {percent} * (n + n_a)")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose n-gram sets have a Jaccard similarity of ``percent``.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    over links. n-grams are ``width`` words, A-Z read as a-z; a shorter text is
    one n-gram of all its words. A null, empty or blank text has an empty set
    and stands alone. Repeated rows are returned as often as they come in.
    """
    work = Workspace(docs.sparkSession, "fragments")
    profiles = work.save(_profiles(docs, width, percent))
    same = ["n", "digest_a", "digest_b"]
    classes = work.save(profiles.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id")))
    keys = profiles.join(classes.select("id"), profiles["doc_id"] == classes["id"], "left_semi").select(
        F.col("doc_id").alias("id"), "n", F.explode("fragments").alias("fragment"))
    repeated = keys.groupBy("fragment").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = work.save(keys.join(repeated.select("fragment"), "fragment"))
    members = work.save(shared.select("id").distinct())
    parts = work.save(_set_parts(rows_with_ids(docs, members), width, percent))

    links, labels, open_pairs = None, None, None
    for turn in range(64):
        rows = shared.withColumn("component", F.col("id")) if labels is None else shared.join(
            labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        tally = rows.groupBy("fragment", "component").agg(
            F.count(F.lit(1)).alias("members"),
            *[F.min(F.struct(F.xxhash64("id", F.lit(LEADS * turn + k)), "id", "n")).alias(f"lead{k}") for k in range(LEADS)])
        mixed = work.save(tally.groupBy("fragment").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.sum("members").alias("members"),
            F.sum(F.col("members") * F.col("members")).alias("within"),
            F.array(*[F.min(F.struct(F.col(f"lead{k}").alias("one"), "component")) for k in range(LEADS)]).alias("leads")).where("low < high"))
        before = open_pairs
        open_pairs, open_rows = mixed.agg(
            F.sum(F.expr("cast(members as double) * members - within")) / 2, F.sum("members")).first()
        if not open_pairs:
            break
        last = open_pairs <= open_rows or (before is not None and open_pairs > before / 2)
        if last:
            left = rows.join(mixed.select("fragment"), "fragment").select("id", "n", "component").distinct()
            near = _rare_pairs(work, work.save(left), parts, percent)
        else:
            lead = mixed.select("fragment", F.explode(F.array_distinct("leads")).alias("lead")).select(
                "fragment", F.col("lead.one.id").alias("a"), F.col("lead.one.n").alias("n_a"),
                F.col("lead.component").alias("other"))
            near = rows.join(lead, "fragment").where("other != component")
        pairs = near.where(f"100 * least(n, n_a) >= {percent} * greatest(n, n_a)").select(
            F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b"),
            F.when(F.col("a") < F.col("id"), F.col("n_a")).otherwise(F.col("n")).alias("n_a"),
            F.when(F.col("a") < F.col("id"), F.col("n")).otherwise(F.col("n_a")).alias("n_b")).distinct()
        found = work.save(_links(pairs, parts, percent))
        links = found if links is None else work.save(links.union(found))
        labels = work.save(connected_components(work, links))
        if last:
            break
        # where every pair has had a leader in it, nothing is left to compare
        unsettled = mixed.where("members - 1 > size(array_distinct(transform(leads, x -> x.one.id)))").select("fragment")
        settled, shared = shared, work.save(shared.join(unsettled, "fragment"))
        work.drop(settled, mixed)
    if labels is None:
        labels = classes.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    named = classes.join(labels, classes["id"] == labels["node"], "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    return profiles.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, for each group of near-duplicates.

    Different texts with the same doc_id, or with none, are documents of their
    own; one without a doc_id stays only where no near-duplicate has one. Of
    repeated rows one stays. All columns of ``docs`` are returned, whatever
    their names.
    """
    work = Workspace(docs.sparkSession, "distinct")
    key = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    ids = keyed.select(F.col(key).alias("_key"), "doc_id", "text")
    names = work.save(ids.groupBy("_key").agg(F.min("doc_id").alias("name"), F.count(F.lit(1)).alias("copies")))
    groups = similar_documents(ids.select(F.col("_key").alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("name").isNull(), "name", "_key", "copies")).alias("first")
    found = work.save(groups.join(names, "_key").groupBy("component_id").agg(first).select("first._key", "first.copies"))
    once, repeated = (found.where(c).select("_key") for c in ("copies = 1", "copies > 1"))
    kept = rows_with_ids(keyed, once, key)
    if not repeated.isEmpty():
        # rows with one key are repeats only if their texts are the same: among very many documents keys collide
        digest = key + "_"
        again = rows_with_ids(keyed, repeated, key).withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
        kept = kept.unionByName(again.dropDuplicates(["doc_id", digest]).drop(digest))
    return kept.drop(key)
