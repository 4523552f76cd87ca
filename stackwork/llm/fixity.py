"""Fixity audit of web archive replicas with hash trees over offset ranges.

Every archive file is cut into aligned ranges of its byte offsets. A leaf node
is the hash of the records that start in one range, a node above it the hash
of ``FANOUT`` neighbouring ranges, up to one root for each file. Two replicas
agree where their roots agree. Where they differ, only the children of
differing nodes are compared, down to the damaged records; most of a good
replica is never looked at below its roots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwork.llm.workspace import Workspace

FANOUT = 16
# Bytes of the ranges at the leaves.
RANGE = 1 << 16


def warc_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """The records that ``pages`` (page_id, url, html) make in WARC files: file, offset, length, digest.

    Files hold consecutive page ids in order, each page as one uncompressed
    ``resource`` record. Only digests are shuffled. A null url or html is
    written as empty; repeated pages are records of their own.
    """
    body = F.coalesce(pages["html"], F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(pages["url"], F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(pages["page_id"].cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    rows = pages.select(
        F.format_string("pages-%08d.warc", F.coalesce(F.floor(pages["page_id"] / pages_per_file), F.lit(-1))).alias("file"),
        pages["page_id"].alias("page"), F.octet_length(record).cast("bigint").alias("length"),
        F.sha2(record.cast("binary"), 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("page", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest")


def _parents(nodes: DataFrame, place) -> DataFrame:
    """Join neighbouring nodes under the range ``place``; children are hashed in offset order."""
    children = F.array_sort(F.collect_list(F.struct("place", "digest")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"].cast("string"), c["digest"])), " ")
    return nodes.groupBy("file", place.alias("parent")).agg(F.sha2(joined, 256).alias("digest")).withColumnRenamed(
        "parent", "place")


def hash_tree(work: Workspace, records: DataFrame, height: int) -> list[DataFrame]:
    """All levels (file, place, digest) from the records to the roots; ``height`` levels of ranges."""
    leaves = records.select("file", F.col("offset").alias("place"), F.concat_ws("+", "digest", "length").alias("digest"))
    levels = [work.save(leaves)]
    for level in range(height):
        levels.append(work.save(_parents(levels[-1], F.floor(F.col("place") / (FANOUT if level else RANGE)))))
    return levels


def _differences(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Places whose digests differ or that one side lacks."""
    return ours.withColumnRenamed("digest", "ours").join(
        theirs.withColumnRenamed("digest", "theirs"), ["file", "place"], "full").where("not (ours <=> theirs)")


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Where two replicas (file, offset, length, digest) differ: file, offset and fault.

    ``fault`` is 'changed', 'missing' (``theirs`` lacks the record) or 'extra'.
    Equal replicas, two empty ones among them, give an empty table.
    """
    work = Workspace(ours.sparkSession, "fixity")
    end = ours.select("offset").union(theirs.select("offset")).agg(F.max("offset")).first()[0] or 0
    height, span = 1, RANGE
    while span <= end:
        height, span = height + 1, span * FANOUT
    trees = hash_tree(work, ours, height), hash_tree(work, theirs, height)
    found = _differences(trees[0][-1], trees[1][-1])
    for level in range(height - 1, -1, -1):
        branches = work.save(found.select("file", F.col("place").alias("parent")))
        parent = F.floor(F.col("place") / (FANOUT if level else RANGE))
        below = [t[level].withColumn("parent", parent).join(branches, ["file", "parent"], "left_semi").drop("parent")
                 for t in trees]
        found = _differences(*below)
    fault = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return found.select("file", F.col("place").alias("offset"), fault.alias("fault"))
