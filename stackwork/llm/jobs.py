"""Each operator applied to the whole of its table, with its usual parameters.

Every job takes (spark, tables_dir) and reads Parquet tables named
``<tables_dir>/<table>.parquet``. Vocabulary files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwork.llm import (
    byte_bpe,
    cap_filters,
    fragment_join,
    passages,
    phrases,
    pseudonyms,
    sequence_packing,
    shard_packing,
    url_blocks,
    weak_quality,
)
from stackwork.sources.tables import read_table


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return fragment_join.similar_documents(read_table(spark, tables_dir, "documents"), 3, 90)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of every document being good text, learned from rules that vote on it."""
    docs = read_table(spark, tables_dir, "documents")
    return weak_quality.judge_quality(docs, weak_quality.fit_quality(docs))


def pseudonym_key() -> str:
    """The secret of the pseudonyms, from the environment variable PSEUDONYM_KEY."""
    return os.environ.get("PSEUDONYM_KEY", "unset: set PSEUDONYM_KEY to keep pseudonyms secret")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms."""
    docs = read_table(spark, tables_dir, "documents")
    return pseudonyms.pseudonymize_documents(docs, pseudonym_key()).select("doc_id", "text", "replaced")


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rule, or by what its other addresses have."""
    return url_blocks.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return cap_filters.similar_vectors(read_table(spark, tables_dir, "embeddings"), 0.95)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    definition = vocabulary()
    tokens = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), definition)
    decoded = byte_bpe.decode_tokens(tokens, definition)
    return decoded.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return sequence_packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary(), 2048)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, copies together."""
    dealt = shard_packing.shard_documents(read_table(spark, tables_dir, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of up to four words."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier ones have."""
    return passages.unrepeated_text(read_table(spark, tables_dir, "documents"))
