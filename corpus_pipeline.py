"""From raw documents to packed training sequences.

Poor text goes, one document of each group of near-duplicates stays, personal
data gets pseudonyms, and what is left is packed into sequences of 2048
tokens. ``run`` writes the output of every stage to the shared checkpoint
folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackwork.llm import fragment_join, pseudonyms, sequence_packing, weak_quality
from stackwork.llm.jobs import pseudonym_key, vocabulary
from stackwork.llm.workspace import Workspace
from stackwork.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on these documents, keeps."""
    return weak_quality.good_documents(docs, weak_quality.fit_quality(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return fragment_join.distinct_documents(docs, 5, 80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize_documents(docs, pseudonym_key()).drop("replaced")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return sequence_packing.pack_documents(docs, vocabulary(), 2048)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    work = Workspace(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, tables_dir))
    return docs
