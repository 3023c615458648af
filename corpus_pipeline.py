"""From raw documents to packed training sequences, in five stages.

Each stage is (name, function). A function takes (spark, docs, tables_dir) and returns the
documents it keeps, with the columns of the documents table; the last one returns the
packed pieces. `run` writes each stage's result and hands the written table to the next.

Documents are dropped by doc_id, which the documents table promises to be unique and not
null. In other inputs a row without doc_id is never dropped, not even if it is a copy or
holds benchmark items, and rows that share a doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelake.llm import digests, leaks, queries, simhash
from racelake.session import share_package, temporary_table
from racelake.sources.tables import read_table


def _drop(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents that ids (doc_id) doesn't name, and all rows without doc_id."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that the quality classifier rejects."""
    return _drop(docs, queries.score_quality(spark, docs, tables_dir).where("predicted = 0"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return _drop(docs, digests.deduplicate_table(spark, docs).where("not kept"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first, of each near-duplicate group."""
    return _drop(docs, simhash.near_duplicate_groups(spark, docs).where("doc_id <> component_id"))


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that hold benchmark items."""
    return _drop(docs, leaks.find_leaks(spark, docs, read_table(spark, tables_dir, "benchmark")))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents' token pieces, placed in training sequences."""
    return queries.pack_documents(spark, docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact deduplication", distinct_documents),
    ("near-duplicate removal", dissimilar_documents),
    ("benchmark decontamination", unseen_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    share_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = temporary_table(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
