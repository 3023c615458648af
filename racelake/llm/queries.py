"""Each operator applied to the whole tables of one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import share_package
from ..sources.tables import read_table
from . import digests, filter_audit, languages, leaks, neighbours, packing, phrases, quality, simhash, substrings, token_counts, tokens

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
NEAREST_VECTORS = 10


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, tables_dir, "documents")


def _fold(folds: int, held: int) -> Column:
    """Whether a document belongs to the held-out fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(spark, _documents(spark, tables_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def substring_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has:
    word counts and the digest of what stays."""
    kept = substrings.without_repeats(spark, _documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item, with the item."""
    return leaks.find_leaks(spark, _documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stands for its text, and whether it stays."""
    groups = digests.deduplicate_table(spark, _documents(spark, tables_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, ended by END_OF_DOCUMENT, placed in training sequences of
    SEQUENCE_TOKENS."""
    return pack_documents(spark, _documents(spark, tables_dir))


def pack_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    model = tokens.tokenizer_file(tokens.WORD_MODEL)
    pieces = tokens.token_pieces(documents, model, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(spark, checked, SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    return score_quality(spark, _documents(spark, tables_dir), tables_dir)


def score_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.quality_scores(spark, documents, labels, _fold(3, 1))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    found = languages.document_languages(spark, _documents(spark, tables_dir), _fold(5, 0))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits a training sequence."""
    model = tokens.tokenizer_file(token_counts.PIECE_MODEL)
    return token_counts.token_counts(_documents(spark, tables_dir), model, SEQUENCE_TOKENS).drop("prefix_tokens")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most, with their counts."""
    return phrases.collocations(spark, _documents(spark, tables_dir))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cleaning filter removes from each source, in every order of the filters."""
    return filter_audit.audit_filters(spark, _documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth vector, found among all others."""
    share_package(spark)
    vectors = read_table(spark, tables_dir, "embeddings")
    index = neighbours.build_index(spark, vectors, NEAREST_VECTORS)
    return neighbours.search(spark, index, vectors.where("vec_id % 100 = 0"), NEAREST_VECTORS)
