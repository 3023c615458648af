"""What each filter of a cleaning chain removes, in every order of the filters.

Every filter has a posting list for each part of the corpus: the sorted ids of the part's
documents that fail it. What a chain has removed after some filters is the union of their
lists, so an order's figures are differences between union sizes, and the unions of the
32 filter sets answer all 120 orders. Lists are cut into ranges of ids; ranges are worked
on apart and their sizes added, so neither a part nor a filter is ever in one task.

A null text is empty and a null source is the part ''. Documents without an id are left
out. Rows that share an id and a source count as one document. A label counts where it is 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import temporary_table
from .batches import by_size, utf8

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RANGE_IDS = 65_536  # ids in a range

# Marks of a posting beside the filters' own bits.
FIRST_OF_TEXT, GOOD, TOXIC, DOCUMENT = 32, 64, 128, 256


def failures(text: bytes, characters: int) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    few = len(words) < MIN_WORDS
    repetitive = 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)
    shouting = 100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * characters
    symbols = len(text) != len(text.translate(None, SYMBOLS))
    return few | repetitive << 1 | shouting << 2 | symbols << 3


def tested_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, part, marks, digest) of every document with an id."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            texts = utf8(batch, "text")
            characters = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
            marks = [DOCUMENT | failures(text, n) for text, n in zip(texts, characters)]
            digests = [hashlib.sha256(text).digest() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(marks, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "marks", "digest"],
            )

    rows = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(test, "doc_id long, part string, marks int, digest binary")


def union(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The union of two sorted id lists. Each id of the shorter one leaps to its place in
    the longer one, so a short list costs little however long the other is."""
    long, short = (one, other) if len(one) >= len(other) else (other, one)
    at = np.searchsorted(long, short)
    new = at == len(long)
    new[~new] = long[at[~new]] != short[~new]
    return np.insert(long, at[new], short[new])


def shared(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted ids that a sorted list has."""
    at = np.searchsorted(ids, wanted)
    found = at < len(ids)
    found[found] = ids[at[found]] == wanted[found]
    return wanted[found]


def range_sizes(postings: pa.Table) -> pa.Table:
    """Sizes of all unions of failing-id lists in one range of ids, by part. The lists of
    all parts stand end to end: an id's place is its part's number, then the id."""
    ids, marks = postings["doc_id"].to_numpy(), postings["marks"].to_numpy()
    low = ids.min()
    parts = postings["part"].combine_chunks().dictionary_encode()
    codes = pc.fill_null(parts.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)
    names, step = parts.dictionary, int(ids.max() - low) + 1

    def listed(mark: int) -> np.ndarray:
        chosen = (marks & mark > 0) & (codes >= 0)
        return np.unique(codes[chosen] * step + ids[chosen] - low)

    def marked(mark: int) -> np.ndarray:
        wanted = np.unique(ids[marks & mark > 0]) - low
        return documents[np.isin(documents % step, wanted)]

    documents = listed(DOCUMENT)
    lists = [listed(1 << i) for i in range(4)]
    # A document fails the last filter unless it is the first of its text.
    lists.append(np.setdiff1d(documents, marked(FIRST_OF_TEXT), assume_unique=True))
    good, toxic = marked(GOOD), marked(TOXIC)
    unions = [np.empty(0, np.int64)]
    for filters in range(1, 1 << len(FILTERS)):
        last = filters.bit_length() - 1
        unions.append(union(unions[filters - (1 << last)], lists[last]))

    def by_part(found: np.ndarray) -> np.ndarray:
        return np.bincount(found // step, minlength=len(names))

    sizes = [[by_part(u), by_part(shared(u, good)), by_part(shared(u, toxic))] for u in unions]
    failed, good_failed, toxic_failed = np.array(sizes, np.int64).transpose(1, 0, 2)
    return pa.table({
        "part": names.take(pa.array(np.tile(np.arange(len(names)), len(unions)))),
        "filters": pa.array(np.repeat(np.arange(len(unions), dtype=np.int32), len(names))),
        "documents": pa.array(np.tile(by_part(documents), len(unions)).astype(np.int64)),
        "failed": pa.array(failed.ravel()),
        "good_failed": pa.array(good_failed.ravel()),
        "toxic_failed": pa.array(toxic_failed.ravel()),
    })


def report(sizes: pd.DataFrame) -> pd.DataFrame:
    """All orders of the filters for one part, from its 32 union sizes."""
    by_set = sizes.set_index("filters")
    failed, good, toxic = (by_set[name].to_dict() for name in ("failed", "good_failed", "toxic_failed"))
    documents, every = by_set["documents"].iloc[0], (1 << len(FILTERS)) - 1
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, last in enumerate(order, 1):
            after, own = before | 1 << last, failed[1 << last]
            removed = failed[after] - failed[before]
            rows.append((
                "".join(FILTERS[i] for i in order), step, documents - failed[after], removed, own - removed,
                failed[every] - failed[every - (1 << last)], good[after] - good[before], toxic[after] - toxic[before], last,
            ))
            before = after
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "last"]
    table = pd.DataFrame(rows, columns=names)
    table["shapley"] = table.groupby("last")["removed"].transform("sum")
    table.insert(0, "part", sizes["part"].iloc[0])
    return table.drop(columns="last")


def audit_filters(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: documents kept after it, removed by
    it, failing it but removed before (redundant), failing it alone (unique_fails), good and
    toxic ones among those removed, and the filter's removals summed over all orders
    (shapley). labels: (doc_id, quality, toxic)."""
    tested = temporary_table(spark, tested_documents(documents), "tested-documents")
    firsts = tested.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", F.lit(None).cast("string").alias("part"), F.lit(FIRST_OF_TEXT).alias("marks")
    )
    good = F.when(F.col("quality") == 1, GOOD).otherwise(0)
    toxic = F.when(F.col("toxic") == 1, TOXIC).otherwise(0)
    labelled = labels.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("part"), (good + toxic).alias("marks")
    )
    postings = tested.drop("digest").unionByName(firsts).unionByName(labelled.where("marks > 0"))
    # A range without documents has no parts and gives no rows.
    sizes = postings.groupBy(F.floor(F.col("doc_id") / RANGE_IDS).alias("range")).applyInArrow(
        range_sizes, "part string, filters int, documents long, failed long, good_failed long, toxic_failed long"
    )
    totals = sizes.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("documents", "failed", "good_failed", "toxic_failed")])
    fields = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long"
    return totals.groupBy("part").applyInPandas(report, fields + ", good_lost long, toxic_lost long, shapley long")
