"""Removal of passages that an earlier document already has.

A repeat is a run of at least `min_words` words that also stands in a document with a
smaller id. It is found by seed and extend. Seeds are winnowed anchors: of the word
n-grams in every window of min_words words, the one with the smallest hash, so two equal
windows always choose the same anchor and only about one word in eighteen is one.
Documents meet on shared anchors, and each anchor is extended to both sides, as far as
the windows go that chose it:

* the whole stretch of those windows equals one of an earlier document (one comparison
  settles a passage inside a longer repeat, and all of any group of copies), or
* the first document with that stretch compares it window by window with the other
  stretches around the same anchor, which finds where the repeat begins and ends.

Overlapping matches then add up to the maximal repeats. No step pairs the members of a
group with each other: each one is held against the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..session import temporary_table
from .batches import by_size, utf8

MIN_WORDS = 50
ANCHOR_WORDS = 16
# Odd multipliers of two independent rolling hashes.
ANCHOR_BASE = 0x9E3779B97F4A7C15
STRETCH_BASE = 0xC2B2AE3D27D4EB4F
SEED_FIELDS = "anchor long, stretch long, start int, windows int"


class RollingHashes:
    """Hashes of any run of a text's words, from prefix sums modulo 2^64."""

    def __init__(self, words: list[bytes], base: int) -> None:
        n = len(words)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, n)
        self.inverse = _powers(pow(base, -1, 1 << 64), n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * _powers(base, n), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest list up to a million is kept."""
    known = _known_powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 14), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if n <= 1_000_000:
            _known_powers[base] = known
    return known[:n]


def seeds(words: list[bytes], min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """(anchor, stretch, start, windows): for each anchor its hash, the hash of the words
    under all consecutive windows that chose it, the first of them, and their number."""
    n = len(words) - min_words + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    grams = np.arange(len(words) - anchor_words + 1)
    hashes = RollingHashes(words, ANCHOR_BASE).of(grams, grams + anchor_words)
    span = min_words - anchor_words + 1
    chosen = np.arange(n) + np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(axis=1)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    windows = np.diff(np.append(first, n))
    stretch = RollingHashes(words, STRETCH_BASE).of(first, first + windows + min_words - 1)
    return hashes[chosen[first]].view(np.int64), stretch.view(np.int64), first, windows


def repeated_spans(
    spark: SparkSession, documents: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """(doc_id, spans array<struct<start, stop>>): word ranges, possibly overlapping, that
    repeat a run of min_words words or more of a document with a smaller doc_id.
    Documents without a repeat have no row."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = [seeds(text.split(), min_words, anchor_words) for text in utf8(batch, "text")]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
            anchor, stretch, start, windows = (np.concatenate([f[i] for f in found]) for i in range(4))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(anchor), pa.array(stretch), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                ["doc_id", "anchor", "stretch", "start", "windows"],
            )

    everywhere = temporary_table(spark, texts.mapInArrow(find_seeds, f"doc_id long, {SEED_FIELDS}"), "seeds")
    met = everywhere.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("stretch") < F.max("stretch")).alias("varied")
    )
    # Aggregates are stored before rows meet them: a join of two plain reads can be split
    # where one key has very many rows.
    met = temporary_table(spark, met.where("low < high").select("anchor", "varied"), "shared-anchors")
    shared = temporary_table(spark, everywhere.join(met, "anchor"), "shared-seeds")

    same = F.struct("anchor", "stretch", "windows")
    firsts = temporary_table(spark, shared.groupBy(same.alias("same")).agg(F.min("doc_id").alias("first")), "first-stretches")
    extended = temporary_table(
        spark,
        shared.withColumn("same", same).join(firsts, "same").where("varied or doc_id > first")
        .select("doc_id", "start", "windows", (F.col("doc_id") > F.col("first")).alias("repeats")),
        "extended-seeds",
    )
    whole = extended.where("repeats").select("doc_id", "start", (F.col("start") + F.col("windows") + (min_words - 1)).alias("stop"))

    # What is left: the first document with a stretch, beside other stretches.
    open_ends = extended.where("not repeats").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("seeds"))
    checked = texts.join(open_ends.hint("shuffle_hash"), "doc_id")

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = []
            for text, where in zip(utf8(batch, "text"), batch.column("seeds")):
                pairs = np.array([(s["start"], s["windows"]) for s in where.as_py()], np.int64)
                starts = np.concatenate([np.arange(s, s + n) for s, n in pairs])
                words = text.split()
                starts = starts[starts + min_words <= len(words)]
                found.append((starts, *(RollingHashes(words, base).of(starts, starts + min_words).view(np.int64) for base in (STRETCH_BASE, ANCHOR_BASE))))
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
            start, one, other = (np.concatenate([f[i] for f in found]) for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(one), pa.array(other)], ["doc_id", "start", "one", "other"]
            )

    windows = temporary_table(spark, checked.mapInArrow(find_windows, "doc_id long, start int, one long, other long"), "windows")
    words = F.struct("one", "other")
    earliest = windows.groupBy(words.alias("words")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    earliest = temporary_table(spark, earliest.select("words", "first"), "first-windows")
    ends = (
        windows.withColumn("words", words).join(earliest, "words").where("doc_id > first")
        .select("doc_id", "start", (F.col("start") + min_words).alias("stop"))
    )
    return whole.unionByName(ends).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def without_repeats(
    spark: SparkSession, documents: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document: its text without the words
    of repeated spans, the others unchanged and joined by one space.

    Words are what stands between ASCII white space. Null is a text without words. A row
    without doc_id stays whole. Rows that share a doc_id count as copies of one document.
    An empty table gives an empty result.
    """
    spans = repeated_spans(spark, documents, min_words, anchor_words)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            total, removed, kept = [], [], []
            for text, found in zip(utf8(batch, "text"), batch.column("spans")):
                words = text.split()
                total.append(len(words))
                if found.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = found.values.flatten()
                    np.add.at(edges, at[0].to_numpy(), 1)
                    np.subtract.at(edges, at[1].to_numpy(), 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
