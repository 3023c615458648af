"""Documents that contain items of a benchmark, in order or reordered.

Greedy string tiling: a document and an item that share a seed of `min_match` words are
compared by marking their longest common run of words, then the longest one of what is
left, and so on down to min_match words. No word is marked twice, so the marked share of
the item says how much of it the document holds, wherever the pieces stand. The longest
run is found with Karp-Rabin hashes of all runs of one length.

Only pairs that share enough seeds are compared. Seeds of items and of documents are tables
that Spark joins, so a benchmark may have any size. A bitmap of fixed size keeps most seeds
that no item has out of that join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_bounded
from ..session import temporary_table
from .batches import by_size

MIN_MATCH = 5
MIN_COVERAGE = 0.5
# Text, about, of the items that one task compares with a document at once.
BLOCK_CHARS = 1_000_000
BITMAP_BITS = 27  # places in the bitmap of seeds, as a power of 2: 16 MB
BASE = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"\w+")


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2^64, of all runs of `length` ids; none holds a 0."""
    n = len(ids) - length + 1
    hashes = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        hashes = hashes * BASE + ids[i : i + n].astype(np.uint64)
    return hashes


def _common_run(document: np.ndarray, item: np.ndarray, length: int) -> tuple[int, int] | None:
    """Where both hold an equal run of that length without a 0, or None."""

    def runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = np.concatenate(([0], np.cumsum(ids == 0)))
        starts = np.flatnonzero(zeros[length:] == zeros[:-length])
        return starts, run_hashes(ids, length)[starts]

    if length > min(len(document), len(item)):
        return None
    (there, there_hashes), (here, here_hashes) = runs(document), runs(item)
    shared, at, of = np.intersect1d(there_hashes, here_hashes, return_indices=True)
    for i in range(len(shared)):
        d, t = int(there[at[i]]), int(here[of[i]])
        if (document[d : d + length] == item[t : t + length]).all():
            return d, t
    return None


def tiled_words(document: np.ndarray, item: np.ndarray, min_match: int = MIN_MATCH) -> int:
    """Words of the item under tiles it shares with the document. Ids above 0 are words;
    0 matches nothing."""
    document, item = document.copy(), item.copy()
    covered, longest = 0, len(item)
    while longest >= min_match:
        low, high, best = min_match, longest, None
        while low <= high:  # a common run of some length holds shorter ones too
            middle = (low + high + 1) // 2
            if found := _common_run(document, item, middle):
                best, low = (*found, middle), middle + 1
            else:
                high = middle - 1
        if not best:
            break
        d, t, longest = best
        document[d : d + longest] = item[t : t + longest] = 0
        covered += longest
    return covered


class _Codes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def _seeds(texts: list[str | None], min_match: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its number of words and the hashes of all runs of min_match words."""
    codes = _Codes()
    for text in texts:
        words = WORD.findall((text or "").lower())
        yield len(words), run_hashes(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)), min_match)


def item_seeds(items: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    """(item, seed, places, needed) of (item, text): how often an item has a seed, and at
    how many places a document must share seeds to cover enough of the item. A tile has at
    most min_match words for each place where a seed begins."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            for item, (length, seeds) in zip(batch.column("item").to_pylist(), _seeds(batch.column("text").to_pylist(), min_match)):
                distinct, places = np.unique(seeds, return_counts=True)
                columns = [np.full(len(distinct), item), distinct.view(np.int64), places, np.full(len(distinct), min_coverage * length / min_match)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "seed", "places", "needed"])

    return items.select("item", "text").mapInArrow(search, "item long, seed long, places long, needed double")


def seed_bitmap(spark: SparkSession, seeds: DataFrame) -> Broadcast:
    """Marks two places for each seed: its first bits and its last ones."""
    places = F.array(F.shiftrightunsigned("seed", 64 - BITMAP_BITS), F.col("seed").bitwiseAND((1 << BITMAP_BITS) - 1))
    words = seeds.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(bitmap)


def marked(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Those seeds whose two places are marked, each once."""
    for places in (lambda s: s >> np.uint64(64 - BITMAP_BITS), lambda s: s & np.uint64((1 << BITMAP_BITS) - 1)):
        at = places(seeds)
        seeds = seeds[(bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)]
    return np.unique(seeds)


def document_seeds(documents: DataFrame, bitmap: Broadcast, min_match: int) -> DataFrame:
    """(doc_id, seed): the seeds of (doc_id, text) that an item may have."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = [marked(bitmap.value, seeds) for _, seeds in _seeds(batch.column("text").to_pylist(), min_match)]
            doc_ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), list(map(len, found)))))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "seed"])

    return documents.mapInArrow(search, "doc_id long, seed long")


def compare(pairs: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    """The items of (doc_id, text, items) that the text covers enough of, with how much."""

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            rows = []
            for doc_id, text, items in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "items"))):
                vocabulary: dict[str, int] = {}
                known = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall(item["text"].lower())] for item in items]
                words = WORD.findall(text.lower())
                ids = np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))
                for item, own in zip(items, known):
                    covered = tiled_words(ids, np.array(own), min_match)
                    if covered >= min_coverage * len(own):
                        rows.append((doc_id, item["item_id"], covered, len(own), covered / len(own)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            names = ["doc_id", "item_id", "covered_words", "item_words", "coverage"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return pairs.mapInArrow(tile, "doc_id long, item_id long, covered_words int, item_words int, coverage double")


def find_leaks(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """(doc_id, item_id, covered_words, item_words, coverage) for each document that holds
    at least min_coverage of an item's words in runs of min_match words or more.

    Words are runs of letters, digits and underscores, in lower case. Null and empty
    texts match nothing, nor do items shorter than min_match. Repeated items count once,
    repeated documents each time, and a null doc_id or item_id is kept. Documents are read
    twice: for their seeds, and for the texts of those that share enough of them.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    # Items that should share a hash are found together and told apart when compared.
    items = temporary_table(spark, named.where("text is not null").distinct().withColumn("item", F.xxhash64("item_id", "text")), "benchmark-items")
    seeds = temporary_table(spark, item_seeds(items, min_match, min_coverage), "benchmark-seeds")
    shared = document_seeds(texts, seed_bitmap(spark, seeds), min_match).join(broadcast_if_bounded(seeds), "seed")
    enough = shared.groupBy("doc_id", "item").agg(F.sum("places").alias("places"), F.max("needed").alias("needed")).where("places >= needed")
    # A document that holds much of the benchmark meets it in blocks, each in its own row.
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    held = F.collect_list(F.struct("item_id", "text")).alias("items")
    candidates = enough.join(items, "item").groupBy("doc_id", F.pmod("item", F.lit(blocks)).alias("block")).agg(held)
    candidates = temporary_table(spark, candidates.select(F.col("doc_id").alias("candidate"), "items"), "benchmark-candidates")
    pairs = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate"))).select("doc_id", "text", "items")
    return compare(pairs.where("text is not null"), min_match, min_coverage)
