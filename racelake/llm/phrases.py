"""Phrases whose words stand together more often than chance, from suffix indexes of the text.

The text of a task is cut into shards. A shard's words become numbers, and its index is the
Burrows-Wheeler transform of that sequence: for every place, in the order of the words that
follow, the word before it. All places that start with one phrase are a run there. The run
splits by the words before it into the runs of longer phrases, each of which lies inside
the run of its own beginning, so a phrase is extended in both directions at once and its
count is the length of its run.

Counts are added over the shards. To shuffle few phrases, hashes of the phrases of each
length are counted first, and a bitmap of fixed size tells the shards which ones may be
frequent. Only these are extended to the next length and counted as text in the end. The
bitmaps let too many through when a great many phrases are frequent, and never too few, so
counts are exact at any size.

A null text is empty and a null language is 'und'. Repeated documents count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_bounded
from ..session import temporary_table
from .batches import by_size, utf8

MAX_WORDS = 5
MIN_COUNT = 100
BEST = 2000
SHARD_WORDS = 1_000_000
FILTER_BITS = 1 << 27  # bits of each bitmap of frequent phrases: 16 MB
RANKING_BUCKETS = 256
BATCH_ROWS = 50_000
MERGED_BYTES = 64 << 20  # phrases that a task holds to add up the counts of its shards

# Lower-cases A-Z, and makes every mark that ends a piece a full stop.
_CAPITALS, _PIECE_ENDS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b",;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_CAPITALS + _PIECE_ENDS, _CAPITALS.lower() + b"." * len(_PIECE_ENDS))
PIECE_END = 0  # stands between pieces


class _Numbers(dict):
    """Numbers words in the order they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def transformed(words: np.ndarray) -> np.ndarray:
    """The word before each place of a circular sequence, places sorted by the MAX_WORDS - 1
    words that start there. Longer equal stretches may be in any order."""
    ranks, known, order = words, 1, np.argsort(words)
    while known < MAX_WORDS - 1:
        pairs = ranks * len(words) + np.roll(ranks, -known)
        order = np.argsort(pairs)
        ranks = np.empty_like(words)
        ranks[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[:1]]) != 0)
        known *= 2
    return np.roll(words, 1)[order]


def indexed_shards(documents: DataFrame) -> DataFrame:
    """(lang, places, n, before, words): the index of every shard and language, with its
    length, the number of words in it and its distinct words. before is compressed, since a
    task holds all indexes that it reads at once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, (numbers, parts) in shard.items():
                before = transformed(np.concatenate(parts)).astype("<i4")
                packed = pa.compress(before.tobytes(), "zstd", asbytes=True)
                words = pa.array([list(numbers)], pa.list_(pa.binary()))
                sizes = [pa.array([len(before)]), pa.array([int((before != PIECE_END).sum())])]
                whole = [pa.array([lang]), *sizes, pa.array([packed], pa.binary()), words]
                yield pa.RecordBatch.from_arrays(whole, ["lang", "places", "n", "before", "words"])
            shard.clear()

        for batch in by_size(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch, "text")):
                words = text.translate(_PLAIN).replace(b".", b" . ").split()
                if lang not in shard:
                    shard[lang] = _Numbers({b".": PIECE_END}), [np.zeros(1, np.int64)]
                numbers, parts = shard[lang]
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                parts.append(np.zeros(1, np.int64))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield from flush()
                    size = 0
        yield from flush()

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(index, "lang string, places long, n long, before binary, words array<binary>")


def word_codes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def joined_codes(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Codes of phrases from those of the first word and of the rest."""
    mixed = (first ^ (rest >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + rest
    return mixed ^ (mixed >> np.uint64(32))


def may_be_frequent(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes % np.uint64(8 * len(bits))
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Phrases(NamedTuple):
    """A shard's phrases of one length: numbers of the first word and of the rest among the
    phrases one word shorter, hashes and counts."""

    first: np.ndarray
    rest: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def shard_phrases(before: np.ndarray, codes: np.ndarray, frequent: list[np.ndarray]) -> Iterator[Phrases]:
    """The phrases of 1, 2, ... words, up to one more than there are bitmaps. codes are those
    of the words by number."""
    order = np.argsort(before, kind="stable")  # each place of the index, one word further on
    first = before[order]
    words = np.arange(len(codes))
    counts = np.bincount(first, minlength=len(codes))
    counts[PIECE_END] = 0
    yield Phrases(words, words, codes, counts)
    runs, found = np.where(first == PIECE_END, -1, first), codes  # the number of the phrase that starts at each place
    for bitmap in frequent:
        possible = np.append(may_be_frequent(bitmap, found), False)  # the last one is for -1
        runs = np.where(possible[runs], runs, -1)
        ends = runs[order]
        places = np.flatnonzero((ends >= 0) & (runs >= 0))
        starting, ending = first[places], ends[places]
        new = np.flatnonzero((np.diff(starting, prepend=-1) != 0) | (np.diff(ending, prepend=-1) != 0))
        counts = np.diff(new, append=len(places))
        found = joined_codes(codes[starting[new]], found[ending[new]])
        yield Phrases(starting[new], ending[new], found, counts)
        runs = np.full(len(before), -1)
        runs[places] = np.repeat(np.arange(len(new)), counts)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Language, index, words and their codes of every shard."""
    for batch in batches:
        for lang, places, packed, words in zip(*(batch.column(name) for name in ("lang", "places", "before", "words"))):
            before = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * places.as_py(), "zstd"), "<i4")
            yield lang.as_py(), before, words.values, word_codes(lang.as_py(), words.values.to_pylist())


def frequency_bitmap(spark: SparkSession, index: DataFrame, shorter: list[Broadcast]) -> Broadcast:
    """Marks the hashes of which phrases, one word longer than the last bitmap's, have at
    least MIN_COUNT together. Of each hash, 32 bits are counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [bitmap.value for bitmap in shorter]
        for _, before, _, codes in _shards(batches):
            *_, longest = shard_phrases(before, codes, bitmaps)
            some = longest.counts > 0
            columns = [pa.array(longest.codes[some].astype(np.uint32).view(np.int32)), pa.array(longest.counts[some])]
            whole = pa.RecordBatch.from_arrays(columns, ["code", "n"])
            yield from (whole.slice(start, BATCH_ROWS) for start in range(0, len(whole), BATCH_ROWS))

    counted = index.mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)
    place = F.pmod(F.col("code").cast("long"), F.lit(FILTER_BITS))
    in_bytes = counted.groupBy(F.shiftright(place, 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(pmod(code, 8) as int))")).alias("bits"))
    found, bits = in_bytes.toArrow(), np.zeros(-(-FILTER_BITS // 8), np.uint8)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return spark.sparkContext.broadcast(bits)


def merged_counts(shards: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, size, n) of consecutive shards with the counts of equal phrases added,
    as long as these fit MERGED_BYTES. What doesn't is passed on and starts anew."""

    def added(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False)
        return groups.aggregate([("size", "max"), ("n", "sum")]).select(["lang", "phrase", "size_max", "n_sum"]).rename_columns(["lang", "phrase", "size", "n"])

    held: list[pa.Table] = []
    for shard in shards:
        held.append(shard)
        if sum(table.nbytes for table in held) > MERGED_BYTES:
            held = [added(held)]
            if held[0].nbytes > MERGED_BYTES // 2:
                yield from held.pop().to_batches(BATCH_ROWS)
    if held:
        yield from added(held).to_batches(BATCH_ROWS)


def frequent_phrases(spark: SparkSession, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of all phrases of up to MAX_WORDS words that occur MIN_COUNT
    times, and (lang, n) with the number of all words."""
    index = temporary_table(spark, indexed_shards(documents), "phrase-index")
    frequent: list[Broadcast] = []
    while len(frequent) < MAX_WORDS - 1:
        frequent.append(frequency_bitmap(spark, index, frequent))

    def found_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        bitmaps = [bitmap.value for bitmap in frequent]
        for lang, before, words, codes in _shards(batches):
            texts = words
            for size, found in enumerate(shard_phrases(before, codes, bitmaps), 1):
                if size > 1:
                    texts = pc.binary_join_element_wise(words.take(pa.array(found.first)), texts.take(pa.array(found.rest)), b" ")
                possible = found.counts > 0
                if size < MAX_WORDS:
                    possible &= may_be_frequent(bitmaps[size - 1], found.codes)
                some = np.flatnonzero(possible)
                columns = [pa.array([lang] * len(some), pa.string()), texts.take(pa.array(some)).cast(pa.string())]
                sizes = pa.array(np.full(len(some), size, np.int32))
                yield pa.table([*columns, sizes, pa.array(found.counts[some])], ["lang", "phrase", "size", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged_counts(found_in(batches))

    counts = index.mapInArrow(count, "lang string, phrase string, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    found = temporary_table(spark, counts.where(F.col("n") >= MIN_COUNT), "frequent-phrases")
    return found, index.groupBy("lang").agg(F.sum("n").alias("n"))


def _words_of(phrase: str, count: Column) -> Column:
    """The first `count` words of a phrase, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def exact_score(a: str, l: str, r: str, n: str) -> Column:
    """floor(1000 * a * n / (l * r)) in decimals of up to 38 digits."""
    wide = {name: F.col(name).cast("decimal(18,0)") for name in (a, l, r, n)}
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (wide[a] * wide[n]), wide[l] * wide[r])


def collocations(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the BEST phrases of each language.

    A phrase of 2 to MAX_WORDS words that occurs a times, at least MIN_COUNT, is cut in two
    where its score floor(1000 * a * n / (l * r)) is lowest, n being all words and l and r
    the counts of its two parts; of equal cuts the first counts. Phrases that occur only
    inside one longer phrase are left out.
    """
    frequent, totals = frequent_phrases(spark, documents)
    candidates = frequent.where("size > 1")
    inner = F.explode(F.array(_words_of("phrase", F.col("size") - 1), _words_of("phrase", 1 - F.col("size")))).alias("phrase")
    # A phrase is never more frequent than a part of it, so equal counts mean always inside.
    covering = candidates.where("size > 2").select("lang", inner, "n").distinct()
    free = candidates.join(covering, ["lang", "phrase", "n"], "left_anti")
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    parts = cuts.withColumns({
        "left": _words_of("phrase", F.col("cut")), "right": _words_of("phrase", F.col("cut") - F.col("size")),
    })
    lefts = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    counted = parts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(broadcast_if_bounded(totals), "lang")
    lowest = F.min(F.struct(exact_score("a", "l", "r", "n").alias("score"), "cut", "l", "r", "n")).alias("lowest")
    scored = counted.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.n", "lowest.score")
    stored = temporary_table(spark, scored, "scored-phrases")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each bucket, so that no language is ranked in one task.
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_BUCKETS))
    some = stored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*best))).where(F.col("rank") <= BEST)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= BEST)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
