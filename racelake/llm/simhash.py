"""Near-duplicate groups of documents by SimHash.

Documents whose 64-bit fingerprints differ in a few bits are linked. Fingerprints are
compared exactly, tile against tile, with an exclusive-or and a bit count. Tiles hold
fingerprints with equal population counts in each 16-bit quarter, and two tiles whose
counts differ by more than the radius in total are never brought together, since no pair
of theirs can be close enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import temporary_table
from .batches import by_size, rows_by_size, utf8
from .components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints in a tile: 1024 x 1024 comparisons take a few MB.
TILE_ROWS = 1024
COMPARED_AT_ONCE = 200_000
# A quarter has 0 to 16 bits set, so there are 17^4 cells at most, whatever the input.
COUNTS = 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, A-Z in lower case, repeats counted.

    A text with fewer words is one shingle; without a word the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) of every document (doc_id long, text string)."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            values = np.array([fingerprint(text, shingle_words) for text in utf8(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(per_batch, "doc_id long, fingerprint long")


def near_duplicate_groups(
    spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    component_id is the smallest doc_id that links of at most max_bits differing bits
    reach. Null and empty texts have fingerprint 0 and link like any other; a row without
    doc_id belongs to its fingerprint's group; repeated rows come back as often as they
    came. An empty table gives an empty result.
    """
    prints = temporary_table(spark, fingerprints(documents, shingle_words), "fingerprints")
    # One row per distinct fingerprint, named by its smallest document.
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    tiles = temporary_table(spark, _tiles(distinct.where("first is not null"), max_bits), "tiles")
    inside = tiles.select(F.explode(F.arrays_zip("firsts", "roots")).alias("x")).select("x.firsts", "x.roots")
    links = inside.toDF("a", "b").where("a <> b").unionByName(_links_between(tiles, max_bits))
    groups = connected_components(spark, links)
    component = F.coalesce("component", "first").alias("component_id")
    named = distinct.join(groups, distinct["first"] == groups["node"], "left").select("fingerprint", component)
    # Stored first, so that the join can be split at a fingerprint of very many documents.
    named = temporary_table(spark, named, "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _cell(counts: list) -> F.Column:
    code = counts[0]
    for count in counts[1:]:
        code = code * COUNTS + count
    return code


def _tiles(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Rows (cell, tile, prints, firsts, roots): fingerprints of equal quarter counts, at
    most about TILE_ROWS together. roots names the smallest document that each one is
    linked to within the tile."""
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    placed = distinct.withColumn("cell", _cell(quarters))
    # At most 17^4 rows: small enough to broadcast at any input size.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    packed = (
        placed.join(F.broadcast(sizes), "cell")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .groupBy("cell", "tile")
        .agg(F.collect_list(F.struct("fingerprint", "first")).alias("rows"))
        .select("cell", "tile", F.col("rows.fingerprint").alias("prints"), F.col("rows.first").alias("firsts"))
    )

    def link_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = []
            for prints, firsts in zip(_longs(batch, "prints"), _longs(batch, "firsts")):
                root = firsts.copy()
                for members in _groups(_close(prints, prints, max_bits)):
                    root[members] = firsts[members].min()
                roots.append(root)
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, kind)], [*batch.schema.names, "roots"])

    return packed.mapInArrow(link_inside, "cell int, tile long, prints array<long>, firsts array<long>, roots array<long>")


def _links_between(tiles: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between different tiles: enough to connect what is close, not every
    pair, so a large group of near copies costs a few rows per pair of tiles."""
    # Of each two opposite steps only one, so that a pair of cells meets once.
    steps = [s for s in product(range(-max_bits, max_bits + 1), repeat=4) if sum(map(abs, s)) <= max_bits and s >= (0,) * 4]
    moves = F.explode(F.array(*[F.array(*map(F.lit, step)) for step in steps])).alias("step")
    moved = [F.floor(F.col("cell") / COUNTS ** (3 - i)) % COUNTS + F.col("step")[i] for i in range(4)]
    left = (
        tiles.select("cell", "tile", "prints", "roots", moves)
        .where((F.least(*moved) >= 0) & (F.greatest(*moved) < COUNTS))
        .select(F.col("cell").alias("from_cell"), F.col("tile").alias("from_tile"), F.col("prints").alias("x"), F.col("roots").alias("x_roots"), _cell(moved).cast("int").alias("cell"))
    )
    right = tiles.select("cell", "tile", F.col("prints").alias("y"), F.col("roots").alias("y_roots"))
    met = left.join(right, "cell").where("from_cell <> cell or from_tile < tile").select("x", "x_roots", "y", "y_roots")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, x_at = _flat(batch, "x")
            y, y_at = _flat(batch, "y")
            x_roots, y_roots = _flat(batch, "x_roots")[0], _flat(batch, "y_roots")[0]
            links = []
            for rows in rows_by_size((np.diff(x_at) * np.diff(y_at)).tolist(), limit=COMPARED_AT_ONCE):
                one, other = _close_in(x, x_at[rows.start : rows.stop + 1], y, y_at[rows.start : rows.stop + 1], max_bits)
                if len(one):
                    pairs = np.unique(np.stack([x_roots[one], y_roots[other]], axis=1), axis=0)
                    links += _spanning(pairs.tolist())
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def _flat(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of arrays, and where each row's begin and end."""
    lists = batch.column(column)
    return lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy().astype(np.int64)


def _longs(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    values, at = _flat(batch, column)
    return [values[s:e] for s, e in zip(at[:-1], at[1:])]


def _close_in(x: np.ndarray, x_at: np.ndarray, y: np.ndarray, y_at: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in x and y of the close pairs, where row i compares x[x_at[i]:x_at[i+1]]
    with y[y_at[i]:y_at[i+1]]. Many small tiles are compared in one go."""
    if len(x_at) == 2:
        one, other = np.nonzero(_close(x[x_at[0] : x_at[1]], y[y_at[0] : y_at[1]], max_bits))
        return one + x_at[0], other + y_at[0]
    n, width = np.diff(x_at) * np.diff(y_at), np.diff(y_at)
    row = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    one, other = x_at[row] + k // width[row], y_at[row] + k % width[row]
    hit = np.bitwise_count((x[one] ^ y[other]).view(np.uint64)) <= max_bits
    return one[hit], other[hit]


def _close(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(x.view(np.uint64)[:, None] ^ y.view(np.uint64)[None, :]) <= max_bits


def _groups(close: np.ndarray) -> Iterator[np.ndarray]:
    """Connected groups of more than one member in a square matrix of links."""
    waiting = close.sum(axis=1) > 1
    while waiting.any():
        group = close[np.argmax(waiting)]
        while True:
            wider = close[group].any(axis=0)
            if (wider == group).all():
                break
            group = wider
        members = np.flatnonzero(group)
        waiting[members] = False
        yield members


def _spanning(pairs: list[list[int]]) -> Iterator[list[int]]:
    """The pairs that join two parts not yet joined by earlier ones."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := parent.get(node, node)) != node:
            parent[node] = node = parent.get(up, up)
        return node

    for pair in pairs:
        one, other = top(pair[0]), top(pair[1])
        if one != other:
            parent[max(one, other)] = min(one, other)
            yield pair
