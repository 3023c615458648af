"""Nearest neighbours of vectors, through a small-world graph for each shard of them.

A shard's distinct vectors are the nodes of a hierarchical navigable small-world graph.
Nodes are numbered at random and each level holds the first sixteenth of the one below.
On every level a node is linked to near nodes in differing directions. A search takes the
nearest nodes of the top level, walks the links to nearer ones and goes on from those on
the level below. Shards are searched on their own and their results merged.

The index is a table with a row for each node and its links as one flat array, level after
level, so shards can be searched again, in any task, without building anything twice.

Vectors that are null, zero or of no length, or that hold nulls, infinities or NaN, take no
part, nor do rows without an id. Only vectors of equal length are compared. A shard keeps
equal vectors as one node with its smallest ids, so groups of copies of any size cost one
node. A row that is repeated with its id counts once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import temporary_table

SHARD_ROWS = 16_384  # vectors in a shard, on average
BLOCK_QUERIES = 4_096  # queries a task searches a shard for, on average
LINKS = 32  # links of a node on each level
LEVEL_RATIO = 16
TOP_NODES = 64  # nodes of the top level, at most
BEAM = 96  # nearest nodes that a search keeps
AT_ONCE = 256  # rows worked on together in a task


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and of b, up to rounding."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def level_sizes(nodes: int) -> list[int]:
    sizes = [nodes]
    while sizes[-1] > TOP_NODES:
        sizes.append(-(-sizes[-1] // LEVEL_RATIO))
    return sizes


def spread_links(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """LINKS of each node's near nodes (nearest first, -1 for none). A near node that is
    closer to a chosen one than to the node itself comes only after all others."""
    at, size = vectors[near], near.shape[1]
    away = ((at - vectors[nodes][:, None]) ** 2).sum(2)
    norms = (at**2).sum(2)
    apart = norms[:, :, None] + norms[:, None] - 2 * at @ at.transpose(0, 2, 1)
    hidden = near < 0
    for i in range(size):
        chosen = ~hidden[:, i]
        hidden[:, i + 1 :] |= chosen[:, None] & (apart[:, i, i + 1 :] < away[:, i + 1 :])
    order = np.argsort(hidden * size + (near < 0) * size + np.arange(size), 1)[:, :LINKS]
    return np.take_along_axis(near, order, 1)


def link_level(vectors: np.ndarray) -> np.ndarray:
    """Links (nodes x LINKS, -1 for none) between the nodes of one level, in both directions."""
    nodes = len(vectors)
    width = min(2 * LINKS, nodes - 1)
    links = np.full((nodes, LINKS), -1, np.int32)
    if not width:
        return links
    for start in range(0, nodes, AT_ONCE):
        rows = np.arange(start, min(start + AT_ONCE, nodes))
        squares = _squares(vectors[rows], vectors)
        squares[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(squares, width - 1, 1)[:, :width]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(squares, near, 1), 1), 1)
        found = spread_links(vectors, rows, near)
        links[rows, : found.shape[1]] = found
    # A node that others point to points back, in place of its last links.
    half = LINKS // 2
    source, target = np.repeat(np.arange(nodes), half), links[:, :half].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((((vectors[source] - vectors[target]) ** 2).sum(1), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    known = (links[target] == source[:, None]).any(1)
    back = (place < half) & ~known
    links[target[back], LINKS - 1 - place[back]] = source[back]
    return links


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The BEAM nearest nodes (-1 for none) found for each query from its start nodes."""
    rows = np.arange(len(queries))[:, None]

    def squares(nodes: np.ndarray) -> np.ndarray:
        return np.where(nodes < 0, np.inf, ((vectors[nodes] - queries[:, None]) ** 2).sum(2))

    beam = np.full((len(queries), BEAM), -1, np.int32)
    beam[:, : start.shape[1]] = start
    away, seen = squares(beam), beam < 0
    while not seen.all():
        waiting = np.where(seen, np.inf, away)
        nearest = np.argpartition(waiting, 3, 1)[:, :4]
        moving = np.take_along_axis(~seen, nearest, 1)
        seen[rows, nearest] = True
        found = np.where(moving[:, :, None], links[np.take_along_axis(beam, nearest, 1)], -1).reshape(len(queries), -1)
        found.sort(1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        known = np.zeros((len(queries), len(vectors) + 1), bool)
        known[rows, beam] = True
        found[known[rows, found]] = -1
        nodes = np.concatenate([beam, found], 1)
        distances = np.concatenate([away, squares(found)], 1)
        best = np.argpartition(distances, BEAM - 1, 1)[:, :BEAM]
        beam, away = np.take_along_axis(nodes, best, 1), np.take_along_axis(distances, best, 1)
        seen = np.take_along_axis(np.concatenate([seen, found < 0], 1), best, 1)
    return np.take_along_axis(beam, np.argsort(away, 1), 1)


def nearest_nodes(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest nodes found for each query, -1 for none, from the top level down."""
    top = len(levels[-1])
    found = np.argsort(_squares(queries, vectors[:top]), 1)[:, :BEAM].astype(np.int32)
    for links in levels[::-1]:
        found = walk(vectors[: len(links)], links, queries, found)
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part, components as doubles."""
    vector = F.col("embedding").cast("array<double>")
    magnitude = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.abs(x))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sized = F.col("vec_id").isNotNull() & finite & (magnitude > 0)
    return rows.where(sized).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def build_index(spark: SparkSession, rows: DataFrame, most_results: int) -> DataFrame:
    """The graphs of all shards over rows (vec_id, embedding), for searches of at most
    `most_results` results: (dimension, shard, node, vec_ids, vector, links)."""
    vectors = temporary_table(spark, usable_vectors(rows), "vectors")
    shards = -(-max(vectors.count(), 1) // SHARD_ROWS)

    def link(shard: pa.Table) -> pa.Table:
        ids, all_rows = shard["vec_id"].to_numpy(), _matrix(shard["vector"]) + 0.0
        distinct, node = np.unique(all_rows, axis=0, return_inverse=True)
        node = np.random.default_rng(7).permutation(len(distinct))[node.ravel()]
        pairs = np.unique(np.stack([node, ids], 1), axis=0)
        starts = np.searchsorted(pairs[:, 0], pairs[:, 0])
        pairs = pairs[np.arange(len(pairs)) - starts <= most_results]
        vectors = np.empty_like(distinct)
        vectors[node] = all_rows
        links = [link_level(vectors[:size]) for size in level_sizes(len(vectors))]
        flat = [np.concatenate([level[i] for level in links if i < len(level)]) for i in range(len(vectors))]
        bounds = np.searchsorted(pairs[:, 0], np.arange(len(vectors) + 1))
        return pa.table({
            "dimension": pa.array(np.full(len(vectors), vectors.shape[1], np.int32)),
            "shard": pa.array(np.full(len(vectors), shard["shard"][0].as_py(), np.int64)),
            "node": pa.array(np.arange(len(vectors), dtype=np.int32)),
            "vec_ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs[:, 1])),
            "vector": pa.array(list(vectors), pa.list_(pa.float64())),
            "links": pa.array(flat, pa.list_(pa.int32())),
        })

    sharded = vectors.select(
        F.size("vector").alias("dimension"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), "vec_id", "vector"
    )
    fields = "dimension int, shard long, node int, vec_ids array<long>, vector array<double>, links array<int>"
    return temporary_table(spark, sharded.groupBy("dimension", "shard").applyInArrow(link, fields), "vector-graphs")


def search(spark: SparkSession, index: DataFrame, queries: DataFrame, results: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the `results` nearest vectors found for each query
    (vec_id, embedding), by Euclidean distance, ties to the smaller vec_id. A query never
    finds its own vec_id."""
    asked = temporary_table(spark, usable_vectors(queries).distinct(), "vector-queries")
    blocks = -(-max(asked.count(), 1) // BLOCK_QUERIES)
    shards = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0] + 1

    def look_up(graph: pa.Table, block: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if graph.num_rows and block.num_rows:
            graph = graph.sort_by("node")
            vectors, ids = _matrix(graph["vector"]), graph["vec_ids"].combine_chunks()
            links = graph["links"].combine_chunks()
            flat, starts, sizes = links.flatten().to_numpy(), links.offsets.to_numpy(), links.value_lengths().to_numpy()
            starts = starts - starts[0]
            levels = [
                flat[starts[: (sizes > at).sum(), None] + at + np.arange(LINKS)] for at in range(0, sizes.max(), LINKS)
            ]
            names, first = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            query_ids, wanted = block["vec_id"].to_numpy(), _matrix(block["vector"])
            for start in range(0, len(wanted), AT_ONCE):
                some = wanted[start : start + AT_ONCE]
                for query_id, query, nodes in zip(query_ids[start:], some, nearest_nodes(vectors, levels, some)):
                    nodes = nodes[nodes >= 0]
                    scores = np.sqrt(((vectors[nodes] - query) ** 2).sum(1))
                    copies = first[nodes + 1] - first[nodes]
                    within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    hits, scores = names[np.repeat(first[nodes], copies) + within], np.repeat(scores, copies)
                    order = np.lexsort((hits, scores))
                    order = order[hits[order] != query_id][:results]
                    for column, values in zip(found, (np.full(len(order), query_id), hits[order], scores[order])):
                        column.append(values)
        query_id, vec_id, score = (np.concatenate(values) if values else np.empty(0) for values in found)
        return pa.table({
            "query_id": pa.array(query_id, pa.int64(), safe=False), "vec_id": pa.array(vec_id, pa.int64(), safe=False), "score": pa.array(score),
        })

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    # Each shard meets each block of queries once.
    graphs = index.withColumn("block", every(blocks))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    dealt = asked.select(F.size("vector").alias("dimension"), every(shards).alias("shard"), block, "vec_id", "vector")
    keys = ["dimension", "shard", "block"]
    found = graphs.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(look_up, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= results)
    return ranked.select("query_id", "rank", "vec_id", "score")
