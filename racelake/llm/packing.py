"""Packing of token pieces into as few fixed-length sequences as possible.

Large-item matching: pieces above a third of the capacity stand in a sequence alone or in
pairs, each matched to the tightest gap beside another one; smaller pieces then go into
the tightest gap that takes them, longest first. The choice depends on lengths alone, so
it is made on the number of pieces of each length, at most `capacity` numbers at any
input size. Each piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import temporary_table


class Places(NamedTuple):
    """`copies` pieces of one length in each of `sequences` consecutive sequences, from
    `offset` on; they go to the pieces ranked from `rank` on."""

    length: int
    rank: int
    first: int
    sequences: int
    copies: int
    offset: int


class _Gaps:
    """Runs of sequences by the room left in them."""

    def __init__(self) -> None:
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, sequences: int) -> None:
        if room not in self.runs:
            insort(self.rooms, room)
            self.runs[room] = []
        self.runs[room].append((first, sequences))

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Takes out the run with the least room of at least `length`."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        run = self.runs[room].pop()
        if not self.runs[room]:
            del self.runs[room], self.rooms[at]
        return room, *run


def plan_places(counts: dict[int, int], capacity: int) -> list[Places]:
    """Places for counts[length] pieces of each length, longest first."""
    places: list[Places] = []
    alone, gaps, opened = _Gaps(), _Gaps(), 0
    for length in sorted(counts, reverse=True):
        large, rank, left = 3 * length > capacity, 0, counts[length]
        while left:
            found = (alone if large else gaps).tightest(length)
            if found:
                room, first, sequences = found
            else:
                room, first, sequences = capacity, opened, left
            copies = 1 if large and found else min(room // length, left)
            used = min(sequences, left // copies)
            if found and used < sequences:
                (alone if large else gaps).add(room, first + used, sequences - used)
            opened += 0 if found else used
            places.append(Places(length, rank, first, used, copies, capacity - room))
            rest = room - copies * length
            still_alone = large and not found and copies == 1
            if rest:
                (alone if still_alone else gaps).add(rest, first, used)
            rank, left = rank + used * copies, left - used * copies
        if large and not any(3 * other > capacity for other in counts if other < length):
            for room, runs in alone.runs.items():
                for run in runs:
                    gaps.add(room, *run)
    return places


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Every row of `pieces` (length long from 1 to capacity, and any other columns) with
    its sequence_id and offset. Sequences have no gaps before their end.

    Repeated rows are placed each time, pieces of equal length in any order, and nulls in
    other columns stay. Columns named sequence_id, offset, _task, _rank or _before are
    replaced or left out.
    """
    columns = [F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset", "_task", "_rank", "_before")]
    # Stored first: ranking in the stage that makes the pieces would take a second Python
    # worker beside each one that holds a tokenizer.
    given = temporary_table(spark, pieces.select(*columns), "pieces")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            extra = [pa.array(np.full(len(lengths), task, np.int32)), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "_task", "_rank"])

    fields = [f"`{name}` {kind}" for name, kind in given.dtypes] + ["_task int", "_rank long"]
    ranked = temporary_table(spark, given.mapInArrow(rank, ", ".join(fields)), "ranked-pieces")

    counted = ranked.groupBy("_task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = temporary_table(spark, counted.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    totals = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(np.array(plan_places(totals, capacity), np.int64).reshape(-1, 6))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((plan.value[:, 1], plan.value[:, 0]))
        lengths, ranks, first, _, copies, offset = plan.value[order].T
        keys = lengths * (1 << 48) + ranks
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, length * (1 << 48) + rank, "right") - 1
            k = rank - ranks[at]
            found = {"sequence_id": first[at] + k // copies[at], "offset": offset[at] + k % copies[at] * length}
            kept = [i for i, name in enumerate(batch.schema.names) if name != "_rank"]
            arrays = [batch.column(i) for i in kept] + [pa.array(v) for v in found.values()]
            yield pa.RecordBatch.from_arrays(arrays, [batch.schema.names[i] for i in kept] + list(found))

    ready = ranked.join(starts.drop("n"), ["_task", "length"]).select(*given.columns, (F.col("_before") + F.col("_rank")).alias("_rank"))
    return ready.mapInArrow(place, ", ".join([*fields[:-2], "sequence_id long", "offset long"]))


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences themselves, from placed pieces with their
    ids."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces["ids"], F.lit(b"").cast("binary"), lambda so_far, ids: F.concat(so_far, ids))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
