"""Exact deduplication against an index of known texts.

The index is a minimal perfect hash of the distinct SHA-256 digests: as many slots as
digests, each digest in a slot of its own. A slot holds the full digest and the document
that represents it. A lookup computes one slot and compares the whole digest there, so an
unknown text is never taken for a known one.

Digests are dealt to buckets of about three. For each bucket a pilot number is searched
that sends its digests to free slots of their shard; the search runs per shard of about
20,000 digests. Lookups are joins on bucket and slot numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import temporary_table

BUCKET_DIGESTS = 3
SHARD_BUCKETS = 7_000
HASH_SEED = 42  # of Spark's xxhash64
SLOT_FIELDS = "shard long, slot long, digest binary, winner long, copies long, bucket long, pilot int, slots long, leads boolean"


@dataclass(frozen=True)
class DigestIndex:
    """One row per slot; the first digest of a bucket also carries its pilot."""

    slots: DataFrame
    buckets: int

    def pilots(self) -> DataFrame:
        return self.slots.where("leads").select("bucket", "shard", "pilot", "slots")


def text_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each unchanged text in UTF-8; null is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def build_index(spark: SparkSession, digests: DataFrame) -> DigestIndex:
    """Index of the distinct digests of (doc_id, digest). The largest doc_id of a digest
    represents it."""
    known = temporary_table(
        spark, digests.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count("*").alias("copies")), "known-digests"
    )
    buckets = max(known.count() // BUCKET_DIGESTS, 1)
    placed = known.withColumn("bucket", _bucket(buckets)).withColumn("shard", F.floor(F.col("bucket") / SHARD_BUCKETS))
    slots = placed.groupBy("shard").applyInPandas(_place, SLOT_FIELDS)
    return DigestIndex(temporary_table(spark, slots, "digest-slots"), buckets)


def _slot(digest_hash: int, pilot: int, slots: int) -> int:
    """pmod(xxhash64(digest, pilot), slots) as Spark computes it."""
    value = xxh64_intdigest(pilot.to_bytes(4, "little"), digest_hash)
    return (value - (1 << 64) if value >> 63 else value) % slots


def _place(shard: pd.DataFrame) -> pd.DataFrame:
    """Finds each bucket's pilot, largest buckets first, and each digest's slot."""
    n = len(shard)
    shard = shard.sort_values("bucket", kind="stable").reset_index(drop=True)
    hashes = [xxh64_intdigest(digest, HASH_SEED) for digest in shard["digest"]]
    starts = np.flatnonzero(np.diff(shard["bucket"], prepend=-1))
    sizes = np.diff(np.append(starts, n))
    free, slot, pilots = bytearray(b"\1" * n), np.zeros(n, np.int64), np.zeros(n, np.int32)
    for start, size in sorted(zip(starts.tolist(), sizes.tolist()), key=lambda bucket: -bucket[1]):
        members = hashes[start : start + size]
        for pilot in count():
            places = {_slot(h, pilot, n) for h in members}
            if len(places) == size and all(free[place] for place in places):
                break
        for i, h in enumerate(members, start):
            slot[i], pilots[i] = _slot(h, pilot, n), pilot
            free[slot[i]] = 0
    leads = np.zeros(n, bool)
    leads[starts] = True
    return shard.assign(slot=slot, pilot=pilots, slots=n, leads=leads)[["shard", "slot", "digest", "winner", "copies", "bucket", "pilot", "slots", "leads"]]


def deduplicate(spark: SparkSession, digests: DataFrame, index: DigestIndex) -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept) of every row of (doc_id, digest).

    A text in the index belongs to the document that represents it there: only that row
    stays. Texts that it doesn't hold are grouped among themselves, and the largest doc_id
    of each stays. group_size counts the rows with the text where its group was formed.
    Null and empty texts are equal. Rows repeated with their doc_id are all kept or all
    dropped; a group without any doc_id is kept whole.
    """
    aimed = digests.withColumn("bucket", _bucket(index.buckets)).join(index.pilots(), "bucket", "left")
    aimed = aimed.withColumn("slot", F.pmod(F.xxhash64("digest", "pilot"), "slots")).select("doc_id", "digest", "shard", "slot")
    held = index.slots.select("shard", "slot", F.col("digest").alias("held"), "winner", "copies")
    looked = aimed.join(held, ["shard", "slot"], "left").withColumn("member", F.coalesce(F.col("held") == F.col("digest"), F.lit(False)))
    members = looked.where("member").select("doc_id", "digest", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"))
    others = looked.where("not member").select("doc_id", "digest")
    groups = others.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Stored first, so that the join can be split at a text of very many documents.
    groups = temporary_table(spark, groups, "unknown-texts")
    return members.unionByName(others.join(groups, "digest")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def deduplicate_table(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """deduplicate over a whole table that serves as its own history."""
    digests = temporary_table(spark, text_digests(documents), "digests")
    return deduplicate(spark, digests, build_index(spark, digests))
