"""Exact deduplication against plain grouping, and the perfect hash's promises."""

from collections import defaultdict
from hashlib import sha256

from racelake.llm import digests


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        (d, max(ids), len(ids), d == max(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids
    }


def as_set(found):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in found.collect()}


ROWS = [(i, f"text {i % 700}") for i in range(2000)] + [(3000, None), (3001, ""), (3002, " "), (3003, "Text 1"), (3004, "é" * 50_000)]


def test_table_as_its_own_history(spark, monkeypatch):
    monkeypatch.setattr(digests, "SHARD_BUCKETS", 50)
    table = spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, text string, slot int")
    assert as_set(digests.deduplicate_table(spark, table)) == plain_groups(ROWS)


def test_every_digest_has_a_slot_of_its_own(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string")
    index = digests.build_index(spark, digests.text_digests(table))
    slots = [(r.shard, r.slot) for r in index.slots.collect()]
    assert sorted(slots) == [(0, i) for i in range(len({t or "" for _, t in ROWS}))]


def test_unknown_texts_are_grouped_apart(spark):
    history = spark.createDataFrame(ROWS[:500], "doc_id long, text string")
    index = digests.build_index(spark, digests.text_digests(history))
    news = [(9000, "text 3"), (9001, "new"), (9002, "new"), (9003, None), (None, "only")]
    found = digests.deduplicate(spark, digests.text_digests(spark.createDataFrame(news, "doc_id long, text string")), index)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()} == {
        (9000, 3, 1, False), (9001, 9002, 2, False), (9002, 9002, 2, True), (9003, 9003, 1, True), (None, None, 1, True),
    }


def test_empty_tables(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert digests.deduplicate_table(spark, table.limit(0)).count() == 0
    index = digests.build_index(spark, digests.text_digests(table.limit(0)))
    assert as_set(digests.deduplicate(spark, digests.text_digests(table), index)) == plain_groups(ROWS)
