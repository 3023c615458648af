"""SimHash groups against a direct comparison of all fingerprints."""

import random

import xxhash
from pyspark.sql import functions as F

from racelake.llm.components import connected_components
from racelake.llm.simhash import fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest reachable id per document, by comparing every pair."""
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if group[b] < group[a] and (x ^ y).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def made_up_texts():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = {}
    for base in range(12):
        text = [pick.choice(words) for _ in range(pick.choice([40, 150, 400]))]
        for copy in range(12):
            edited = list(text)
            for _ in range(copy % 4):
                edited[pick.randrange(len(edited))] = pick.choice(words)
            texts[base * 12 + copy] = " ".join(edited)
    odd = [None, "", " \n\t", "one", "one two", "One TWO three", "É é x\x85y \x1c z", "de " * 5000]
    return texts | {1000 + i: t for i, t in enumerate(odd)} | {2000: texts[5], 2001: texts[5]}


def test_fingerprint_matches_its_definition():
    for text in made_up_texts().values():
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    for max_bits in (3, 8):
        found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark, rows, max_bits=max_bits).collect()}
        assert found == plain_groups({i: plain_fingerprint(t) for i, t in texts.items()}, max_bits)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "q r s t")], "doc_id long, text string")
    found = near_duplicate_groups(spark, rows)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert near_duplicate_groups(spark, rows.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)] + [(99, 150), (150, 150)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(chain + star, "a long, b long")
    found = connected_components(spark, links).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {(r.component, r.n) for r in found} == {(0, 60), (99, 60)}
