"""Benchmark leaks: tiling against a plain version, reordered passages, odd rows."""

import random

import numpy as np

from racelake.llm import leaks
from racelake.llm.leaks import find_leaks, tiled_words


def plain_tiling(document, item, least):
    """Greedy string tiling by trying every pair of positions."""
    document, item, covered = list(document), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(document)):
            for j in range(len(item)):
                n = 0
                while i + n < len(document) and j + n < len(item) and document[i + n] == item[j + n] != 0:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        document[i : i + n] = item[j : j + n] = [0] * n
        covered += n


def test_tiling_matches_the_plain_version():
    pick = random.Random(5)
    for _ in range(60):
        item = [pick.randrange(1, 60) for _ in range(pick.randrange(1, 30))]
        cut = pick.randrange(len(item))
        document = [pick.randrange(60) for _ in range(10)] + item[cut:] + [0, 7] + item[:cut] + [pick.randrange(60) for _ in range(9)]
        for least in (2, 5):
            assert tiled_words(np.array(document), np.array(item), least) == plain_tiling(document, item, least)


def test_finds_what_comparing_all_pairs_finds(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_CHARS", 400)  # several blocks
    pick = random.Random(11)
    items = [(i % 25 if i else None, [f"w{pick.randrange(12)}" for _ in range(pick.randrange(3, 40))]) for i in range(30)]
    documents = []
    for i in range(120):
        words = [f"w{pick.randrange(14)}" for _ in range(pick.randrange(20))]
        for _, item in pick.sample(items, pick.randrange(4)):
            a, b = sorted(pick.sample(range(len(item) + 1), 2))
            words += item[b:] + ["between"] * pick.randrange(2) + item[a:b] + item[:a]
        documents.append((i if i % 17 else None, words))
    documents += documents[:9]
    number = lambda words: [int(w[1:]) + 1 if w[1:].isdigit() else 0 for w in words]
    expected = []
    for doc_id, document in documents:
        for item_id, item in items:
            covered = plain_tiling(number(document), number(item), 5)
            if covered and 2 * covered >= len(item):
                expected.append((doc_id, item_id, covered, len(item)))
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(words)) for i, words in rows], f"{key} long, text string")
    found = find_leaks(spark, table(documents, "doc_id"), table(items, "item_id")).collect()
    order = lambda rows: sorted(rows, key=repr)
    assert len(expected) > 50
    assert order((r.doc_id, r.item_id, r.covered_words, r.item_words) for r in found) == order(expected)


def test_finds_items_that_repeat_their_own_words(spark):
    # Invented items.
    items = {1: "0 1 " * 20, 2: "la " * 60, 3: "row row row your boat " * 12}
    documents = [(i, f"some words before {text} and some behind") for i, text in items.items()]
    found = find_leaks(spark, spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found.collect()) == [(i, i, 1.0) for i in items]


def test_finds_whole_reordered_and_edited_items_only(spark):
    # Invented words; no text of a real benchmark.
    item = [f"item{i}" for i in range(40)]
    noise = [f"noise{i}" for i in range(200)]
    text = lambda *parts: " ".join(w for p in parts for w in p)
    documents = {
        1: text(noise, item, noise),
        2: text(noise[:9], item[20:], noise[:50], item[:20]),
        3: text(item).upper().replace(" ", ", \n"),
        4: text(noise, item[:12], noise),
        5: text(item[::-1]),
        6: None,
        7: "",
        8: text(noise * 300, item),
        9: text([w for i in range(0, 40, 4) for w in item[i : i + 4] + ["other"]]),
    }
    benchmark = [(7, text(item)), (7, text(item)), (8, None), (9, ""), (10, "item1 item2"), (None, "noise3 noise4 noise5 noise6 noise7")]
    rows = spark.createDataFrame([(i, t, 1.0) for i, t in documents.items()], "doc_id long, text string, coverage double")
    found = find_leaks(spark, rows, spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {(r.doc_id, r.coverage) for r in found.collect() if r.item_id == 7} == {(1, 1.0), (2, 1.0), (3, 1.0), (8, 1.0)}
    assert {r.doc_id for r in found.collect() if r.item_id is None} == {1, 2, 4, 8}
    assert find_leaks(spark, rows.limit(0), spark.createDataFrame(benchmark, "item_id long, text string")).count() == 0
    assert find_leaks(spark, rows, spark.createDataFrame([], "item_id long, text string")).count() == 0
