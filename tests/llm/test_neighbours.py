"""Nearest neighbours against comparing all vectors."""

import numpy as np

from racelake.llm import neighbours


def nearest(rows, query_ids, results):
    """All pairs compared: {query: [(distance, vec_id), ...]}."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = {}
    for query in query_ids:
        scores = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(1))
        order = np.lexsort((ids, scores))
        found[query] = [(scores[i], ids[i]) for i in order if ids[i] != query][:results]
    return found


def searched(spark, rows, results=10):
    table = spark.createDataFrame([(int(i), None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in rows],
                                  "vec_id long, embedding array<float>, shard int").repartition(3)
    index = neighbours.build_index(spark, table, results)
    found = {}
    for r in neighbours.search(spark, index, table.where("vec_id % 10 = 0"), results).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_over_shards_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 90)
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16))
    vectors = (centres[random.integers(12, size=2500)] + random.normal(scale=0.1, size=(2500, 16))).astype(np.float32)
    vectors[random.random(2500) < 0.3] = vectors[0]  # a third of all rows are one vector
    rows = list(enumerate(vectors))
    found, true = searched(spark, rows), nearest(rows, range(0, 2500, 10), 10)
    assert found.keys() == true.keys()
    hits = [len({i for _, i in found[q]} & {i for _, i in true[q]}) / 10 for q in true]
    assert np.mean(hits) > 0.97
    copies = [q for q in true if (vectors[q] == vectors[0]).all()]
    assert all([i for _, i in found[q]] == [i for _, i in true[q]] for q in copies)


def test_few_and_unusable_vectors(spark):
    usable = [(0, [1, 0]), (3, [0, 1]), (10, [1, 0]), (20, [3, 4]), (21, [-0.0, 1])]
    unusable = [(30, None), (40, [0, 0]), (50, [1, None]), (60, [float("nan"), 1]), (70, [float("inf"), 1]), (80, [])]
    found = searched(spark, usable + usable[:2] + unusable)
    true = nearest(usable, [0, 10, 20], 10)
    assert {q: [i for _, i in v] for q, v in found.items()} == {q: [i for _, i in v] for q, v in true.items()}
    assert all(np.allclose([s for s, _ in found[q]], [s for s, _ in true[q]]) for q in true)
    assert searched(spark, unusable) == {} and searched(spark, [(10, [1, 2])]) == {}
    assert searched(spark, [(10, [1, 2]), (11, [1, 3]), (12, [1, 2, 3])]) == {10: [(1.0, 11)]}
