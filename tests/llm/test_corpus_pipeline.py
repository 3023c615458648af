"""The stages in a row: each keeps clean documents and its decisions take effect."""

import os

import corpus_pipeline
from racelake.llm.leaks import find_leaks


def test_rows_without_an_id_of_their_own(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    item = max((r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect() if r.text), key=len)
    # Made-up rows: copies, a repeated row, an id with two texts, and benchmark items.
    rows = [(1, "one text"), (2, "one text"), (None, "one text"), (3, "other"), (3, "its own"), (4, "other"), (4, "other"), (5, item), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda stage: sorted(((r.doc_id or 0, r.text) for r in stage(spark, docs, tables).collect()))
    assert kept(corpus_pipeline.distinct_documents) == sorted([(2, "one text"), (0, "one text"), (4, "other"), (4, "other"), (5, item), (0, item)])
    assert kept(corpus_pipeline.unseen_documents) == sorted((i or 0, text) for i, text in rows if i != 5)


def test_stages(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0.5 * counts[0] < counts[-1] < counts[0]
    texts = [r.text for r in docs.select("text").collect()]
    assert len(texts) == len(set(texts))
    assert find_leaks(spark, docs, spark.read.parquet(f"{tables}/benchmark.parquet")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]
