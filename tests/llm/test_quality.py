"""The discriminant against its textbook formula, held-out accuracy and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from racelake.llm import queries
from racelake.llm.quality import Discriminant, quality_scores


def test_scores_are_the_log_density_difference():
    pick = np.random.default_rng(0)
    x = {0: pick.normal(0, 1, (400, 11)), 1: pick.normal(1, 2, (900, 11))}
    model = Discriminant.of(*(np.array([f(x[k]) for k in (0, 1)]) for f in (lambda v: float(len(v)), lambda v: v.sum(0), lambda v: v.T @ v)))
    points = pick.normal(0, 2, (50, 11))
    density = []
    for k in (0, 1):
        covariance = np.linalg.inv(model.factors[k].T @ model.factors[k])
        away = points - x[k].mean(0)
        distance = np.einsum("ni,ij,nj->n", away, np.linalg.inv(covariance), away)
        density.append(np.log(len(x[k]) / 1300) - (np.linalg.slogdet(covariance)[1] + distance) / 2)
    assert model.scores(points) == pytest.approx(1 / (1 + np.exp(density[0] - density[1])), abs=1e-9)


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = queries.document_quality(spark, tables)
    assert found.count() == 10_000
    rates = {r.quality: r.right for r in found.join(labels, "doc_id").where("held_out and quality is not null").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert rates[0] > 0.95 and rates[1] > 0.99


def test_odd_rows_and_missing_labels(spark):
    rows = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (2, "", 0.0), (None, "a b", 0.0), (3, "word " * 100_000, 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0)], "doc_id long, label int")
    never = F.lit(False)
    one_class = quality_scores(spark, rows, labels, never).collect()
    assert sorted((r.doc_id or 0, r.score, r.predicted) for r in one_class) == [(0, 0.5, 1), (1, 0.5, 1), (2, 0.5, 1), (2, 0.5, 1), (3, 0.5, 1)]
    assert quality_scores(spark, rows.limit(0), labels, never).count() == 0
    assert {r.score for r in quality_scores(spark, rows, labels.limit(0), never).collect()} == {0.5}
