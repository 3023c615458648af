"""Quality scores of documents by a regularised quadratic discriminant.

A text is described by a few statistics of its characters, words and lines, transformed
so that their distributions are close to normal. For each of two classes, poor (0) and
good (1), a mean and a covariance are learned from labelled documents. Covariances are
shrunk towards the mean covariance and its diagonal, which keeps them invertible. A score
is the probability of class 1: the difference of the classes' log-densities, which are
Mahalanobis distances under the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import temporary_table
from .batches import by_size, utf8

# Bytes by what they say about a text; other bytes belong to letters beyond ASCII.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "mark": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
}
FEATURES = [*BYTE_KINDS, "words", "word_length", "variety", "repeats", "line_variety", "marked_words"]
# Share of the common covariance in each class's, and of the diagonal in both.
SHRINK_TO_COMMON = 0.1
SHRINK_TO_DIAGONAL = 0.05
LEAST_VARIANCE = 1e-3
_KIND_OF_BYTE = np.array([next((i for i, k in enumerate(BYTE_KINDS.values()) if b in k), len(BYTE_KINDS)) for b in range(256)])


def _log_share(part: float, whole: float) -> float:
    """Logarithm of a share. None gives the same at any length, and a few in a short text
    weigh little."""
    return float(np.log(part / (whole + 50) + 0.003))


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of a text, in the order of FEATURES."""
    kinds = np.bincount(_KIND_OF_BYTE, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(BYTE_KINDS) + 1)
    words, lines = text.split(), text.split(b"\n")
    n = len(words)
    repeats = sum(map(eq, words, words[1:]))
    marked = sum(map(bytes.endswith, words, [(b"!", b"%", b"$", b"#", b"&", b"*", b"|", b"=", b"_")] * n))
    return [_log_share(k, len(text)) for k in kinds[:-1]] + [
        float(np.log1p(n)),
        float(np.log1p(len(text) / (n + 1))),
        float(np.log((len(set(words)) + 1) / (n + 1))),
        _log_share(repeats, n),
        float(np.log(len(set(lines)) / len(lines))),
        _log_share(marked, n),
    ]


def text_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, features array<float>) of every document; a null text is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            values = [statistics(text) for text in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.list_(pa.float32()))], ["doc_id", "features"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, features array<float>")


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior less half the log determinant, mean, inverse Cholesky factor."""

    offsets: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """From each class's number of rows, sum of features and sum of their products.
        A class without rows takes the place of the other, so that scores say little."""
        if not counts.all():
            counts, sums, products = (np.repeat(x.sum(axis=0, keepdims=True), 2, axis=0) for x in (counts, sums, products))
        counts = np.maximum(counts, 1)
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        common = np.tensordot(counts / counts.sum(), own, 1)
        own = (1 - SHRINK_TO_COMMON) * own + SHRINK_TO_COMMON * common
        diagonal = own * np.eye(own.shape[1])
        own = (1 - SHRINK_TO_DIAGONAL) * own + SHRINK_TO_DIAGONAL * diagonal + LEAST_VARIANCE * np.eye(own.shape[1])
        factors = np.linalg.cholesky(own)
        log_determinants = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(np.log(counts / counts.sum()) - log_determinants / 2, means, np.linalg.inv(factors))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        scaled = np.einsum("kij,knj->kni", self.factors, features[None] - self.means[:, None])
        densities = self.offsets[:, None] - (scaled**2).sum(axis=2) / 2
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -700, 700)))


def train(features: DataFrame, labels: DataFrame) -> Discriminant:
    """Learns from every document in features that labels (doc_id, label 0 or 1) names.

    Only sums leave the tasks: one row per class and pair of features. Documents without
    a label, and labels other than 0 and 1, are left out.
    """
    size = len(FEATURES)
    known = labels.where("label in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "label").dropDuplicates(["doc_id"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            x = np.array(batch.column("features").to_pylist(), float).reshape(-1, size)
            x, label = np.hstack([np.ones((len(x), 1)), x]), batch.column("label").to_numpy()
            for k in (0, 1):
                totals[k] += x[label == k].T @ x[label == k]
        place = pa.array(np.arange(totals.size, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([place, pa.array(totals.ravel())], ["place", "total"])

    sums = features.join(known, "doc_id").select("features", "label").mapInArrow(add_up, "place int, total double")
    totals = np.zeros(2 * (size + 1) ** 2)
    for row in sums.groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row["place"]] = row["total"]
    totals = totals.reshape(2, size + 1, size + 1)
    return Discriminant.of(totals[:, 0, 0], totals[:, 0, 1:], totals[:, 1:, 1:])


def score(features: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score): the probability of class 1, for every row of features."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(x))], ["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(per_batch, "doc_id long, score double")


def quality_scores(spark: SparkSession, documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    Learns from documents with a label in `labels` (doc_id, label) for which held_out, an
    expression of doc_id, is not true. Null and empty texts are scored as empty ones,
    repeated rows each time; without any usable label every score is 0.5.
    """
    features = temporary_table(spark, text_statistics(documents), "text-statistics")
    model = train(features, labels.where(~held_out))
    scored = score(features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
