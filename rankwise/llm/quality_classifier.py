"""Score documents for quality with positive-unlabelled learning.

Trusted good documents are the positives; unlabelled web text is a mixture of good and
bad ones whose share of good ones, the class prior, is estimated. The model minimises
the non-negative unbiased risk: what unlabelled text costs as negatives, less what the
positives in it must account for, but never less than nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm import arrays as A
from rankwise.llm import lines as L

THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per document: how it is written, whatever its language and topic."""
    lines = L.read_lines(data, bounds)
    c, words = lines.by_document(lines.counts).astype(float), lines.by_document(lines.words)
    chars = np.maximum(c.sum(1) - c[:, L.SPACE] - c[:, L.INNER] - c[:, L.UPPER_INNER], 1)
    some, count = np.maximum(words, 1), np.diff(lines.bounds)
    size = lines.counts.sum(1)
    capitals = lines.counts[:, L.UPPER] + lines.counts[:, L.UPPER_INNER]
    odd = (10 * lines.counts[:, L.SYMBOL] > size) | (3 * capitals > size) & (lines.words > 1)
    parts = [
        np.sqrt(c[:, L.SYMBOL] / chars),
        np.sqrt(c[:, L.SHOUT] / some),
        np.sqrt((c[:, L.UPPER] + c[:, L.UPPER_INNER]) / chars),
        np.sqrt(c[:, L.DIGIT] / chars),
        np.sqrt(c[:, L.STOP] / some),
        np.sqrt(lines.repeat_words / some),
        np.sqrt(lines.by_document(lines.repeated.astype(float)) / count),
        np.sqrt(lines.by_document(size * odd) / np.maximum(c.sum(1), 1)),
        np.log(chars / some),
        np.log1p(words) / 5,
        np.log1p(words / count) / 3,
    ]
    return np.stack(parts, 1)


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.center) / self.scale, -8, 8)
        return np.c_[np.ones(len(z)), z, z * z / 8]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -30, 30)))


def fit_non_negative_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03, penalty: float = 1e-4) -> QualityModel:
    """Minimise prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)), with logistic loss."""
    everything = np.concatenate([positive, unlabelled])
    model = QualityModel(everything.mean(0), everything.std(0) + 1e-3, np.zeros(0), prior)
    p, u = model.inputs(positive), model.inputs(unlabelled)
    weights = np.zeros(p.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_p, at_u = (np.clip(x @ weights, -30, 30) for x in (p, u))
        as_good, bad_p, bad_u = 1 / (1 + np.exp(at_p)), 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        negative_risk = np.log1p(np.exp(at_u)).mean() - prior * np.log1p(np.exp(at_p)).mean()
        negative = u.T @ bad_u / len(u) - prior * (p.T @ bad_p) / len(p)
        # Below zero the model has fitted the positives in the unlabelled text: step back.
        gradient = -negative if negative_risk < 0 else negative - prior * (p.T @ as_good) / len(p)
        gradient = gradient + penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(model.center, model.scale, weights, prior)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [document_features(data, bounds) for _, data, bounds in A.text_chunks(batch.column("text"))]
        rows = list(np.concatenate(parts)) if parts else []
        yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(rows, pa.list_(pa.float64()))], names=["positive", "features"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> QualityModel:
    """Fit on at most ``sample`` trusted positives and as many unlabelled documents.

    ``labels`` has doc_id and quality; rows of 1 are the trusted positives, and their
    share among the labelled rows is the estimated class prior. Samples are picked by a
    hash of the id; the held-out fifth is never used. Where every document has a label, all
    of them, without their labels, are the unlabelled ones. Without labels, every document
    scores 0.5 or more.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    positive = known.where("quality = 1").select("doc_id", F.lit(True).alias("positive")).orderBy(*order).limit(sample)
    training = docs.select("doc_id").where(~held_out(F.col("doc_id")))
    others = training.join(labels.select("doc_id"), "doc_id", "left_anti")
    if others.isEmpty():
        others = training.distinct()
    chosen = positive.unionByName(others.select("doc_id", F.lit(False).alias("positive")).orderBy(*order).limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text").mapInArrow(_features, "positive boolean, features array<double>").toArrow()
    good = rows.column("positive").to_numpy()
    if prior is None or not good.any() or good.all():
        width = document_features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width + 1), 1.0 if prior is None else prior)
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(len(good), -1)
    return fit_non_negative_risk(features[good.astype(bool)], features[~good.astype(bool)], min(prior, 0.99))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely each document is a good one.

    predicted is 1 from a score of 0.3. The text is all that a score depends on; a NULL
    text scores as an empty one. Every row is scored, also repeated ones and those
    without an id, which count as not held out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(document_features(data, bounds)) for _, data, bounds in A.text_chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(parts) if parts else np.zeros(0))], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
