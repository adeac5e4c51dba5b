"""Keep documents that are mostly content, by labelling their lines as one sequence.

A linear-chain conditional random field marks each line as content or boilerplate from
its own look and its neighbours' labels; Viterbi decoding finds the most likely labels
of a whole document. Two plain rules come first: a document needs enough words, and not
too many of them in phrases that it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm import arrays as A
from rankwise.llm import lines as L

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CONTENT_SHARE = 0.5

BASE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


@dataclass(frozen=True)
class LineField:
    """A linear-chain CRF with two labels: content (1) and boilerplate (0).

    weights: how much each feature speaks for content; agreement: how much equal labels
    of neighbouring lines add.
    """

    weights: np.ndarray
    agreement: float

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely labels of one document's lines."""
        content, boilerplate, back = 0.0, 0.0, []
        for score in (features @ self.weights).tolist():
            to_content = content >= boilerplate - self.agreement
            to_boilerplate = boilerplate >= content - self.agreement
            back.append((to_content, to_boilerplate))
            content, boilerplate = (content if to_content else boilerplate - self.agreement) + score, boilerplate if to_boilerplate else content - self.agreement
        labels = np.empty(len(back), bool)
        label = content >= boilerplate
        for i in range(len(back) - 1, -1, -1):
            labels[i] = label
            label = (back[i][0] if label else not back[i][1])
        return labels


def line_features(lines: L.Lines) -> np.ndarray:
    """One row per line: a constant, then how much of it looks unlike prose."""
    c, words = lines.counts.astype(float), np.maximum(lines.words, 1)
    chars = np.maximum(c.sum(1) - c[:, L.SPACE] - c[:, L.INNER] - c[:, L.UPPER_INNER], 1)
    capitals = c[:, L.UPPER] + c[:, L.UPPER_INNER]
    return np.stack(
        [
            np.ones(len(c)),
            np.sqrt(c[:, L.SYMBOL] / chars),
            np.minimum(c[:, L.SHOUT] / words, 2),
            np.maximum(capitals / chars - 0.2, 0) * (lines.words > 1),
            np.sqrt(c[:, L.DIGIT] / chars),
            lines.repeated.astype(float),
            (lines.words == 0).astype(float),
            np.minimum(np.log(chars / words) / 3, 2),
            np.log1p(lines.words) / 5,
        ],
        1,
    )


def _logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Penalised logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curvature, features.T @ (labels - p) - penalty * weights)
    return weights


def _neighbours(labels: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each line, its content neighbours less its boilerplate neighbours."""
    signs = np.where(labels, 1.0, -1.0)
    same = document[1:] == document[:-1]
    out = np.zeros(len(labels))
    out[1:] += signs[:-1] * same
    out[:-1] += signs[1:] * same
    return out


def fit_line_field(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> LineField:
    """Fit the field on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad). All lines of good documents are
    content. Which lines of bad documents are not, is learned in two steps: a first
    model tells bad documents' lines from good ones', and the lines that look
    worse to it than usual are the boilerplate from which the field is fitted, by pseudo-likelihood. Without
    labelled documents of both kinds, the field takes every line for content.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column("quality").to_numpy()
            ids = batch.column("doc_id").to_numpy()
            for first, data, bounds in A.text_chunks(batch.column("text")):
                lines = L.read_lines(data, bounds)
                row = first + np.repeat(np.arange(len(bounds) - 1), np.diff(lines.bounds))
                yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(quality[row].astype(np.int32)), pa.array(list(line_features(lines)), pa.list_(pa.float64()))], names=["doc_id", "quality", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(lines_of, "doc_id long, quality int, features array<double>").toArrow()
    good = rows.column("quality").to_numpy() == 1
    if good.all() or not good.any():
        return LineField(np.r_[1.0, np.zeros(8)], 0.0)
    document = rows.column("doc_id").to_numpy()
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(len(good), -1)
    usual = np.log(good.mean() / (1 - good.mean()))
    content = good | (features @ _logistic(features, good) > usual)
    weights = _logistic(np.c_[features, _neighbours(content, document)], content)
    return LineField(weights[:-1], 2 * max(0.0, float(weights[-1])))


VERDICT = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "content_share": pa.float64(), "kept": pa.bool_()}


def _verdicts(texts: pa.Array, field: LineField) -> dict[str, pa.Array]:
    """The columns of ``VERDICT`` for each text."""
    found = []
    for _, data, bounds in A.text_chunks(texts):
        lines = L.read_lines(data, bounds)
        c, n_words = lines.by_document(lines.counts), lines.by_document(lines.words)
        base_failed = (n_words < MIN_WORDS) | (100 * lines.repeat_words > MAX_REPEAT_PERCENT * n_words)
        features, size = line_features(lines), lines.counts.sum(1) - lines.counts[:, L.SPACE]
        share = np.ones(len(n_words))
        for i in np.flatnonzero(n_words):
            own = slice(lines.bounds[i], lines.bounds[i + 1])
            share[i] = size[own][field.decode(features[own])].sum() / size[own].sum()
        chars = c.sum(1) - c[:, L.SPACE] - c[:, L.INNER] - c[:, L.UPPER_INNER]
        repeated = lines.by_document(lines.repeated.astype(np.int64))
        found.append((n_words, chars, c[:, L.SYMBOL], repeated, lines.repeat_words, base_failed, share, ~base_failed & (share >= CONTENT_SHARE)))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[]] * len(VERDICT)
    return {name: pa.array(column, kind) for (name, kind), column in zip(VERDICT.items(), columns, strict=True)}


def judge_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """One row per document: doc_id, the counts behind the base rules, content_share and kept.

    Words are runs without ASCII white space. base_failed: fewer than 50 words, or over
    half of them in three-word phrases that the text holds twice or more. kept: not
    base_failed, and at least half of the characters are in lines that ``field`` marks as
    content. A NULL text has no words and fails. Rows are judged one by one, so repeated
    ids do not matter. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **_verdicts(batch.column("text"), field)})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {BASE}, content_share double, kept boolean")


def keep_content(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_quality`` keeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_verdicts(batch.column("text"), field)["kept"])

    return docs.mapInArrow(run, docs.schema)
