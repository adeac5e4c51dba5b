"""Remove long byte strings that occur earlier in the corpus, with a family of suffix arrays.

The index grows like a logarithmic family: each new batch of passages gets a suffix
array, which is scanned in order against every existing level for matches of the full
length; then it becomes a level, and levels of equal size merge, so their sizes grow
geometrically and a suffix is merged only a logarithmic number of times.

Spark spreads the suffixes by a key that equal ones share. Passages reach a task key by
key and in document order, so whatever a level holds started earlier; a family ends with
its key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm import arrays as A
from rankwise.llm.passages import Windows, repeated_spans

GRAM_BYTES = 24
BATCH_SUFFIXES = 200_000


class SuffixFamily:
    """Sorted arrays of suffixes, cut to ``length`` bytes, in levels of doubling size."""

    def __init__(self, length: int):
        self.length = length
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Index a batch given in corpus order; True where a suffix started earlier."""
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        seen = np.r_[False, ranked[1:] == ranked[:-1]]
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, ranked), len(level) - 1)
            seen |= level[at] == ranked
        level = ranked[~seen]
        while self.levels and len(self.levels[-1]) <= 2 * len(level):
            # A stable sort of two sorted arrays is one merge pass.
            level = np.sort(np.concatenate([self.levels.pop(), level]), kind="stable")
        if len(level):
            self.levels.append(level)
        out = np.empty(len(order), bool)
        out[order] = seen
        return out


def _suffix_matcher(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, current = SuffixFamily(length), None
        for batch in batches:
            key, doc, start, n = (batch.column(c).to_numpy() for c in ("key", "doc_id", "start", "n"))
            pieces = batch.column("piece")
            known = pieces.is_null().to_numpy(zero_copy_only=False)
            spans = [(doc[known], start[known], start[known] + n[known])]
            rows = np.flatnonzero(~known)
            part = np.cumsum(n[rows]) // BATCH_SUFFIXES
            for own in np.split(rows, np.flatnonzero(np.diff(part)) + 1) if len(rows) else []:
                if key[own[0]] != current:
                    family = SuffixFamily(length)
                current = key[own[-1]]
                data = np.frombuffer(b"".join(pieces.take(pa.array(own)).to_pylist()), np.uint8)
                count = n[own].astype(np.int64)
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                base = np.cumsum(count + length - 1) - (count + length - 1)
                at = np.repeat(base, count) + inner
                suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[at].view(f"S{length}").ravel()
                hit = np.flatnonzero(family.add(suffixes))
                # Neighbouring hits of one document are one span.
                whose = np.repeat(doc[own], count)[hit]
                where = (np.repeat(start[own], count) + inner)[hit]
                new = np.r_[True, (whose[1:] != whose[:-1]) | (where[1:] != where[:-1] + 1)][: len(hit)]
                last = np.r_[np.flatnonzero(new)[1:] - 1, len(hit) - 1][: new.sum()]
                spans.append((whose[new], where[new], where[last] + length))
            doc, start, end = (np.concatenate(x) for x in zip(*spans, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(doc.astype(np.int64)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], names=["doc_id", "start", "end"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, count = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = (text or "").encode()
            starts, ends = A.merged_spans(*np.array([(s["start"], min(s["end"], len(data))) for s in spans or []], np.int64).reshape(-1, 2).T)
            edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(len(data) - len(kept[-1]))
            count.append(len(starts))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())], names=["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans): each document's bytes without repeated strings.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a
    document with a smaller id, or earlier in the same one. All strings are judged on
    the input. ``kept`` holds the other bytes in order; n_spans counts the maximal gaps.
    A cut may fall inside a character, so ``kept`` is binary.

    NULL or short texts are kept whole, as are documents without an id, which are no
    source for others either. Rows that repeat an id with the same text are one document
    and get the same result. Other columns are ignored.
    """
    windows = Windows("bytes", length, min(GRAM_BYTES, length), within=True)
    found = repeated_spans(docs.select("doc_id", "text"), windows, _suffix_matcher(length))
    return found.mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long")


def repeated_byte_report(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: bytes, bytes removed, spans removed and the digest of what is kept."""
    return remove_repeated_bytes(docs, length).select(
        "doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
