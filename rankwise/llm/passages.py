"""Find the passages that earlier documents already contain.

A window is a fixed number of consecutive symbols (bytes or words) of one document.
The search has four steps, none of which moves whole texts between unrelated
documents:

1. Every document is split into runs of windows that share their smallest inner
   n-gram hash. Equal windows always share that hash, so they meet under one key. Most
   keys occur only once; only keys and ids are moved to find the others.
2. A run whose whole content occurred earlier is repeated as a whole.
3. A run that shares its key with different content may be repeated in part: only these
   runs are sent on, with their text.
4. An exact matcher decides each of their windows. It gets one key after the other, so it
   holds no more than the passages of one key.

The first steps pre-aggregate inside every Arrow batch, so a passage that a third of
all documents share reaches its key's partition once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm import arrays as A

KEYS = "key long, doc_id long, known long"
RUNS = "key long, content long, doc_id long, place long"
PIECES = "key long, doc_id long, start int, n int, piece binary"
SPANS = "doc_id long, start int, end int"


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat.

    unit: "bytes" or "words"; length: symbols in a window; gram: symbols in the hashed
    n-grams (shorter: fewer runs, more false candidates); within: whether an earlier
    start in the same document counts.
    """

    unit: str
    length: int
    gram: int
    within: bool


def symbols(data: np.ndarray, bounds: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's symbols as 64-bit values, and the documents' boundaries among them."""
    if unit == "bytes":
        return A.byte_symbols(data), bounds
    starts, ends, word_bounds = A.word_bounds(data, bounds)
    return A.word_hashes(data, starts, ends), word_bounds


def window_runs(values: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(document, start, windows, key, content, loops) of each run of windows with one smallest n-gram.

    ``loops`` marks the runs that may hold equal windows themselves, as in text that
    repeats a short phrase: the smallest n-gram then leads a window before the last.
    """
    count = len(values) - length + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    hashes = A.SpanHashes(values)
    grams, wanted = hashes.of_length(gram), length - gram + 1
    least, span = grams, 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:count], least[wanted - span :][:count])
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    whole = np.arange(length, length + count) <= bounds[document + 1]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    start = np.flatnonzero(new)
    if not len(start):
        return window_runs(values[:0], bounds, length, gram)
    n = np.add.reduceat(whole.astype(np.int64), start)
    leads = (grams[:count] == least) & np.r_[whole[1:] & ~new[1:], False]
    loops = np.logical_or.reduceat(leads, start)
    return document[start], start - bounds[document[start]], n, least[start], hashes.of(start, start + n + length - 1), loops


def _unpacked(place: int) -> tuple[int, int]:
    """Start and number of windows of a run.

    Runs are most of what is shuffled, so a run's place is one number: its start, its
    number of windows, whether it may repeat itself, whether it is known to be repeated.
    """
    return place >> 32, (place & 0xFFFFFFFF) >> 2


def _short(key: np.ndarray) -> np.ndarray:
    """40 bits of a key: enough to tell most keys apart, and less to move."""
    return (key >> np.uint64(24)).astype(np.int64)


def _batch_runs(batch: pa.RecordBatch, windows: Windows) -> list[np.ndarray] | None:
    """(row, start, windows, key, content, loops) of the runs of a batch of documents, None if it is empty."""
    parts = []
    for first, data, bounds in A.text_chunks(batch.column("text")):
        document, *rest = window_runs(*symbols(data, bounds, windows.unit), windows.length, windows.gram)
        parts.append((first + document, *rest))
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else None


def _keys(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The short keys of all runs; ``known`` is the key of a run that has a partner in its own batch.

    Of such partners only the first stands under their key, the others are dealt out evenly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            found = _batch_runs(batch, windows)
            if found is None:
                continue
            row, _, _, key, _, loops = found
            doc, key = batch.column("doc_id").to_numpy()[row], _short(key)
            order = np.lexsort((doc, key))
            doc, key, loops = doc[order], key[order], loops[order] & windows.within
            first = np.r_[True, key[1:] != key[:-1]][: len(key)]
            known = loops | ~first | np.r_[~first[1:], False][: len(key)]
            spread = _short(A.mix(doc.astype(np.uint64) * np.uint64(31) + key.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.where(first, key, spread)), pa.array(doc), pa.array(key, mask=~known)], names=["key", "doc_id", "known"])

    return run


def shared_keys(docs: DataFrame, windows: Windows) -> DataFrame:
    """(doc_id, keys): the short keys of a document's runs that other runs have too, and perhaps a few more."""
    others = F.count(F.lit(1)).over(Window.partitionBy("key")) > 1
    keys = docs.select("doc_id", "text").mapInArrow(_keys(windows), KEYS).withColumn("others", others)
    return keys.where("others or known is not null").groupBy("doc_id").agg(F.collect_set(F.coalesce("known", "key")).alias("keys"))


def _runs(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The runs of documents whose short keys are among the document's ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("keys").is_valid())
            found = _batch_runs(batch, windows)
            if found is None:
                continue
            keys = batch.column("keys")
            # A short key and its row in the batch make one number.
            wanted = keys.flatten().to_numpy() << 24 | np.repeat(np.arange(len(batch)), keys.value_lengths().to_numpy())
            kept = np.isin(_short(found[3]) << 24 | found[0], wanted)
            row, start, n, key, content, loops = (x[kept] for x in found)
            doc = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort((start, doc, content, key))
            doc, start, n, key, content, loops = (x[order] for x in (doc, start, n, key, content, loops))
            first = np.ones(len(doc), bool)
            first[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
            source = np.maximum.accumulate(np.where(first, np.arange(len(doc)), 0))
            # The same start in the same document is a repeated row, not an earlier passage.
            repeated = ~first & ((doc > doc[source]) | (windows.within & (start > start[source])))
            # Already decided: any partition will do, so the key's own stays small.
            key = np.where(repeated, A.mix(doc.astype(np.uint64) * np.uint64(31) + start.astype(np.uint64)), key)
            place = start << 32 | n << 2 | (loops & windows.within) << 1 | repeated
            yield pa.RecordBatch.from_arrays([pa.array(A.signed(key)), pa.array(A.signed(content)), pa.array(doc), pa.array(place)], names=["key", "content", "doc_id", "place"])

    return run


def _pieces(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows for the matchers: the text of partly repeated runs, and wholly repeated spans (no text)."""
    more = windows.length - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            batch = batch.filter(batch.column("runs").is_valid())
            for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                data = (text or "").encode()
                words = data.split() if windows.unit == "words" else None
                runs = [(*_unpacked(r["place"]), r["key"]) for r in runs]
                known = [(start, start + n + more) for start, n, key in runs if key is None]
                if known:
                    for a, b in zip(*A.merged_spans(*np.array(known).T), strict=True):
                        out.append((int(A.signed(A.mix(np.array([doc * 31 + a]).astype(np.uint64)))[0]), doc, int(a), int(b - a), None))
                for start, n, key in runs:
                    if key is not None:
                        end = start + n + more
                        out.append((key, doc, start, n, data[start:end] if words is None else b" ".join(words[start:end])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else [()] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)],
                names=["key", "doc_id", "start", "n", "piece"],
            )

    return run


def _without_repeated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in order, without those equal to the one before: a row given twice is one document."""
    last = None
    for batch in batches:
        doc, start = (batch.column(c).to_numpy() for c in ("doc_id", "start"))
        new = np.ones(len(doc), bool)
        for i in np.flatnonzero(np.r_[True, (doc[1:] == doc[:-1]) & (start[1:] == start[:-1])][: len(doc)]):
            before = last if i == 0 else batch.slice(i - 1, 1).to_pylist()[0]
            new[i] = before != batch.slice(i, 1).to_pylist()[0]
        if len(doc):
            last = batch.slice(len(doc) - 1, 1).to_pylist()[0]
        yield batch if new.all() else batch.filter(pa.array(new))


def repeated_spans(docs: DataFrame, windows: Windows, matcher: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``docs`` and their column ``spans``: what earlier windows cover of each document.

    ``docs`` has doc_id and text, and may have others to carry along. Spans are (start, end) in symbols, unordered, and may
    overlap; NULL where there are none. ``matcher`` gets the partly repeated runs of one
    key after the other, each in order of (doc_id, start), and yields the covered spans. Documents without an
    id match nothing; a NULL text is empty.
    """
    by_content = Window.partitionBy("key", "content").orderBy("doc_id", "place")
    if windows.within:
        earlier = F.rank().over(by_content) > 1
    else:
        earlier = F.col("doc_id") > F.first("doc_id").over(by_content)
    by_key = Window.partitionBy("key")
    runs = (
        docs.join(shared_keys(docs, windows), "doc_id", "left").mapInArrow(_runs(windows), RUNS)
        .withColumn("repeated", earlier | (F.col("place").bitwiseAND(1) == 1))
        .withColumn("shared", F.min("content").over(by_key) != F.max("content").over(by_key))
        .where(F.col("repeated") | F.col("shared") | (F.col("place").bitwiseAND(2) == 2))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", F.when(~F.col("repeated"), F.col("key")).alias("key"))).alias("runs"))
    )
    # All joins with the texts are left joins, so that Spark shuffles the texts once and reuses the exchange.
    spans = (
        docs.join(runs, "doc_id", "left")
        .mapInArrow(_pieces(windows), PIECES)
        .repartition("key")
        .sortWithinPartitions("key", "doc_id", "start", "piece")
        .mapInArrow(lambda batches: matcher(_without_repeated_rows(batches)), SPANS)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return docs.join(spans, "doc_id", "left")
