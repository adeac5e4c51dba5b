"""Rank all documents for each query text by the words they share (BM25 in whole numbers).

1. Blocks of documents keep Bloom signatures, turned on their side: one bitmap over the
   block's documents per signature bit. A document enters a term once for each of several
   counts that it reaches.
2. The bitmaps of a query's terms never miss a document that holds them, so the sum of the
   terms' weights over them is an upper bound of every document's score.
3. The documents with the largest bounds are scored exactly. The scores at the last rank
   are thresholds: every document whose bound reaches one is scored exactly, too. All
   others are proven to rank below.

The signatures also keep how many documents of their block hold each term, so one table
serves any number of queries. Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.arrays import mix
from rankwise.llm.batches import record_batches
from rankwise.sources.sinks import run_folder, write_table

TOP = 20

# A signature tells apart these least numbers of occurrences; each is an entry of PROBES bits.
COUNTS = np.array([1, 2, 3, 5, 9, 17, 33])
PROBES = 4
BITS_PER_ENTRY = 8
BLOCK_DOCUMENTS = 512
BLOCK_BITS = 1 << 25
CHUNK_BYTES = 1 << 23

QUERY_TERMS = 1 << 14
PART_TERMS = 1 << 11

SIGNATURES = "width long, doc_ids array<long>, sizes array<long>, slices binary, terms array<binary>, holders array<long>"
SIGNATURES_SCHEMA = pa.schema([
    ("width", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("slices", pa.binary()), ("terms", pa.list_(pa.binary())), ("holders", pa.list_(pa.int64())),
])
SCORES = "query long, doc_id long, score long"
SCORES_SCHEMA = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

# Terms are runs of ASCII letters, digits and all other than ASCII characters; only A-Z change case.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def signature_bits(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits of terms that occur at least COUNTS[level] times, one row per term."""
    h = mix(hashes.astype(np.uint64) + np.uint64((level + 1) << 32))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return ((h[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) & np.uint64(width - 1)).astype(np.int64)


def term_hashes(words: Iterable[bytes], n: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, n)


def _signature_row(documents: list[tuple[int, int | None, Counter]], width: int) -> tuple:
    """Signatures of the documents, given as (entries, id, counts by term)."""
    slices, holders = np.zeros((width, -(-len(documents) // 8)), np.uint8), Counter()
    for i, (_, _, counts) in enumerate(documents):
        hashes, occurrences = term_hashes(counts, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))
        for level, least in enumerate(COUNTS):
            slices[signature_bits(hashes[occurrences >= least], level, width), i >> 3] |= 1 << (i & 7)
        holders.update(counts.keys())
    return width, [d[1] for d in documents], [d[2].total() for d in documents], slices.tobytes(), list(holders), list(holders.values())


def _signature_rows(documents: list[tuple[int, int | None, Counter]]) -> Iterator[tuple]:
    """Blocks of documents that need signatures of the same width."""
    block, width = [], 0
    for document in sorted(documents, key=lambda d: d[0]):
        needs = 1 << max(6, (BITS_PER_ENTRY * document[0] - 1).bit_length())
        if block and (needs != width or len(block) >= min(BLOCK_DOCUMENTS, max(8, BLOCK_BITS // width))):
            yield _signature_row(block, width)
            block = []
        width = needs
        block.append(document)
    if block:
        yield _signature_row(block, width)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                counts = Counter(terms(text.as_py()))
                entries = int(np.searchsorted(COUNTS, np.fromiter(counts.values(), np.int64, len(counts)), "right").sum())
                held.append((entries, doc_id.as_py(), counts))
                size += len(text.as_py() or b"")
                if size >= CHUNK_BYTES:
                    yield from _signature_rows(held)
                    held, size = [], 0
        yield from _signature_rows(held)

    return record_batches(rows(), SIGNATURES_SCHEMA, size=lambda row: len(row[3]))


def signatures(docs: DataFrame) -> DataFrame:
    """The search table of documents: signatures, sizes and term dictionaries by block."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(_build, SIGNATURES)


@dataclass(frozen=True)
class Corpus:
    """documents: those with at least one term; terms: all their terms, repeats included."""

    documents: int
    terms: int


@dataclass(frozen=True)
class QueryBlock:
    """Query texts as numbered terms.

    numbers: each term's number; weights: each number's weight; parts: for every run of
    PART_TERMS numbers, the queries with terms in it and these terms' places in the run.
    """

    size: int
    numbers: dict[bytes, int]
    weights: np.ndarray
    parts: list[list[tuple[int, np.ndarray]]]
    corpus: Corpus

    def term_factors(self, occurrences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term's weight is multiplied by where a document of so many terms holds it so often."""
        length = 100 - 25 + 25 * sizes * self.corpus.documents // max(1, self.corpus.terms)
        return 1_000_000_000 * occurrences // np.maximum(1, 1000 * occurrences + 12 * length)

    def add_up(self, factors: Callable[[int, int], np.ndarray], documents: int) -> np.ndarray:
        """Scores by query and document, from the factors of the terms numbered from one number up to another."""
        scores = np.zeros((self.size, documents), np.int64)
        for part, queries in enumerate(self.parts):
            first, last = part * PART_TERMS, min((part + 1) * PART_TERMS, len(self.weights))
            weighted = factors(first, last) * self.weights[first:last, None]
            for query, places in queries:
                scores[query] += weighted[places].sum(axis=0)
        return scores


def query_block(texts: list[list[bytes]], holders: dict[bytes, int], corpus: Corpus) -> QueryBlock:
    """Queries as lists of terms, with how many documents hold each term."""
    numbers: dict[bytes, int] = {}
    numbered = [np.array([numbers.setdefault(term, len(numbers)) for term in text], np.int64) for text in texts]
    weights = [math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * holders.get(term, 0) + 1))) for term in numbers]
    parts: list[list] = [[] for _ in range(0, len(numbers), PART_TERMS)]
    for query, own in enumerate(numbered):
        for part in np.unique(own // PART_TERMS).tolist():
            parts[part].append((query, own[own // PART_TERMS == part] - part * PART_TERMS))
    return QueryBlock(len(texts), numbers, np.array(weights, np.int64), parts, corpus)


def upper_bounds(queries: QueryBlock, width: int, sizes: np.ndarray, slices: bytes) -> np.ndarray:
    """No document's score for a query is larger than its bound here."""
    hashes, rows = term_hashes(queries.numbers, len(queries.numbers)), np.frombuffer(slices, np.uint8).reshape(width, -1)
    # The most occurrences of a term that reaches so many of COUNTS; no document has more than its size.
    most = np.minimum(np.r_[0, COUNTS[1:] - 1, np.iinfo(np.int32).max][:, None], sizes)
    factors = queries.term_factors(most, sizes)

    def held(first: int, last: int) -> np.ndarray:
        reached, documents = np.zeros((last - first, len(sizes)), np.int64), np.uint8(255)
        for level in range(len(COUNTS)):
            documents = documents & np.bitwise_and.reduce(rows[signature_bits(hashes[first:last], level, width)], axis=1)
            if not documents.any():
                break
            reached += np.unpackbits(documents, axis=1, count=len(sizes), bitorder="little")
        return np.take_along_axis(factors, reached, axis=0)

    return queries.add_up(held, len(sizes))


def exact_scores(queries: QueryBlock, texts: list[bytes | None]) -> np.ndarray:
    found, sizes = np.zeros((len(queries.numbers), len(texts)), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = terms(text)
        sizes[i] = len(words)
        for term, n in Counter(words).items():
            number = queries.numbers.get(term)
            if number is not None:
                found[number, i] = n
    return queries.add_up(lambda first, last: queries.term_factors(found[first:last], sizes), len(texts))


class Best:
    """The highest-scoring documents of each query, equal scores by document id (NULL last)."""

    def __init__(self, queries: int, top: int):
        self._top, self._heaps = top, [[] for _ in range(queries)]

    def add(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        for heap, own in zip(self._heaps, scores, strict=True):
            least = heap[0][0] if len(heap) == self._top else 1
            for i in np.flatnonzero(own >= least).tolist():
                entry = (int(own[i]), doc_ids[i] is not None, -(doc_ids[i] or 0))
                if len(heap) < self._top:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)

    def rows(self) -> Iterator[tuple]:
        for query, heap in enumerate(self._heaps):
            for score, known, doc_id in heap:
                yield query, -doc_id if known else None, score


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], int, np.ndarray, bytes]]:
    for batch in batches:
        for doc_ids, width, sizes, slices in zip(*(batch.column(c) for c in ("doc_ids", "width", "sizes", "slices")), strict=True):
            yield doc_ids.as_py(), width.as_py(), sizes.values.to_numpy(), slices.as_py()


def _largest_bounds(queries: QueryBlock, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.size, top)
        for doc_ids, *block in _blocks(batches):
            best.add(doc_ids, upper_bounds(queries, *block))
        return record_batches(best.rows(), SCORES_SCHEMA, size=lambda row: 24)

    return run


def _not_excluded(queries: QueryBlock, thresholds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, *block in _blocks(batches):
            kept = (upper_bounds(queries, *block) >= thresholds[:, None]).any(axis=0)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc_ids[i] for i in np.flatnonzero(kept)], pa.int64())})

    return run


def _scored(queries: QueryBlock, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, together = Best(queries.size, top), max(1, (1 << 21) // max(1, len(queries.numbers)))
        for batch in batches:
            for start in range(0, len(batch), together):
                own = batch.slice(start, together)
                best.add(own.column("doc_id").to_pylist(), exact_scores(queries, own.column("text").to_pylist()))
        return record_batches(best.rows(), SCORES_SCHEMA, size=lambda row: 24)

    return run


def _top_ranks(scores: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(docs: DataFrame, table: DataFrame, queries: QueryBlock, top: int, folder: str) -> DataFrame:
    """(query, doc_id, score, rank) of the best documents of each query of a block."""

    def score(doc_ids: DataFrame, name: str) -> DataFrame:
        # Stored, so that Spark knows their size before it decides whether the texts need a shuffle.
        wanted = write_table(doc_ids.select(F.col("doc_id").alias("wanted")).distinct(), f"{folder}/{name}")
        texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
        return _top_ranks(texts.mapInArrow(_scored(queries, top), SCORES), top)

    table = table.select("doc_ids", "width", "sizes", "slices")
    first = score(_top_ranks(table.mapInArrow(_largest_bounds(queries, top), SCORES), top), "best")
    thresholds = np.ones(queries.size, np.int64)
    for query, least in first.where(F.col("rank") == top).select("query", "score").collect():
        thresholds[query] = least
    return score(table.mapInArrow(_not_excluded(queries, thresholds), "doc_id long"), "not_excluded")


def _query_texts(queries: DataFrame) -> Iterator[list[tuple]]:
    """Blocks of (id, terms), read one after the other, with about QUERY_TERMS terms each."""
    block, size = [], 0
    for item_id, text in queries.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        block.append((item_id, terms(text)))
        size += len(block[-1][1]) + 1
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored.
    Equal scores rank by doc_id, NULL last. Every document row ranks on its own, also where
    ids repeat; equal query rows count once, and queries that share an id but not their text
    are ranked each on its own. Texts without terms, NULL ones included, match nothing.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lexical_search")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    table = write_table(signatures(docs), f"{folder}/signatures")
    sizes = table.select(F.explode("sizes").alias("size")).where("size > 0")
    corpus = Corpus(*sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first())

    id_type = queries.schema["item_id"].dataType.simpleString()
    write_table(spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long"), f"{folder}/ranks/block=0")
    for number, block in enumerate(_query_texts(queries), 1):
        wanted = spark.createDataFrame([(bytearray(t),) for t in {t for _, text in block for t in text}], "term binary")
        # A block has QUERY_TERMS terms or those of one query, so they go to the entries, not the entries to them.
        entries = table.select(F.explode(F.arrays_zip("terms", "holders")).alias("e")).select(F.col("e.terms").alias("term"), "e.holders")
        holders = {bytes(r[0]): r[1] for r in entries.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("holders")).collect()}
        found = _search(docs, table, query_block([text for _, text in block], holders, corpus), top, f"{folder}/candidates/{number}")
        items = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"query long, item_id {id_type}")
        write_table(found.join(items, "query").select("item_id", "rank", "doc_id", "score"), f"{folder}/ranks/block={number}")
    return spark.read.parquet(f"{folder}/ranks").drop("block")
