"""Pack documents into token sequences of one length with hardly any padding.

1. Documents are tokenized, and those longer than a sequence cut into full ones first.
2. What is left of each document goes to the open sequence that it fills best, the longest
   pieces first. A segment tree over the free room finds that sequence.
3. Sequences that stay open are joined and cut again at the sequence length.

Each task packs its own documents, a block of bounded size at a time, so nothing is
shuffled. What no block of a task could fill ends in sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.batches import record_batches
from rankwise.llm.tokens import byte_encoder, read_tokenizer

SEQUENCE = 1024
END_OF_DOCUMENT = PADDING = 0
BLOCK_TOKENS = 1 << 22
# A sequence counts as full when at most this share of it is padding.
PADDED = 1 / 64

SEQUENCES = "sequence_id long, length int, token_ids array<int>, pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"
_PIECE = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "offset", "doc_tokens")])
SEQUENCES_SCHEMA = pa.schema([("sequence_id", pa.int64()), ("length", pa.int32()), ("token_ids", pa.list_(pa.int32())), ("pieces", pa.list_(_PIECE))])

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
PIECES_SCHEMA = pa.schema([(name.split()[0], pa.int64()) for name in PIECES.split(", ")])


class Piece(NamedTuple):
    """Consecutive tokens of one document, from its token ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, start: int, end: int) -> Piece:
        return self._replace(start=self.start + start, ids=self.ids[start:end])


class OpenSequences:
    """Open sequences by free room; a segment tree counts those of every range of rooms."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: list[list] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._counts[node] += change
            node >>= 1

    def put(self, sequence: list, room: int) -> None:
        self._by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[list, int] | None:
        """Take out a sequence with the least room that ``length`` tokens fit in, and tell its room."""
        node = self._leaves + length
        if not self._counts[node]:
            while node & 1 or not self._counts[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not self._counts[2 * node])
        room = node - self._leaves
        self._count(room, -1)
        return self._by_room[room].pop(), room

    def by_room(self) -> Iterator[tuple[int, list]]:
        for room, sequences in enumerate(self._by_room):
            for sequence in sequences:
                yield room, sequence


def best_fit_decreasing(pieces: list[Piece], size: int) -> OpenSequences:
    """Sequences of whole pieces, none longer than ``size``."""
    sequences = OpenSequences(size)
    for piece in sorted(pieces, key=lambda p: len(p.ids), reverse=True):
        sequence, room = sequences.take_tightest(len(piece.ids)) or ([], size)
        sequence.append(piece)
        sequences.put(sequence, room - len(piece.ids))
    return sequences


def cut_at(pieces: Iterable[Piece], lengths: Iterable[int]) -> Iterator[list[Piece]]:
    """The pieces' tokens in order as sequences of the given lengths; what these leave comes last."""
    pieces, rest = iter(pieces), None
    for length in lengths:
        sequence = []
        while length:
            rest = rest or next(pieces)
            sequence.append(rest.cut(0, length))
            length -= len(sequence[-1].ids)
            rest = rest.cut(len(sequence[-1].ids), len(rest.ids)) if len(rest.ids) > len(sequence[-1].ids) else None
        yield sequence
    left = [rest, *pieces] if rest else [*pieces]
    if left:
        yield left


def pack(documents: Iterable[tuple[int | None, np.ndarray]], size: int = SEQUENCE, block: int = BLOCK_TOKENS) -> Iterator[list[Piece]]:
    """Sequences of at most ``size`` tokens that hold every token of the (id, tokens) documents once."""
    held, total = [], 0
    for doc_id, ids in documents:
        whole = Piece(doc_id, 0, ids, len(ids))
        full = len(ids) - len(ids) % size
        for start in range(0, full, size):
            yield [whole.cut(start, start + size)]
        if full < len(ids):
            # A copy, so that a long document's tokens are not kept for its last piece.
            held.append(whole.cut(full, len(ids))._replace(ids=ids[full:].copy()))
            total += len(ids) - full
        if total >= block:
            held = yield from _pack_block(held, size)
            total = sum(len(p.ids) for p in held)
    held = yield from _pack_block(held, size)
    total = sum(len(p.ids) for p in held)
    yield from cut_at(held, [1 << bit for bit in reversed(range(size.bit_length())) if total >> bit & 1])


def _pack_block(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """Yield full sequences; return the pieces that are left, less than one sequence in all."""
    left = []
    for room, sequence in best_fit_decreasing(pieces, size).by_room():
        if room <= size * PADDED:
            yield sequence
        else:
            left += sequence
    for sequence in cut_at(left, [size] * (sum(len(p.ids) for p in left) // size)):
        if sum(len(p.ids) for p in sequence) < size:
            return sequence
        yield sequence
    return []


def _sequence_row(sequence_id: int, pieces: list[Piece], size: int) -> tuple:
    ids = np.concatenate([p.ids for p in pieces]).astype(np.int32)
    ends = np.cumsum([len(p.ids) for p in pieces]).tolist()
    if len(ids) & (len(ids) - 1):
        ids = np.pad(ids, (0, size - len(ids)), constant_values=PADDING)
    told = [
        {"doc_id": p.doc_id, "start": p.start, "length": len(p.ids), "offset": end - len(p.ids), "doc_tokens": p.doc_tokens}
        for p, end in zip(pieces, ends, strict=True)
    ]
    return sequence_id, ends[-1], ids, told


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """One row per sequence: its tokens, padded to ``size``, and the pieces of documents in it.

    ``docs`` has doc_id and text; other columns are ignored. A document's tokens are those of
    its whole text and one that ends it; a NULL text is empty. Sequences whose ``length`` is
    a power of two are not padded. Every row is a document of its own, also where ids repeat
    or are NULL. Sequence ids are unique and rise within a task. ``tokenizer_file`` is a
    byte-level tokenizer's JSON file, see ``read_tokenizer``.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer_json).encode
        documents = (
            (doc_id.as_py(), np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)))
            for batch in batches
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
        )
        first = TaskContext.get().partitionId() << 33
        rows = (_sequence_row(first + i, pieces, size) for i, pieces in enumerate(pack(documents, size)))
        return record_batches(rows, SEQUENCES_SCHEMA, size=lambda row: 4 * size)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SEQUENCES)


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for sequence_id, token_ids, pieces in zip(*(batch.column(c) for c in ("sequence_id", "token_ids", "pieces")), strict=True):
            ids = token_ids.values.to_numpy().astype("<u4")
            for p in pieces.as_py():
                own = ids[p["offset"] : p["offset"] + p["length"]]
                rows.append((p["doc_id"], p["start"], p["length"], zlib.crc32(own), p["doc_tokens"], sequence_id.as_py(), p["offset"]))
        yield from record_batches(rows, PIECES_SCHEMA, size=lambda row: 64)


def packing_report(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its tokens read back from the sequence."""
    return pack_documents(docs, tokenizer_file).mapInArrow(_read_pieces, PIECES)
