"""Remove word passages that documents with smaller ids already contain, with suffix automata.

A suffix automaton accepts every substring of its reference passages. Streaming a
document through it gives the matching statistics: at each word, the length of the
longest passage ending there that the references contain. Wherever that length reaches
the threshold, the words of the match are covered.

Passages that can match at all share a key, so each automaton holds the references of
one key, in the task that owns it, and documents reach it in order of id. A task has one
automaton at a time. Sending every automaton to every task instead would compare all
documents with all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm import arrays as A
from rankwise.llm.passages import Windows, repeated_spans

GRAM_WORDS = 5


class SuffixAutomaton:
    """All substrings of the added word sequences."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the strings that reach ``target`` through ``state``, cloned where it holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                last = self._split(last, word, target)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[bytes], least: int) -> list[int]:
        """Ends of the positions at which a known passage of ``least`` or more words ends."""
        found, state, size = [], 0, 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            if size >= least:
                found.append(i)
        return found


def _automaton_matcher(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, waiting = SuffixAutomaton(), []
        current = None
        for batch in batches:
            out = []
            for key, doc, start, n, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if piece is None:
                    out.append((doc, start, start + n))
                    continue
                if current is None or key != current[0]:  # nothing else matches the passages of the last key
                    automaton, waiting = SuffixAutomaton(), []
                elif doc != current[1]:  # a document is no source for itself
                    for words in waiting:
                        automaton.add(words)
                    waiting = []
                current = key, doc
                words = piece.split(b" ")
                ends = automaton.matches(words, length)
                out += [(doc, start + end - length, start + end) for end in ends]
                if len(ends) < n:
                    waiting.append(words)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else [()] * 3, (pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["doc_id", "start", "end"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, removed, total = batch.column("doc_id"), [], [], []
        spans = batch.column("spans").to_pylist()
        for first, data, bounds in A.text_chunks(batch.column("text")):
            starts, ends, words = A.word_bounds(data, bounds)
            raw = data.tobytes()
            for i in range(len(bounds) - 1):
                a, b = int(words[i]), int(words[i + 1])
                total.append(b - a)
                found = [(s["start"], min(s["end"], b - a)) for s in spans[first + i] or []]
                if not found:
                    texts.append(raw[bounds[i] : bounds[i + 1]].decode())
                    removed.append(0)
                    continue
                gone = list(zip(*A.merged_spans(*np.array(found, np.int64).T), strict=True))
                at, kept = int(bounds[i]), []
                for s, e in gone:  # the white space after a removed passage goes with it
                    kept.append(raw[at : starts[a + s]])
                    at = int(starts[a + e]) if a + e < b else int(bounds[i + 1])
                texts.append(b"".join([*kept, raw[at : bounds[i + 1]]]).decode())
                removed.append(int(sum(e - s for s, e in gone)))
        yield pa.RecordBatch.from_arrays([ids, batch.column("carried"), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], names=["doc_id", "carried", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, length: int = 13, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each text without passages of earlier documents.

    Words are runs without ASCII white space, compared unchanged. A word goes if it lies
    in ``length`` consecutive words that also occur in a document with a smaller id; all
    passages are judged on the input, and a document never matches itself.

    A NULL text becomes empty; documents without an id are kept whole and are no source
    for others. Rows that repeat an id with the same text get the same result. Of the
    other columns, those named in ``carry`` are returned too.
    """
    windows = Windows("words", length, min(GRAM_WORDS, length), within=False)
    carried = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    docs = docs.select("doc_id", "text", carried.alias("carried"))
    cut = repeated_spans(docs, windows, _automaton_matcher(length)).mapInArrow(_cut, f"doc_id long, carried {docs.schema['carried'].dataType.simpleString()}, text string, n_words long, n_removed long")
    return cut.select("doc_id", "text", "n_words", "n_removed", *[F.col("carried")[c].alias(c) for c in carry])


def repeated_passage_report(docs: DataFrame, length: int = 13) -> DataFrame:
    """Per document: words, words removed and the digest of the kept words, joined by one space."""
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs, length).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
