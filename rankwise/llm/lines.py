"""Counts of character classes, repeated lines and repeated words, for whole documents and their lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rankwise.llm import arrays as A

OTHER, INNER, SPACE, LOWER, UPPER, DIGIT, SYMBOL, SHOUT, STOP, UPPER_INNER = range(10)
CLASSES = 10

_CLASS = np.zeros(256, np.uint8)
_CLASS[0x80:0xC0] = INNER  # UTF-8 continuation bytes
_CLASS[A.WHITE_SPACE] = SPACE
_CLASS[ord("a") : ord("z") + 1] = LOWER
_CLASS[ord("A") : ord("Z") + 1] = UPPER
_CLASS[ord("0") : ord("9") + 1] = DIGIT
_CLASS[np.frombuffer(b"#*$%&|<>", np.uint8)] = SYMBOL
_CLASS[np.frombuffer(b"!", np.uint8)] = SHOUT
_CLASS[np.frombuffer(b".,;:?", np.uint8)] = STOP


@dataclass
class Lines:
    """The lines of a chunk's documents.

    bounds: each document's boundaries in lines; counts: bytes of each class by line;
    words: words by line; repeated: lines with a word that equal an earlier one of their
    document; repeat_words: by document, words inside a three-word window that occurs
    twice or more in it.
    """

    bounds: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    repeat_words: np.ndarray

    def by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1], axis=0)


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it equals an earlier one, and whether it equals any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


def read_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """Lines end at newlines; a document has at least one, which may be empty."""
    documents = len(bounds) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    # A document that begins right after another's last newline shares that start; both lines stay.
    line_bounds = np.r_[0, np.cumsum(np.diff(np.searchsorted(breaks, bounds)) + 1)]
    document = np.repeat(np.arange(documents), np.diff(line_bounds))
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    last = line_bounds[1:] - 1
    ends[last] = bounds[1:]
    sizes = np.maximum(np.r_[starts[1:], len(data)] - starts, 0)

    kind = _CLASS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    kind[accented] = UPPER_INNER
    line = np.repeat(np.arange(len(starts)), sizes)
    counts = np.bincount(line * CLASSES + kind, minlength=len(starts) * CLASSES).reshape(-1, CLASSES)

    word_starts, word_ends, word_bounds = A.word_bounds(data, bounds)
    hashes = A.SpanHashes(A.byte_symbols(data))
    words = np.bincount(line[word_starts], minlength=len(starts))
    salt = A.mix(np.arange(documents, dtype=np.uint64) + np.uint64(1))
    full = np.flatnonzero(words)
    repeated = np.zeros(len(starts), bool)
    repeated[full] = _seen_before(hashes.of(starts[full], ends[full]) ^ salt[document[full]])[0]

    repeat_words = np.zeros(documents, np.int64)
    if len(word_starts) >= 3:
        owner = np.repeat(np.arange(documents), np.diff(word_bounds))
        triples = A.SpanHashes(hashes.of(word_starts, word_ends)).of_length(3)
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        twice = inside[_seen_before(triples[inside] ^ salt[owner[inside]])[1]]
        covered = np.zeros(len(word_starts), bool)
        for shift in range(3):
            covered[twice + shift] = True
        repeat_words = np.bincount(owner[covered], minlength=documents)
    return Lines(line_bounds, counts, words, repeated, repeat_words)
