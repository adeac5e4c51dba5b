"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units and names turn into typed placeholders. Windows of
a benchmark item's template are looked up among those of all documents by hash. A hit
counts when its slots are consistent: the same value in the item stands for the same value
in the document, and different values for different ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm import arrays as A

WINDOW = 13
BLOCK_CHARS = 16_000_000
FILTER_BITS = 20

#: Units of measure that may follow a number.
UNITS = "mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks years kmh mph w kw kwh v c f usd eur dollars euros cents percent".split()

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_STOP = np.zeros(256, bool)
_STOP[np.frombuffer(b".!?:\n", np.uint8)] = True
_DECIMAL, _NAME_GAP = np.zeros((2, 256), bool)
_DECIMAL[np.frombuffer(b".,'", np.uint8)] = True
_NAME_GAP[np.frombuffer(b" -'", np.uint8)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NUMBER, _UNIT, _NAME = np.array([11, 12, 13], np.uint64)


def _plain_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = A.word_bounds(data, np.array([0, len(data)]))
    return np.sort(A.word_hashes(data, starts, ends))


_UNIT_HASHES = _plain_hashes(UNITS)


@dataclass
class Words:
    """The words of a chunk: byte positions, hashes in lower case, whether they begin with a capital, document boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray
    capital: np.ndarray
    bounds: np.ndarray


def read_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words are runs of letters and digits."""
    starts, ends, words = A.word_bounds(data, bounds, _SEPARATOR)
    lower = _LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    lower[accented] += 32
    changed = lower != data
    capital = changed[starts] | (data[starts] == 0xC3) & changed[np.minimum(starts + 1, len(data) - 1)]
    return Words(starts, ends, A.word_hashes(lower, starts, ends), capital, words)


def _joined(words: Words, joined: np.ndarray) -> tuple[np.ndarray, Words]:
    """The words with each marked one joined to the word before it, and the first word of each result."""
    joined[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    at = np.flatnonzero(~joined)
    last = np.r_[at[1:], len(joined)][: len(at)]
    values = words.values[at]
    several = np.flatnonzero(last - at > 1)
    values[several] = A.SpanHashes(words.values).of(at[several], last[several])
    return at, Words(words.starts[at], words.ends[last - 1], values, words.capital[at], np.searchsorted(at, words.bounds))


@dataclass
class Template:
    """Template tokens of a chunk: byte positions, hashed tokens, their own values, which are slots, document boundaries.

    openers: which slots begin a sentence, where a capital need not mean a name.
    """

    starts: np.ndarray
    tokens: np.ndarray
    values: np.ndarray
    slots: np.ndarray
    openers: np.ndarray
    bounds: np.ndarray


#: Readings of names: whether capitalised words that begin a sentence are names, and whether names in a row are one.
READINGS = [(False, False), (False, True), (True, False), (True, True)]
#: The reading without placeholders, which comes after the others.
VERBATIM = len(READINGS)


def read_templates(data: np.ndarray, bounds: np.ndarray, new_sentence: bool = True) -> list[Template]:
    """The templates of a chunk: one for each of ``READINGS``, and the words as they are.

    Words that begin with a digit are numbers, with their separators and decimals, a unit is
    one of ``UNITS`` after a number, and a capitalised word inside a sentence is a name.
    Whether one that begins a sentence is a name, and whether "Mary Ann" is one or follows
    on another, the text does not tell, so both are read. ``new_sentence``: whether a
    document's first word begins a sentence.
    """
    words = read_words(data, bounds)
    digit = (data >= 48) & (data < 58)
    before = np.maximum(words.starts - 1, 0)
    _, words = _joined(words, digit[words.starts] & _DECIMAL[data[before]] & digit[np.maximum(before - 1, 0)])
    starts, values, previous = words.starts, words.values, np.r_[0, words.ends[:-1]][: len(words.starts)]
    number = digit[starts]
    after_number = np.r_[False, number[:-1]][: len(number)]
    unit = after_number & (_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, values), len(_UNIT_HASHES) - 1)] == values)
    stops, gaps = (np.r_[0, np.cumsum(table[data])] for table in (_STOP, ~_NAME_GAP))
    begins = stops[starts] > stops[previous]
    begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = new_sentence
    out = []
    for openers, runs in READINGS:
        name = words.capital & ~unit & (openers | ~begins)
        tokens = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
        slots, own = number | unit | name, words
        at = slice(None)
        if runs:
            at, own = _joined(words, name & np.r_[False, name[:-1]][: len(name)] & (gaps[starts] == gaps[previous]))
        out.append(Template(own.starts, tokens[at], own.values, slots[at], (name & begins)[at], own.bounds))
    none = np.zeros(len(values), bool)
    return [*out, Template(starts, values, values, none, none, words.bounds)]


class _Windows:
    """Windows of a template by size, each inside one document."""

    def __init__(self, template: Template):
        self.hashes = A.SpanHashes(template.tokens)
        self.owner = np.repeat(np.arange(len(template.bounds) - 1), np.diff(template.bounds))

    def of_length(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes by start, and whether the window lies in one document."""
        return self.hashes.of_length(size), self.owner[size - 1 :] == self.owner[: max(0, len(self.owner) - size + 1)]


@dataclass
class BenchmarkBlock:
    """Windows of some items by reading and size: sorted hashes, with item and values of each."""

    windows: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _least_same(reading: int, size: int) -> float:
    """How many tokens of a window must be the same in item and document: half of them.

    Windows with more numbers, units and names, as in arithmetic, are found verbatim only.
    Where sentence openers count as names, it is half of a full window also for shorter
    items, or "What is rain?" would be found in "This is rain".
    """
    return (WINDOW if reading != VERBATIM and READINGS[reading][0] else size) / 2


def build_block(items: pa.Table) -> BenchmarkBlock:
    """An item shorter than a window is one window."""
    ids, found = items.column("item_id").to_numpy(), {}
    for first, data, bounds in A.text_chunks(items.column("text").combine_chunks()):
        # A document may hold an item in the middle of a sentence, where its first word looks like a name.
        for reading, (usual, quoted) in enumerate(zip(read_templates(data, bounds), read_templates(data, bounds, new_sentence=False), strict=True)):
            for template in (usual, quoted):
                length, windows = np.diff(template.bounds), _Windows(template)
                same = np.r_[0, np.cumsum(~template.slots | template.openers)]
                for size in np.unique(np.minimum(length[length > 0], WINDOW)).tolist():
                    hashes, inside = windows.of_length(size)
                    start = np.flatnonzero(inside)
                    owner = windows.owner[start]
                    own = np.minimum(length[owner], WINDOW) == size
                    if template is quoted:
                        own &= (start == template.bounds[owner]) & (template.tokens[start] != usual.tokens[usual.bounds[owner]])
                    own &= same[start + size] - same[start] >= _least_same(reading, size)
                    start, owner = start[own], owner[own]
                    at = start[:, None] + np.arange(size)
                    found.setdefault((reading, size), []).append((hashes[start], ids[first + owner], np.where(template.slots[at], template.values[at], 0)))
    windows = {}
    for key, parts in found.items():
        hashes, item, values = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        if len(order):
            windows[key] = hashes[order], item[order], values[order]
    return BenchmarkBlock(windows)


def consistent(ours: np.ndarray, theirs: np.ndarray) -> bool:
    """Whether equal values in one window stand for equal values in the other, both ways."""
    pairs = set(zip(ours.tolist(), theirs.tolist(), strict=True))
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def _finder(block: BenchmarkBlock):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most windows are ruled out by some bits of their hash.
        maybe = {}
        for key, (known, _, _) in block.windows.items():
            maybe[key] = np.zeros(1 << FILTER_BITS, bool)
            maybe[key][known >> np.uint64(64 - FILTER_BITS)] = True
        for batch in batches:
            ids, hits = batch.column("doc_id").to_pylist(), {}
            for first, data, bounds in A.text_chunks(batch.column("text")):
                templates = read_templates(data, bounds)
                windows = [_Windows(t) for t in templates]
                for (reading, size), (known, item, values) in block.windows.items():
                    template = templates[reading]
                    hashes, inside = windows[reading].of_length(size)
                    start = np.flatnonzero(maybe[reading, size][hashes >> np.uint64(64 - FILTER_BITS)] & inside)
                    low, high = (np.searchsorted(known, hashes[start], side) for side in ("left", "right"))
                    for i in np.flatnonzero(low < high):
                        at = slice(start[i], start[i] + size)
                        ours, row = np.where(template.slots[at], template.values[at], 0), first + windows[reading].owner[start[i]]
                        for j in range(low[i], high[i]):
                            equal = ours == values[j]
                            same = ~template.slots[at] | template.openers[at] & equal
                            if same.sum() >= _least_same(reading, size) and consistent(ours, values[j]):
                                # Several readings may find the same window.
                                hit, place = hits.setdefault((row, int(item[j])), {}), (first, template.starts[start[i]])
                                hit[place] = hit.get(place, True) and bool((~equal).any())
            rows = [(ids[row], i, len(hit), sum(hit.values())) for (row, i), hit in hits.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else [()] * 4)], names=["doc_id", "item_id", "n_windows", "n_changed"])

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_windows, n_changed): documents that hold 13 words of a benchmark item in a row.

    n_windows counts the matching windows, n_changed those whose slots hold other values.
    Items of fewer words must occur whole. Numbers, units and names may differ where at least
    half of the words are the same. The benchmark is worked through in blocks of
    bounded size, each against all documents.

    NULL texts match nothing; items without an id are left out, and documents without one
    are reported under NULL. Repeated documents or items are reported once per pair of ids.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = chars // BLOCK_CHARS + 1, None
    for i in range(blocks):
        block = build_block(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow())
        part = docs.select("doc_id", "text").mapInArrow(_finder(block), "doc_id long, item_id long, n_windows long, n_changed long")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.sum("n_windows").alias("n_windows"), F.sum("n_changed").alias("n_changed"))
