"""Rearrange documents so that a model learns to write the middle of a text from both of its sides.

Two line ends cut a document into prefix, middle and suffix. An indexable skip list finds
them: each link of its lanes carries how many lines and how many characters it passes, so
a search goes down the lanes by adding up widths and ends exactly at the rank it looks for.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.batches import record_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
EXPRESS = 16

FORMATTED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
FORMATTED_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

_LINE = re.compile(r"[^\n]*\n|[^\n]+")
_MARK = re.compile(f"{PREFIX}|{SUFFIX}|{MIDDLE}")


class LineSkipList:
    """The lines of a text under express lanes, each with a link for every 16 of the lane below.

    A link is a row of (lines passed, characters passed).
    """

    def __init__(self, text: str):
        ends = np.fromiter((line.end() for line in _LINE.finditer(text)), np.int64)
        self.lines = len(ends)
        self.lanes = [np.stack([np.ones_like(ends), np.diff(ends, prepend=0)], axis=1)]
        while len(self.lanes[-1]) > EXPRESS:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, len(below), EXPRESS)))

    def characters(self, rank: int) -> int:
        """How many characters the first ``rank`` lines have."""
        link = lines = characters = 0
        for lane in reversed(self.lanes):
            link *= EXPRESS
            while link < len(lane) and lines + lane[link, 0] <= rank:
                lines += int(lane[link, 0])
                characters += int(lane[link, 1])
                link += 1
        return characters


def rearrange(doc_id: int | None, text: str, seed: int, share: int, suffix_first: int) -> tuple:
    """One document as a row of FORMATTED; its id and the seed alone decide the cuts and the form."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    lines = LineSkipList(text)
    if not text or _MARK.search(text) or chance % 100 >= share:
        return doc_id, lines.lines, PLAIN, None, None, text
    start, end = (lines.characters(rank) for rank in sorted(h % (lines.lines + 1) for h in (first, second)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        form, output = SUFFIX_FIRST, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = PREFIX_FIRST, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return doc_id, lines.lines, form, len(prefix), len(middle), output


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """One row per document: its form, the lengths of its parts and the text to train on.

    ``docs`` has doc_id and text; other columns are ignored. ``share`` percent of the
    documents are rearranged, ``suffix_first`` percent of these with the suffix first. The
    others stay plain, as do empty texts and texts that hold one of the marks; a NULL text
    is empty. Rows are judged each on its own: copies of a row give copies of its result,
    and rows without an id all draw the same numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            rearrange(doc_id.as_py(), text.as_py() or "", seed, share, suffix_first)
            for batch in batches
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
        )
        return record_batches(rows, FORMATTED_SCHEMA, size=lambda row: len(row[-1]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FORMATTED)


def restored_text(output: Column, form: Column) -> Column:
    """The document's own text, read back from the text to train on."""
    parts = F.split(output, _MARK.pattern, -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """Digests of the texts to train on and of the documents read back from them."""
    restored = restored_text(F.col("output"), F.col("form"))
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
