"""Find licence notices in documents with a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of a paragraph,
or unknown. How sure it must be is calibrated on paragraphs it has not seen; a comparison
with the family's notices then confirms or rejects what it names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm import arrays as A
from rankwise.llm.decontamination import Words, read_words

FEATURE_BITS = 16
CONFIRMED_SHARE = 0.6

#: Usual short notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "creative_commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
FAMILIES = [*NOTICES]


def _paragraph_words(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's words with each paragraph's boundaries among them, and its document and number there."""
    words = read_words(data, bounds)
    cuts = np.union1d(bounds[:-1], np.flatnonzero(data == 10) + 1)
    cuts = cuts[cuts < len(data)]
    document = np.searchsorted(bounds, cuts, "right") - 1
    number = np.arange(len(cuts)) - np.searchsorted(document, document)
    return words, np.r_[np.searchsorted(words.starts, cuts), len(words.starts)], document, number


def _features(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs with the paragraph of each; pairs stay inside a paragraph."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    joined = A.mix(values[pairs] * np.uint64(3) + values[pairs + 1]) if len(pairs) else values[:0]
    hashed = np.concatenate([values, joined]) >> np.uint64(64 - FEATURE_BITS)
    return hashed.astype(np.int64), np.concatenate([owner, owner[pairs]])


@dataclass(frozen=True)
class LicenseModel:
    """weights: by feature and class, the last class being unknown; certainty: least probability of a family."""

    weights: np.ndarray
    certainty: float

    def probabilities(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        feature, owner = _features(values, bounds)
        count, total = len(bounds) - 1, np.maximum(np.bincount(owner, minlength=len(bounds) - 1), 1)
        scores = np.stack([np.bincount(owner, w[feature], count) for w in self.weights.T], 1) / np.sqrt(total)[:, None]
        scores = np.exp(scores - scores.max(1, keepdims=True, initial=0))
        return scores / scores.sum(1, keepdims=True)


def _notice_words() -> list[list[set[int]]]:
    out = []
    for notices in NOTICES.values():
        data = [np.frombuffer(n.encode(), np.uint8) for n in notices]
        out.append([set(read_words(d, np.array([0, len(d)])).values.tolist()) for d in data])
    return out


def _similar(words: set[int], notices: list[set[int]]) -> float:
    """The largest share of a notice's words that the paragraph has."""
    return max(len(words & n) / len(n) for n in notices)


def fit_license_model(docs: DataFrame, sample: int = 300, steps: int = 150, seed: int = 5) -> LicenseModel:
    """Fit on the notices, with words left out or added at random, and on paragraphs of ``sample`` documents.

    The documents, picked by a hash of their id, stand for unknown text, except for their
    paragraphs that resemble a notice. A fifth of them calibrates the certainty: no more
    than one unknown paragraph in a thousand may reach it.
    """
    rng, known = np.random.default_rng(seed), _notice_words()
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").toArrow().column("text").combine_chunks()
    unknown = []
    for _, data, bounds in A.text_chunks(texts):
        words, cuts, _, _ = _paragraph_words(data, bounds)
        unknown += [words.values[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a]
    unknown = [p for p in unknown if max(_similar(set(p.tolist()), n) for n in known) < CONFIRMED_SHARE]
    filler = np.concatenate([*unknown, np.arange(1, 1000, dtype=np.uint64)])
    paragraphs, labels = [], []
    for family, notices in enumerate(NOTICES.values()):
        for notice in notices:
            data = np.frombuffer(notice.encode(), np.uint8)
            words = read_words(data, np.array([0, len(data)])).values
            for _ in range(40):
                some = words[rng.random(len(words)) > 0.1 * rng.random()]
                paragraphs.append(np.concatenate([some, rng.choice(filler, rng.integers(0, 4))]))
                labels.append(family)
    held, train = unknown[::5], [p for i, p in enumerate(unknown) if i % 5]
    paragraphs += train
    labels = np.array(labels + [len(FAMILIES)] * len(train))
    bounds = np.r_[0, np.cumsum([len(p) for p in paragraphs])]
    feature, owner = _features(np.concatenate(paragraphs), bounds)
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(labels)), 1))
    # Classes weigh the same, however many paragraphs each has.
    balance = (1 / np.bincount(labels, minlength=len(FAMILIES) + 1).clip(1))[labels]
    used, feature = np.unique(feature, return_inverse=True)
    weights, squares = np.zeros((len(used), len(FAMILIES) + 1)), np.full((len(used), len(FAMILIES) + 1), 1e-8)
    target = np.eye(len(FAMILIES) + 1)[labels]
    for _ in range(steps):
        scores = np.stack([np.bincount(owner, w[feature], len(labels)) for w in weights.T], 1) * scale[:, None]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        error = (scores / scores.sum(1, keepdims=True) - target) * (balance * scale)[:, None]
        gradient = np.stack([np.bincount(feature, e[owner], len(used)) for e in error.T], 1) + 1e-5 * weights
        squares += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squares)
    full = np.zeros((1 << FEATURE_BITS, len(FAMILIES) + 1))
    full[used] = weights
    model = LicenseModel(full, 0.5)
    if held:
        odds = model.probabilities(np.concatenate(held), np.r_[0, np.cumsum([len(p) for p in held])])[:, :-1].max(1)
        model = LicenseModel(full, float(np.clip(np.quantile(odds, 0.999), 0.5, 0.9)))
    return model


class NoticeSearch:
    """Finds runs of neighbouring lines that have enough of a usual notice's words."""

    def __init__(self):
        notices = [(family, words) for family, notices in enumerate(_notice_words()) for words in notices]
        self.family, self.sizes = np.array([f for f, _ in notices]), np.array([len(w) for _, w in notices])
        self.longest = max(len(n.split()) for notices in NOTICES.values() for n in notices)
        self.vocabulary = np.array(sorted(set().union(*(w for _, w in notices))), np.uint64)
        # A bit for each word of the vocabulary; the last row is for all other words.
        i = np.arange(len(self.vocabulary))
        self.bits = np.zeros((len(i) + 1, len(i) // 64 + 1), np.uint64)
        self.bits[i, i // 64] = np.uint64(1) << (i % 64).astype(np.uint64)
        self.notices = [np.bitwise_or.reduce(self.bits[np.searchsorted(self.vocabulary, np.array([*w], np.uint64))]) for _, w in notices]

    def similarity(self, bits: np.ndarray) -> np.ndarray:
        """By run and family, the largest share of a notice's words that the run has."""
        out = np.zeros((len(bits), len(FAMILIES)))
        for family, size, notice in zip(self.family, self.sizes, self.notices, strict=True):
            out[:, family] = np.maximum(out[:, family], np.bitwise_count(bits & notice).sum(1) / size)
        return out

    def runs(self, values: np.ndarray, cuts: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first line, line after the last, similarity by family) of the runs, single lines first.

        Runs stay between lines without words, and end when they are as long as the longest notice.
        """
        at = np.minimum(np.searchsorted(self.vocabulary, values), len(self.vocabulary) - 1)
        words = self.bits[np.where(self.vocabulary[at] == values, at, len(self.vocabulary))]
        first = np.flatnonzero(np.diff(cuts) > 0)
        lines = np.zeros((len(document), words.shape[1]), np.uint64)
        lines[first] = np.bitwise_or.reduceat(words, cuts[first])
        end, bits, found = first + 1, lines[first], []
        while len(first):
            similarity = self.similarity(bits)
            enough = similarity.max(1) >= CONFIRMED_SHARE
            found.append((first[enough], end[enough], similarity[enough]))
            following = np.minimum(end, len(document) - 1)
            more = (end < len(document)) & (document[following] == document[first]) & (cuts[following + 1] > cuts[following]) & (cuts[end] - cuts[first] < self.longest)
            first, end, bits = first[more], end[more] + 1, bits[more] | lines[following[more]]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def license_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, similarity): every licence notice.

    Paragraphs end at newlines and count from 0 in each document. A notice wrapped over
    several lines is reported once, at its first line. similarity is the share of a usual
    notice's words that the lines have; 0.6 confirms the family. NULL and empty texts have
    no notices; repeated documents are all reported.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch()
        for batch in batches:
            ids, out = batch.column("doc_id").to_pylist(), []
            for first, data, bounds in A.text_chunks(batch.column("text")):
                words, cuts, document, number = _paragraph_words(data, bounds)
                if not len(words.values):
                    continue
                start, end, similarity = search.runs(words.values, cuts, document)
                if not len(start):
                    continue
                length = cuts[end] - cuts[start]
                own = np.r_[0, np.cumsum(length)]
                odds = model.probabilities(words.values[np.arange(own[-1]) + np.repeat(cuts[start] - own[:-1], length)], own)
                family = odds[:, :-1].argmax(1)
                each = np.arange(len(start))
                odds, similarity, unknown = odds[each, family], similarity[each, family], odds[:, -1]
                sure = np.flatnonzero((odds > unknown) & (odds >= model.certainty) & (similarity >= CONFIRMED_SHARE))
                taken = np.zeros(len(document), bool)
                # Single lines, then the runs that have most of a notice and least besides.
                for i in sure[np.lexsort((length[sure], -similarity[sure], end[sure] - start[sure] > 1))]:
                    if not taken[start[i] : end[i]].any():
                        taken[start[i] : end[i]] = True
                        out.append((ids[first + document[start[i]]], int(number[start[i]]), FAMILIES[family[i]], float(odds[i]), float(similarity[i])))
            columns = list(zip(*out, strict=True)) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()), strict=True)], names=["doc_id", "paragraph", "family", "probability", "similarity"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, paragraph long, family string, probability double, similarity double")
