"""Quality rules, the quality classifier, licence notices and benchmark leaks."""

from __future__ import annotations

import itertools
import re

import numpy as np
from llm_texts import prose
from rankwise.llm import decontamination as D
from rankwise.llm import licenses as LI
from rankwise.llm import quality_classifier as C
from rankwise.llm import quality_rules as Q


def labelled(spark):
    """Made-up good prose and bad text: symbols after words, shouting. Unlabelled text has a fifth of bad ones too."""

    def bad_text(i):
        return re.sub(r" ", "### " if i % 2 else "!! ", prose(i, 80)).upper()

    good = [(i, prose(i, 80), 1) for i in range(1, 121)]
    bad = [(i, bad_text(i), 0) for i in range(121, 161)]
    more = [(i, prose(i, 80) if i % 5 else bad_text(i), None) for i in range(161, 400)]
    rows = spark.createDataFrame(good + bad + more, "doc_id long, text string, quality int")
    return rows.select("doc_id", "text"), rows.where("quality is not null").select("doc_id", "quality")


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(0)
    for _ in range(50):
        features, field = rng.normal(size=(6, 2)), Q.LineField(rng.normal(size=2), float(rng.random()))
        scores = features @ field.weights

        def total(labels, scores=scores, field=field):
            return sum(s for s, y in zip(scores, labels, strict=True) if y) - field.agreement * sum(a != b for a, b in itertools.pairwise(labels))

        best = max(itertools.product([False, True], repeat=6), key=total)
        assert np.isclose(total(field.decode(features)), total(best))


def test_base_counts_equal_plain_python(documents, texts):
    field = Q.LineField(np.r_[1.0, np.zeros(8)], 0.0)
    for row in Q.judge_quality(documents, field).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)} if len(words) < 5000 else None
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert inside is None or row["n_repeat_words"] == len(inside)
        assert row["kept"] == (not row["base_failed"])


def test_bad_lines_reject_a_document(spark):
    docs, labels = labelled(spark)
    field = Q.fit_line_field(docs, labels)
    kept = {r["doc_id"] for r in Q.keep_content(docs, field).collect()}
    assert set(range(1, 121)) <= kept and not kept & set(range(121, 161))


def test_classifier_on_held_out_documents(spark, no_documents):
    docs, labels = labelled(spark)
    model = C.fit_quality_model(docs, labels)
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    rows = [r for r in C.score_quality(docs, model).collect() if r["held_out"] and r["doc_id"] in truth]
    assert len(rows) > 10 and all(r["predicted"] == truth[r["doc_id"]] for r in rows)
    assert C.score_quality(no_documents, C.fit_quality_model(no_documents, labels)).count() == 0


def test_leaks_with_other_numbers_and_names(spark):
    """Made-up questions; the second text changes all slots, the third breaks their consistency."""
    item = "We buy 7 apples in Berlin, then 7 pears, while 300 people watch."
    changed = item.replace("Berlin", "Oslo").replace("7", "9").replace("300", "450")
    docs = [(1, f"{prose(1, 30)} {item} {prose(2, 10)}"), (2, f"{prose(3, 10)}\n{changed}"), (3, changed.replace("9", "8", 1)), (4, prose(4, 300)), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(10, item), (11, "short item here"), (12, None), (None, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in D.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found.keys() == {(1, 10), (2, 10)} and found[1, 10] == 0 < found[2, 10]


def test_classifier_where_every_document_has_a_label(spark):
    docs, labels = labelled(spark)
    docs = docs.join(labels.select("doc_id"), "doc_id")
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    rows = C.score_quality(docs, C.fit_quality_model(docs, labels)).collect()
    assert {r["doc_id"]: r["predicted"] for r in rows} == truth


def leaks(spark, docs: list[str], items: list[str]) -> set[tuple[int, int]]:
    """(document, item) by position."""
    docs, items = (spark.createDataFrame(list(enumerate(x)), f"{i} long, text string") for i, x in (("doc_id", docs), ("item_id", items)))
    return {(r["doc_id"], r["item_id"]) for r in D.benchmark_leaks(docs, items).collect()}


def test_leaks_with_names_at_sentence_starts_and_longer_values(spark):
    """Made-up questions."""
    apples = "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have now?"
    price = "The shop pays 950 dollars for a table and sells it to Ann for twice as much"
    docs = [
        apples.replace("Tom", "Anna"),
        f"{prose(1, 30)}\n{apples.replace('Tom', 'Mary Ann')} {prose(2, 9)}",
        apples.replace("Tom", "Anna", 1),
        price.replace("950", "1,050"),
        price.replace("950", "1,050.75").replace("Ann", "Mary Ann"),
        "This is rain. These are 3 apples.",
    ]
    assert leaks(spark, docs, [apples, price, "What is rain?"]) == {(0, 0), (1, 0), (2, 0), (3, 1), (4, 1)}


def test_leaks_made_of_numbers_and_names(spark):
    """Made-up questions: mostly slots, so only the same values count."""
    items = ["Compute 12 * 7 + 5", "Sort these: Anna 31, Bob 27, Carol 45, Dave 19, Erin 52, Frank 38, Grace 24, Heidi 61"]
    docs = [f"{prose(1, 30)}\n{items[0]} {prose(2, 9)}", f"{prose(3, 9)} {items[1]}", "Compute 13 * 8 + 6", items[1].replace("1", "2").replace("7", "8").replace("5", "6")]
    assert leaks(spark, docs, items) == {(0, 0), (1, 1)}


GPL_HEADER = """/*
 * frobnicate.c - turns rivers into stones
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright notice."""


def test_licence_notices(spark):
    docs = [(i, f"{prose(i, 40)}\n{prose(i + 500, 20)}") for i in range(100)]
    docs += [(200, f"{prose(9, 30)}\nReleased under the MIT License.\n{prose(8, 30)}"), (201, "Licensed under CC BY-NC 2.0."), (202, None), (203, "")]
    docs += [(204, GPL_HEADER), (205, f"{prose(7, 30)}\n\n{BSD_CONDITIONS}")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in LI.license_notices(docs, LI.fit_license_model(docs)).collect()}
    assert found == {(200, 1, "mit"), (201, 0, "creative_commons"), (204, 3, "gpl"), (205, 2, "bsd")}
