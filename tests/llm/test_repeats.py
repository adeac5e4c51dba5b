"""Repeated bytes, passages and near-duplicates against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from llm_texts import prose
from rankwise.llm import near_duplicates as N
from rankwise.llm import passages, suffix_arrays, suffix_automata
from rankwise.llm.suffix_arrays import SuffixFamily, repeated_byte_report
from rankwise.llm.suffix_automata import SuffixAutomaton, remove_repeated_passages, repeated_passage_report


def test_bytes_equal_brute_force(documents, texts):
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_byte_report(documents).collect()}
    seen: set[bytes] = set()
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((gone & ~np.r_[False, gone][:-1]).sum()) if len(gone) else 0
        assert found[doc] == (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()), doc


def test_a_row_given_twice_keeps_its_text(documents):
    once = {tuple(r) for r in repeated_byte_report(documents).collect()}
    twice = repeated_byte_report(documents.unionByName(documents)).collect()
    assert len(twice) == 2 * len(once) and {tuple(r) for r in twice} == once


def test_passages_equal_brute_force(documents, texts):
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_passage_report(documents).collect()}
    seen: set[tuple] = set()
    for doc, text in sorted(texts.items()):
        words, windows = (text or "").encode().split(), set()
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            windows.add(tuple(words[i : i + 13]))
            if tuple(words[i : i + 13]) in seen:
                gone[i : i + 13] = [True] * 13
        seen |= windows
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert found[doc] == (len(words), sum(gone), hashlib.sha256(kept).hexdigest()), doc


def test_carried_columns_and_empty_tables(documents, no_documents):
    cut = remove_repeated_passages(documents, carry=["lang", "spans"])
    assert cut.columns == ["doc_id", "text", "n_words", "n_removed", "lang", "spans"]
    assert {(r["lang"], r["spans"]) for r in cut.collect()} == {("en", "x")}
    for report in (repeated_byte_report, repeated_passage_report, N.near_duplicate_groups):
        assert report(no_documents).count() == 0


def test_suffix_levels_grow_geometrically():
    family, rng, seen = SuffixFamily(3), np.random.default_rng(0), set()
    for _ in range(30):
        batch = rng.integers(97, 102, (20, 3), dtype=np.uint8).view("S3").ravel()
        expected = []
        for suffix in batch.tolist():
            expected.append(suffix in seen)
            seen.add(suffix)
        assert family.add(batch).tolist() == expected
        sizes = [len(level) for level in family.levels]
        assert all(a > 2 * b for a, b in zip(sizes, sizes[1:], strict=False))


def test_automaton_gives_matching_statistics():
    rng, known, automaton = np.random.default_rng(1), [], SuffixAutomaton()
    for _ in range(20):
        known.append([bytes([c]) for c in rng.integers(97, 100, 12, dtype=np.uint8)])
        automaton.add(known[-1])
    text = [bytes([c]) for c in rng.integers(97, 100, 300, dtype=np.uint8)]
    passages = {tuple(k[i : i + 6]) for k in known for i in range(7)}
    assert automaton.matches(text, 6) == [i for i in range(6, 301) if tuple(text[i - 6 : i]) in passages]


@pytest.mark.parametrize(("module", "index", "matcher"), [(suffix_arrays, "SuffixFamily", "_suffix_matcher"), (suffix_automata, "SuffixAutomaton", "_automaton_matcher")])
def test_matchers_forget_finished_keys(monkeypatch, module, index, matcher):
    """Each key has a passage in three documents; the index never holds more than those of a few keys."""
    sizes = []

    class Watched(getattr(module, index)):
        def add(self, passages):
            found = super().add(passages)
            sizes.append(sum(map(len, self.levels)) if hasattr(self, "levels") else len(self.length))
            return found

    monkeypatch.setattr(module, index, Watched)
    rows = [(key, doc, 0, 1, f"{key:04d} a b".encode()) for key in range(500) for doc in range(3)]
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("piece", pa.binary())])
    batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows[i : i + 10]], schema) for i in range(0, len(rows), 10)]
    length = 8 if module is suffix_arrays else 3
    found = [r for b in getattr(module, matcher)(length)(iter(batches)) for r in b.to_pylist()]
    assert [r["doc_id"] for r in found] == [1, 2] * 500
    assert max(sizes) < 20


@pytest.mark.parametrize("unit", ["bytes", "words"])
def test_repeated_runs_travel_without_a_key(spark, monkeypatch, unit):
    """Only runs whose text is still to be compared need their key; the spans tell how many have one."""

    def pieces(_):
        def run(batches):
            for batch in batches:
                rows = [(0, doc, sum(r["key"] is not None for r in runs or []), len(runs or []), b"") for doc, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "runs")), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)], names=["key", "doc_id", "start", "n", "piece"])

        return run

    def counts(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "start", "n")], names=["doc_id", "start", "end"])

    monkeypatch.setattr(passages, "_pieces", pieces)
    docs = spark.createDataFrame([(1, prose(1, 300)), (2, prose(1, 300))], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"][0] for r in passages.repeated_spans(docs, passages.Windows(unit, 13, 5, False), counts).collect()}
    assert found[2]["start"] == 0 < found[2]["end"]


@pytest.mark.parametrize("within", [False, True])
def test_runs_without_a_partner_are_not_moved(spark, within):
    """Only keys that occur again are looked at closely, whether in another document or in the same one."""
    own = [" ".join(f"w{doc}x{i}" for i in range(60)) for doc in range(4)]
    docs = spark.createDataFrame([(0, own[0]), (1, own[1]), (2, f"{own[2]} {own[0]}"), (3, f"{own[3]} {own[3]}")], "doc_id long, text string")
    windows = passages.Windows("words", 13, 5, within)
    found = {r["doc_id"] for r in passages.shared_keys(docs.repartition(4, "doc_id"), windows).collect()}
    assert {0, 2} <= found and 1 not in found and (3 in found or not within)


def test_near_duplicates_are_grouped(documents):
    groups = {r["doc_id"]: r["group"] for r in N.near_duplicate_groups(documents).collect()}
    assert groups == {i: 1 if i <= 3 else i for i in range(1, 13)}


def test_texts_that_repeat_their_body_are_near_duplicates(spark):
    """Every second text has the one before it three times: nearly the same shingles, in other numbers."""
    docs = spark.createDataFrame([(i, " ".join([prose(i // 2, 120)] * (1 + i % 2 * 2))) for i in range(40)], "doc_id long, text string")
    assert {r["doc_id"]: r["group"] for r in N.near_duplicate_groups(docs).collect()} == {i: i - i % 2 for i in range(40)}


def edited_texts(n: int) -> dict[int, str]:
    """Made-up families of ten texts, each with some words of the family's text replaced, some with a repeated end."""
    texts = {}
    for i in range(n):
        words = prose(i // 10, 160).split()
        for k in range(i % 5):
            words[(11 * i + 17 * k) % 160] = f"edit{i % 7}x{k}"
        texts[i] = " ".join(words + words[-(i % 4) * 8 :] * (i % 4 > 1))
    return texts


def similar_pairs(texts: dict[int, str], rarity: N.Rarity) -> set[tuple[int, int]]:
    """Brute force: all pairs of different texts with a weighted or plain similarity of 0.8 or more."""
    found, known = set(), {}
    for i, text in texts.items():
        data = np.frombuffer(text.encode(), np.uint8)
        hashes, counts, _ = N.shingles(data, np.array([0, len(data)]))
        known[i] = dict(zip(hashes.tolist(), rarity.of(hashes, counts).tolist(), strict=True))
    for a, x in known.items():
        for b, y in known.items():
            if a < b and texts[a] != texts[b]:
                every = x.keys() | y.keys()
                weighted = sum(min(x.get(h, 0), y.get(h, 0)) for h in every) / sum(max(x.get(h, 0), y.get(h, 0)) for h in every)
                if max(weighted, len(x.keys() & y.keys()) / len(every)) >= 0.8:
                    found.add((a, b))
    return found


def test_pairs_of_different_groups_include_all_similar_ones(spark):
    texts = edited_texts(120)
    docs = spark.createDataFrame([(i, i, t) for i, t in texts.items()], "doc_id long, group long, text string")
    rarity = N.count_rarity(docs)
    pairs = N.overlooked_pairs(docs, rarity)
    expected = similar_pairs(texts, rarity)
    assert len(expected) > 100
    assert expected <= {(r["other"], r["hub"]) for r in pairs.collect()}
    assert expected == {(min(r), max(r)) for r in N.verified_links(docs, pairs, rarity).collect() if texts[r[0]] != texts[r[1]]}


def test_groups_equal_brute_force(spark):
    texts = edited_texts(300)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    group = {i: min(j for j in texts if texts[j] == t) for i, t in texts.items()}
    for a, b in sorted(similar_pairs(texts, N.count_rarity(docs))):
        x, y = sorted((group[a], group[b]))
        group = {i: x if g == y else g for i, g in group.items()}
    assert len(set(group.values())) > 30
    assert {r["doc_id"]: r["group"] for r in N.near_duplicate_groups(docs).collect()} == group


def test_samples_agree_as_often_as_texts_are_similar():
    """Consistent weighted sampling: the share of equal samples estimates weighted Jaccard similarity."""
    rng = np.random.default_rng(3)
    hashes = np.sort(rng.integers(0, 1 << 63, 4000, dtype=np.uint64) * np.uint64(2))
    a, b = rng.uniform(1, 2, 4000), rng.uniform(1, 2, 4000)
    samples = N.weighted_samples(np.r_[hashes, hashes], np.log(np.r_[a, b]), np.array([0, 4000, 8000]))
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((samples[0] == samples[1]).mean() - expected) < 0.2


def test_chains_of_links_are_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 20)] + [(3, 30), (30, 2), (7, 7)], "a long, b long")
    groups = {r["doc_id"]: r["group"] for r in N.connected_groups(links).collect()}
    assert {d: groups.get(d, d) for d in (2, 3, 30, 10, 15, 20)} == {2: 2, 3: 2, 30: 2, 10: 10, 15: 10, 20: 10}
