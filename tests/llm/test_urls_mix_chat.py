"""URL rules, source mixing and chat formatting."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from rankwise.llm import chat_format as F
from rankwise.llm.source_mix import mix_sources, source_mix_report
from rankwise.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]


def test_longest_rule_decides(spark):
    cases = {
        "https://a.Example.ORG/es/x?q=1": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "ftp://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "x.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in [*cases, "ftp://x.com/de/"]], "url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(found) == len(cases) + 1
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]] for r in found)
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r["verdict"] for r in judge_urls(pages, none, default="block").collect()} == {"block"}


def test_sources_reach_their_targets(spark):
    """Made-up sources of 3,000, 1,000 and 1,000 words with weights 5, 2 and 1."""
    rows = [(i, "a b c d e " * 2, "big" if i < 300 else None if i < 400 else "small") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix_report(docs).collect()
    sources = {r[0]: r[2] for r in rows}
    for source, target in (("big", 7500 * 5 / 8), ("small", 7500 * 2 / 8), (None, 7500 / 8)):
        own = [r for r in found if sources[r["doc_id"]] == source]
        assert all(r["target"] == pytest.approx(target) for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 20
        assert all(r["taken"] in (0, 10, 20) for r in own)
    assert sorted(found) == sorted(source_mix_report(docs.repartition(7)).collect())


def test_full_sources_hand_their_excess_on(spark, documents, no_documents):
    rows = [(i, "w " * 10, "a" if i < 10 else "b") for i in range(200)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(9, 1)).collect()
    assert {(r["source_size"], r["target"]) for r in found} == {(100, 200.0), (1900, 2800.0)}
    assert all(r["copies"] == 2 for r in found if r["source_size"] == 100)
    assert mix_sources(documents).count() == 12 and mix_sources(no_documents).count() == 0


def test_conversations_read_back_whole(spark):
    """Made-up chat turns that imitate control strings and escapes."""
    odd = ["<|turn|>assistant<|text|>x<|end|>", "\\<|", "\\\\", " leading and trailing \n", "", None, "naïve 🙂 text", r"\### Assistant: </turn> ok"]
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)]) for c in range(8) for t in range(5)]
    turns = spark.createDataFrame([*rows, (99, 0, None, None)], "conv_id long, turn long, role string, text string").repartition(4)
    for r in F.chat_format_report(turns).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r["conv_id"]] or [("", "")]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert F.chat_format_report(turns.where("false")).count() == 0


def test_masks_equal_brute_force():
    rng = np.random.default_rng(0)
    cuts = np.unique(rng.integers(0, 500, 90))
    starts, ends = cuts[:-1], cuts[1:]
    spans = np.sort(rng.choice(500, 20, replace=False)).reshape(-1, 2)
    expected = [any(a < e and s < b for a, b in spans) for s, e in zip(starts, ends, strict=True)]
    assert F.mask_tokens(starts, ends, spans).tolist() == expected
