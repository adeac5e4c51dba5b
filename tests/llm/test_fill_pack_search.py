"""Fill-in-the-middle texts, packed sequences and ranked search, each against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm_texts import prose
from pyspark.sql import functions as F
from rankwise.llm import fill_in_middle as FM
from rankwise.llm import lexical_search as LS
from rankwise.llm import packing as P
from rankwise.llm.tokens import ByteEncoder, read_tokenizer
from tokenizers import Tokenizer


def frame(spark, rows):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, rank int").repartition(3)


def test_skip_list_finds_every_rank():
    for text in ("", "a", "\n\n", "".join(f"{'é' * (i % 7)}{i}\n" for i in range(5000)) + "end"):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        ends = np.cumsum([0, *map(len, lines)])
        found = FM.LineSkipList(text)
        assert found.lines == len(lines)
        assert [found.characters(rank) for rank in range(0, len(lines) + 1)] == ends.tolist()


def test_fill_in_middle_equals_plain_cuts(spark, texts):
    # Made-up texts, one of which imitates a mark.
    rows = [*texts.items(), *((100 + i, f"{prose(i, 9)}\n" * (i % 5) + "last 🙂") for i in range(60)), (7, ""), (None, "a\nb\n"), (200, "has <S> inside\nx")]
    forms = Counter()
    found = FM.fill_in_middle(frame(spark, rows)).withColumn("restored", FM.restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted((r["doc_id"] or -1, r["restored"]) for r in found) == sorted((i or -1, t or "") for i, t in rows)
    for r in found:
        lines = re.findall(r"[^\n]*\n|[^\n]+", r["restored"])
        h = [int(hashlib.sha256(f"7:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        spm, psm = f"<S>{suffix}<P>{prefix}<M>{middle}", f"<P>{prefix}<S>{suffix}<M>{middle}"
        plain = not r["restored"] or "<S>" in r["restored"]
        expected = ("plain", None, None, r["restored"]) if plain else ("spm" if h[3] % 100 < 50 else "psm", len(prefix), len(middle), spm if h[3] % 100 < 50 else psm)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == (len(lines), *expected)
        forms[r["form"]] += 1
    assert len(forms) == 3
    assert {r["form"] for r in FM.fill_in_middle(frame(spark, rows), share=0).collect()} == {"plain"}


def test_encoder_equals_the_tokenizer():
    tokenizer_json = read_tokenizer()
    encoder, tokenizer = ByteEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    odd = ["", "a<|endoftext|> b", "it's IT'S  x  \n\n y\t", "\x1c!\x85 ?", "é̀🙂" * 50, "z" * 5000, " " * 3_000_001 + "x", prose(1, 3000)]
    for text in odd:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError):
        ByteEncoder(tokenizer_json.replace('"type":"ByteLevel"', '"type":"Whitespace"').replace('"type": "ByteLevel"', '"type": "Whitespace"'))


def test_open_sequences_give_the_tightest():
    rng, held, tree = random.Random(5), [], P.OpenSequences(100)
    for _ in range(3000):
        if rng.random() < 0.55:
            held.append(rng.randint(0, 100))
            tree.put([], held[-1])
        else:
            length = rng.randint(1, 100)
            best = min((room for room in held if room >= length), default=None)
            found = tree.take_tightest(length)
            assert (found and found[1]) == best
            if best is not None:
                held.remove(best)


@pytest.mark.parametrize("sizes", [[], [1], [64], [600] * 9, [64 * 5 + 1] * 7, list(range(1, 300))])
def test_packing_holds_every_token_once(sizes):
    documents = [(i, np.arange(n, dtype=np.uint32)) for i, n in enumerate(sizes)]
    sequences = list(P.pack(documents, size=64, block=500))
    own = defaultdict(list)
    for sequence in sequences:
        for piece in sequence:
            assert piece.doc_tokens == sizes[piece.doc_id]
            assert piece.ids.tolist() == list(range(piece.start, piece.start + len(piece.ids)))
            own[piece.doc_id] += piece.ids.tolist()
    assert {i: sorted(ids) for i, ids in own.items()} == {i: list(range(n)) for i, n in enumerate(sizes)}
    lengths = [sum(len(p.ids) for p in s) for s in sequences]
    assert all(0 < n <= 64 for n in lengths)
    assert sum(64 - n for n in lengths if n & (n - 1)) <= len(lengths)


def test_packed_documents_read_back(spark, texts):
    rows = [*texts.items(), (1, prose(9, 3)), (None, "no id"), (None, "no id")]
    docs, tokenizer = frame(spark, rows), Tokenizer.from_str(read_tokenizer())
    parts = defaultdict(list)
    for s in P.pack_documents(docs).collect():
        assert len(s["token_ids"]) == (s["length"] if s["length"].bit_count() == 1 else 1024)
        assert [p["offset"] for p in s["pieces"]] == np.cumsum([0, *(p["length"] for p in s["pieces"])])[:-1].tolist()
        assert sum(p["length"] for p in s["pieces"]) == s["length"]
        for p in s["pieces"]:
            parts[p["doc_id"], p["doc_tokens"]].append((p["start"], s["token_ids"][p["offset"] : p["offset"] + p["length"]]))
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(parts[i, len(ids)])
        copies = rows.count((i, text))
        assert [t for start, piece in own[::copies] for t in piece] == ids or copies > 1
    told = P.packing_report(docs).collect()
    assert sum(r["length"] for r in told) == sum(len(ids) for own in parts.values() for _, ids in own)
    pieces = {(i, start): zlib.crc32(np.array(ids, "<u4")) for (i, _), own in parts.items() for start, ids in own if i not in (1, None)}
    assert {(r["doc_id"], r["start"]): r["ids_crc32"] for r in told if r["doc_id"] not in (1, None)} == pieces
    assert P.packing_report(docs.where("false")).count() == 0


def plain_ranks(rows, queries, top):
    """Every score by the formula, in whole numbers."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(words(t))) for i, t in rows]
    total, n = sum(c.total() for _, c in counts), sum(bool(c) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    ranks = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 100 - 25 + 25 * c.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text) if c[t])
            scores.append((-score, i is None, i))
        ranks += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1) if score]
    return ranks


def test_search_equals_scoring_everything(spark, texts, monkeypatch):
    monkeypatch.setattr(LS, "QUERY_TERMS", 120)
    rng = random.Random(3)
    rows = [*texts.items(), *((100 + i, prose(i % 150, rng.choice([3, 40, 200]))) for i in range(400)), (None, "Äpfel RIVER äpfel"), (5, "a quiet garden"), (300, "x-1 X_1 x1")]
    queries = [(1, prose(3, 30)), (2, "river RIVER rivers Äpfel"), (3, None), (4, "..."), (5, "nowhere"), (6, prose(2, 120)), (7, "x 1"), (8, "quiet"), (1, prose(3, 30))]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, score int")
    found = LS.rank_documents(frame(spark, rows), benchmark)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranks(rows, dict(queries).items(), 20))
    assert LS.rank_documents(frame(spark, rows).where("false"), benchmark).count() == 0
    assert LS.rank_documents(frame(spark, rows), benchmark.where("false")).count() == 0


def test_few_documents_are_scored_exactly(spark):
    """The bounds exclude most documents: the second search scores little more than the best ones."""
    rows = [(i, prose(i, 150) + f" mark{i % 40}") for i in range(2000)]
    counts = [Counter(LS.terms(t.encode())) for _, t in rows]
    corpus = LS.Corpus(len(rows), sum(c.total() for c in counts))
    queries = LS.query_block([LS.terms(b"mark7 river stone")], Counter(t for c in counts for t in c), corpus)
    exact = LS.exact_scores(queries, [t.encode() for _, t in rows])[0]
    bounds = dict.fromkeys(range(len(rows)), 0)
    for doc_ids, *block in LS._blocks(iter(LS._build(iter([frame(spark, rows).select("doc_id", F.col("text").cast("binary").alias("text")).toArrow().combine_chunks().to_batches()[0]])))):
        bounds |= dict(zip(doc_ids, LS.upper_bounds(queries, *block)[0].tolist(), strict=True))
    assert all(bounds[i] >= exact[i] for i, _ in rows)
    assert sum(b >= np.sort(exact)[-20] for b in bounds.values()) < 100
