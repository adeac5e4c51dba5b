"""Group near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

1. Shingles are weighted by how often the text has them and how rare they are.
2. Improved consistent weighted sampling gives each text samples that two texts share
   with a probability equal to their weighted Jaccard similarity. As many plain samples
   ignore weights and counts, for texts that repeat the same shingles more or less often.
   Bands of samples are hashed; texts that agree in a band are candidates.
3. Candidates are verified on their whole texts, and the links joined to groups.

Copies of one text count once until the end. Small buckets compare all their texts; in a
large one every text is compared with the bucket's hubs, the texts that meet most others,
so candidates grow with the number of texts and not with its square. That joins most large
buckets to one group. Where a bucket still holds several groups, its texts are joined on
their rarest shingles: two similar texts must share one of them, so that no link between
two groups is missed, and texts that merely resemble each other are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm import arrays as A
from rankwise.sources.sinks import run_folder, write_table

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
FREQUENCY_BITS = 18
SMALL_BUCKET = 6
HUB_LINKS = 500
NEARLY = 1 - 1e-5  # leaves room for rounding where bounds are compared

_TABLE_BITS = 16
_rng = np.random.default_rng(20260102)
_r, _c = (_rng.gamma(2, 1, 1 << _TABLE_BITS).astype(np.float32) for _ in range(2))
_beta = _rng.random(1 << _TABLE_BITS, np.float32)
_log_c, _per_r = np.log(_c), 1 / _r
_PICKS, _PLAIN_PICKS = (_rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1) for _ in range(2))


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word shingles of each document as (hashes, counts, document boundaries).

    A text of fewer words is one shingle; one without words has none. Sorted by hash.
    """
    starts, ends, words = A.word_bounds(data, bounds)
    n, size = np.diff(words), np.minimum(np.diff(words), WORDS)
    count = np.where(n > 0, n - size + 1, 0)
    owner = np.repeat(np.arange(len(n)), count)
    first = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + words[:-1][owner]
    hashes = A.SpanHashes(A.word_hashes(data, starts, ends)).of(first, first + size[owner])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.r_[at, len(hashes)]), np.searchsorted(owner[at], np.arange(len(n) + 1))


@dataclass(frozen=True)
class Rarity:
    """Document frequencies by hashed shingle, in a table of fixed size, as weights from 1 to 2.

    Every document counts. Shingles that share a slot share its frequency; that noise is
    the same share of all documents at any corpus size. Weights stay within a factor of
    two, so that a group of many near-copies does not make its own shared text worthless.
    """

    weights: np.ndarray

    def log_weights(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.log(self.of(hashes, counts))

    def of(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.weights[hashes >> np.uint64(64 - FREQUENCY_BITS)] * counts


def count_rarity(docs: DataFrame) -> Rarity:
    slots, parts = 1 << FREQUENCY_BITS, 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(slots, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for _, data, bounds in A.text_chunks(batch.column("text")):
                hashes, _, _ = shingles(data, bounds)
                total += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=slots)
        pieces = [x.tobytes() for x in np.split(total, parts)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([documents] * parts, pa.int64()), pa.array(pieces)], names=["part", "documents", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for part, documents, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = totals.setdefault(part, [0, np.zeros(slots // parts, np.int64)])
                own[0] += documents
                own[1] += np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t[0] for t in totals.values()], pa.int64()), pa.array([t[1].tobytes() for t in totals.values()], pa.binary())], names=["part", "documents", "counts"])

    schema = "part int, documents long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).orderBy("part").collect()
    documents = rows[0]["documents"] if rows else 0
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows]) if rows else np.zeros(slots)
    rare = np.log((1 + documents) / (1 + np.minimum(counts, documents)))
    return Rarity((1 + rare / max(rare.max(), 1e-9)).astype(np.float32))


def weighted_samples(hashes: np.ndarray, log_weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: one row per non-empty document, one column per sample.

    A sample is the least score of all shingles; its value tells which shingle and which
    weight level won.
    """
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), len(_PICKS)), np.float32)
    log_weights = log_weights.astype(np.float32)
    for i, pick in enumerate(_PICKS):
        at = ((hashes * pick) >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)
        r, beta = _r[at], _beta[at]
        level = np.floor(log_weights * _per_r[at] + beta)
        out[:, i] = np.minimum.reduceat(_log_c[at] - r * (level - beta + 1), starts)
    return out


def plain_samples(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Like ``weighted_samples``, with every distinct shingle weighing the same."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    return np.stack([np.minimum.reduceat(hashes * pick, starts) for pick in _PLAIN_PICKS], 1)


def _signer(rarity: Rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = [None] * batch.num_rows
            for first, data, bounds in A.text_chunks(batch.column("text")):
                hashes, counts, own = shingles(data, bounds)
                if not len(hashes):
                    continue
                samples = weighted_samples(hashes, rarity.log_weights(hashes, counts), own).view(np.uint32).astype(np.uint64)
                samples = np.concatenate([samples, plain_samples(hashes, own)], 1)
                keys = np.full((len(samples), 2 * BANDS), 1, np.uint64) * np.arange(1, 2 * BANDS + 1, dtype=np.uint64)
                for row in range(ROWS):
                    keys = A.mix(keys * np.uint64(0x9E3779B97F4A7C15) + samples[:, row::ROWS])
                for i, key in zip(np.flatnonzero(np.diff(own)), A.signed(keys), strict=True):
                    bands[first + i] = key
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "copy", "bands"])

    return run


def shared_buckets(texts: DataFrame) -> DataFrame:
    """(band, doc_id, n, met) from (doc_id, bands): the buckets of several texts.

    n is the bucket's size; met adds up the sizes of all buckets that a text is in.
    """
    entries = texts.select("doc_id", F.explode("bands").alias("band"))
    entries = entries.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1")
    return entries.withColumn("met", F.sum("n").over(Window.partitionBy("doc_id")))


def candidate_pairs(entries: DataFrame) -> DataFrame:
    """(hub, other, n) from ``shared_buckets``: pairs to verify, each once; n is the largest bucket they share."""
    small = entries.where(F.col("n") <= SMALL_BUCKET).groupBy("band").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"), F.max("n").alias("n"))
    small = small.select("ids", "n", F.posexplode("ids").alias("i", "hub")).select("hub", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("other"), "n")
    large = entries.where(F.col("n") > SMALL_BUCKET)
    hubs = large.groupBy("band").agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("a"), F.min("doc_id").alias("b"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("c"))
    star = large.join(hubs, "band").select(F.explode(F.array_distinct(F.array("a", "b", "c"))).alias("hub"), F.col("doc_id").alias("other"), "n").where("hub != other")
    return small.unionByName(star).groupBy("hub", "other").agg(F.max("n").alias("n"))


def _verifier(rarity: Rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, known = None, None
        for batch in batches:
            hubs, others, links = batch.column("hub").to_pylist(), batch.column("other").to_pylist(), []
            for first, data, bounds in A.text_chunks(batch.column("text")):
                hashes, counts, own = shingles(data, bounds)
                weights = rarity.of(hashes, counts)
                for i in range(len(own) - 1):
                    row, part = first + i, slice(own[i], own[i + 1])
                    if others[row] is None:
                        hub, known = hubs[row], (hashes[part], weights[part])
                        continue
                    assert hub == hubs[row]
                    at = np.minimum(np.searchsorted(known[0], hashes[part]), len(known[0]) - 1)
                    same = known[0][at] == hashes[part]
                    shared = np.minimum(known[1][at], weights[part])[same].sum()
                    weighted = shared / (known[1].sum() + weights[part].sum() - shared)
                    plain = same.sum() / (len(known[0]) + len(same) - same.sum())
                    if max(weighted, plain) >= SIMILARITY:
                        links.append((hub, others[row]))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*links, strict=True) if links else ([], []))], names=["a", "b"])

    return run


def verified_links(docs: DataFrame, pairs: DataFrame, rarity: Rarity) -> DataFrame:
    """(a, b): the pairs of at least the wanted similarity.

    A hub's text is sent once per slice of its partners, which come one after another.
    """
    pairs = pairs.withColumn("slice", F.pmod(F.xxhash64("other"), F.ceil(F.col("n") / HUB_LINKS)))
    texts = docs.select("doc_id", "text")
    others = pairs.join(texts, pairs["other"] == texts["doc_id"]).select("hub", "slice", "other", "text")
    hubs = pairs.select("hub", "slice").distinct().join(texts, F.col("hub") == texts["doc_id"]).select("hub", "slice", F.lit(None).cast("long").alias("other"), "text")
    rows = hubs.unionByName(others).repartition("hub", "slice").sortWithinPartitions("hub", "slice", F.col("other").asc_nulls_first())
    return rows.mapInArrow(_verifier(rarity), "a long, b long")


def unsettled_texts(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, group): the texts of large buckets that hold several groups."""
    by_band = Window.partitionBy("band")
    large = entries.where(F.col("n") > SMALL_BUCKET).join(groups, "doc_id", "left").select("band", "doc_id", F.coalesce("group", "doc_id").alias("group"))
    several = F.min("group").over(by_band) != F.max("group").over(by_band)
    return large.withColumn("several", several).where("several").select("doc_id", "group").distinct()


def _rarest_shingles(rarity: Rarity, order: Rarity):
    """Rows of the rarest shingles of each text, as many as a similar text may lack, and one more.

    ``rest`` is the weight of a shingle and of all that are more frequent, ``total`` that of
    the whole text; ``n_rest`` and ``n_total`` count distinct shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, groups = (batch.column(c).to_numpy() for c in ("doc_id", "group"))
            for first, data, bounds in A.text_chunks(batch.column("text")):
                hashes, counts, own = shingles(data, bounds)
                owner = np.repeat(np.arange(len(own) - 1), np.diff(own))
                rank = np.lexsort((hashes, -order.of(hashes, np.ones(len(hashes), np.float32)), owner))
                hashes, weights = hashes[rank], rarity.of(hashes, counts).astype(np.float64)[rank]
                total, n_total = np.bincount(owner, weights, len(own) - 1)[owner], np.diff(own)[owner]
                n_rest = own[1:][owner] - np.arange(len(hashes))
                rest = np.r_[np.cumsum(weights[::-1])[::-1], 0.0]
                rest = rest[:-1] - rest[own[1:][owner]]
                kept = (rest >= NEARLY * SIMILARITY * total) | (n_rest >= NEARLY * SIMILARITY * n_total)
                columns = (A.signed(hashes), ids[first + owner], groups[first + owner], rest, total, n_rest.astype(np.int32), n_total.astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], names=["shingle", "doc_id", "group", "rest", "total", "n_rest", "n_total"])

    return run


def overlooked_pairs(texts: DataFrame, rarity: Rarity) -> DataFrame:
    """(hub, other, n) from (doc_id, group, text): all pairs of different groups that may be similar.

    What two texts share cannot exceed what either has from their rarest common shingle on.
    Pairs for which that is too little are never formed. The texts of a shingle's largest
    group are only compared with those of its other groups. n is the hub's number of pairs.
    """
    schema = "shingle long, doc_id long, group long, rest double, total double, n_rest int, n_total int"
    by_shingle = Window.partitionBy("shingle")
    rare = texts.select("doc_id", "group", "text").mapInArrow(_rarest_shingles(rarity, count_rarity(texts)), schema)
    several = F.min("group").over(by_shingle) != F.max("group").over(by_shingle)
    rare = rare.withColumn("main", F.mode("group").over(by_shingle)).withColumn("several", several).where("several")
    needed = NEARLY * SIMILARITY / (1 + SIMILARITY)
    enough = F.expr(f"least(x.rest, y.rest) >= {needed} * (x.total + y.total) or least(x.n_rest, y.n_rest) >= {needed} * (x.n_total + y.n_total)")
    pairs = rare.alias("x").join(rare.alias("y"), F.expr("x.shingle = y.shingle and x.group != x.main and x.group != y.group") & enough)
    pairs = pairs.select(F.greatest("x.doc_id", "y.doc_id").alias("hub"), F.least("x.doc_id", "y.doc_id").alias("other")).distinct()
    return pairs.withColumn("n", F.count("*").over(Window.partitionBy("hub")))


def connected_groups(links: DataFrame) -> DataFrame:
    """(doc_id, group): each linked document with the smallest id of its connected component.

    Every round links each document's neighbours to the smallest of them, first the larger
    ones, then the smaller ones; a logarithmic number of rounds leaves one star a group.
    Each round is stored, so that a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "groups")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        edges = write_table(smaller.where("a != b").distinct(), f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group"))
        state, step = now, step + 1


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group, n_links): each document's group of near-duplicates, named by its smallest id.

    Texts are linked when their word shingles (five words, ASCII white space between them)
    have a Jaccard similarity of 0.8 or more, weighted by TF-IDF or plain; a group is what
    links connect. n_links counts the different texts that a text was compared with and
    found similar to: all in small buckets, representatives in large ones. Copies of a text
    share its group and links.

    Texts without words are in no group but their own. Rows that repeat an id are one
    document with the group of one of its texts, the same in every run; a NULL id is left
    out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    rarity = count_rarity(docs)
    signed = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("copy")).mapInArrow(_signer(rarity), "doc_id long, copy string, bands array<long>")
    signed = write_table(signed, run_folder(docs.sparkSession, "signatures"))
    texts = signed.where("bands is not null").groupBy("copy").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("copy", "first.*")
    entries = write_table(shared_buckets(texts), run_folder(docs.sparkSession, "buckets"))
    links = write_table(verified_links(docs, candidate_pairs(entries), rarity), run_folder(docs.sparkSession, "links"))
    groups = connected_groups(links)
    unsettled = write_table(docs.join(unsettled_texts(entries, groups), "doc_id"), run_folder(docs.sparkSession, "unsettled"))
    missed = write_table(verified_links(unsettled, overlooked_pairs(unsettled, rarity), rarity), run_folder(docs.sparkSession, "links"))
    if not missed.isEmpty():
        links = links.unionByName(missed)
        groups = connected_groups(groups.select(F.col("doc_id").alias("a"), F.col("group").alias("b")).unionByName(missed))
    counts = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n_links"))
    by_text = texts.select("copy", "doc_id").join(groups, "doc_id", "left").join(counts, "doc_id", "left").select("copy", F.coalesce("group", "doc_id").alias("group"), "n_links")
    members = signed.groupBy("doc_id").agg(F.min(F.when(F.col("bands").isNotNull(), F.col("copy"))).alias("copy"))
    return members.join(by_text, "copy", "left").select("doc_id", F.coalesce("group", "doc_id").alias("group"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
