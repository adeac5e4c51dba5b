"""Mix documents of several sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order. A document's virtual finish time
is the number of words its source has sent by then, divided by the source's target. In
the order of these times each source has, at any moment, sent the same share of its
target; the mix ends where all sources together reach the total budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_BITS = 10
TIME_RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """(source, source_size, target) for one row per source with its source_size.

    Sources in code-point order, NULL last, take ``weights`` in turn. The budget is
    ``share`` of all words. A target never exceeds ``repeats`` times its source's size:
    the excess goes to the other sources by weight, until none is above.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    # Sources fill up in the order of limit / weight. The level that the rest would share
    # once the earlier ones are full is right at the first source it does not overfill.
    fills = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, everything = fills.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    table = (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(repeats))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("fills_at"), F.col("level")), F.when(F.col("level") <= F.col("fills_at"), F.col("fills_at"))).over(everything))
    )
    target = F.when(F.col("level").isNull(), F.col("most")).otherwise(F.least("most", F.col("level") * F.col("weight")))
    return table.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 17, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, size, source_size, target, copies): how often the mix takes each document.

    ``docs`` has doc_id, source and text; size is the text's number of words. See
    ``source_targets`` for the targets. Whole documents are taken, at most ``repeats``
    times each; a source starts over only when all its documents are in. The order
    depends on doc_id and ``seed`` alone (without an id: on the text), so reruns agree.
    The columns named in ``carry`` are returned in one more column, the struct ``carried``.

    A NULL source is a source of its own. NULL or empty texts have size 0. Rows that
    repeat an id are separate documents. Without documents the result is empty.
    """
    order = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit(seed))
    carried = [F.struct(*carry).alias("carried")] if carry else []
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("place"), F.shiftrightunsigned(order, 64 - SHUFFLE_BITS).alias("slice"), *carried)
    carried = ["carried"] if carry else []
    # A source's running total has two levels, so that a hot source spreads over its slices.
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    offsets = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select("o.source", "slice", "before", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        sized.withColumn("sent", F.sum("size").over(within))
        .alias("d")
        .join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.slice") == F.col("o.slice")))
        .select("doc_id", "size", "source_size", "target", (F.col("sent") + F.col("before")).alias("sent"), *carried)
    )
    finish = F.array(*[(F.col("sent") + F.col("source_size") * n) / F.col("target") for n in range(repeats)])
    copies = queued.where("size > 0").select("size", F.explode(finish).alias("finish"))
    # Every source spreads its target evenly over the times up to 1, so equal ranges of
    # time hold equal numbers of words: the global sort needs no sampling.
    times = copies.groupBy(F.least(F.floor(F.col("finish") * TIME_RANGES), F.lit(2 * TIME_RANGES)).alias("range"), "finish").agg(F.sum("size").alias("size"))
    ranges = times.groupBy("range").agg(F.sum("size").alias("range_size"))
    by_range = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("range_size").over(Window.partitionBy()) * (share / repeats)
    last = ranges.withColumn("budget", budget).withColumn("before", F.coalesce(F.sum("range_size").over(by_range), F.lit(0))).where("before <= budget")
    in_range = Window.partitionBy("range").orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)
    end = (
        times.join(last, "range")
        .where(F.col("before") + F.col("range_size") >= F.col("budget"))
        .withColumn("total", F.col("before") + F.sum("size").over(in_range))
        .where("total <= budget")
        .agg(F.max("finish").alias("latest"))
        .crossJoin(last.agg(F.min(F.when(F.col("before") + F.col("range_size") >= F.col("budget"), F.col("range"))).alias("full")))
        .select(F.coalesce("latest", F.col("full") / TIME_RANGES - 1e-12).alias("end"))
    )
    taken = F.size(F.filter(finish, lambda f: f <= F.col("end")))
    # ``end`` is one row with one number.
    return queued.crossJoin(F.broadcast(end)).select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).alias("copies"), *carried)


def source_mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
