"""Relational building blocks shared by the scoring and text jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (make ``order`` total for a deterministic pick)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys where NULL equals NULL, keeping the left side's key columns only."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def consecutive_ids(df: DataFrame, order_col: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 0-based position of each row in ascending ``order_col`` order.

    Distributed: rows are range-partitioned by the order column and numbered within
    their partition; that numbering is checkpointed (range bounds come from a sample and
    must not change between uses), then shifted by the row counts of all earlier
    partitions. Only one count per partition is gathered, never the rows.
    """
    from rankwise.sources.sinks import workspace

    spark = df.sparkSession
    workspace(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1
    ).checkpoint()
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
