"""Profiles of numeric columns that later rows can be added to.

A part of a table is profiled in one pass: exact counts, means, spreads and bounds, and a
quantile sketch, for all its numeric columns together. Parts add up to the profile of all
their rows, so nothing that was profiled before is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_TYPES = ("int", "bigint", "double")

# Keeps the rank of a quantile within 0.3% of all values, where 1% is asked for.
SKETCH_SIZE = 2000
QUARTILES = (0.25, 0.5, 0.75)

PARTS = "table_name string, column_name string, row_count long, count long, mean double, squares double, min double, max double, sketch binary"


def profile_part(df: DataFrame, table_name: str) -> DataFrame:
    """One row per numeric column of these rows; ``squares`` adds up squared distances from the mean.

    NULL and NaN count as rows only. A table without numeric columns has no profile.
    """
    names = [name for name, kind in df.dtypes if kind in NUMERIC_TYPES]
    if not names:
        return df.sparkSession.createDataFrame([], PARTS)
    columns = []
    for name in names:
        value = F.col("`" + name.replace("`", "``") + "`").cast("double")
        value = F.when(~F.isnan(value), value)
        columns.append(F.struct(
            F.lit(name).alias("column_name"), F.count(value).alias("count"), F.avg(value).alias("mean"),
            (F.var_pop(value) * F.count(value)).alias("squares"), F.min(value).alias("min"), F.max(value).alias("max"),
            F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch"),
        ))
    profile = df.agg(F.count("*").alias("row_count"), F.array(*columns).alias("columns"))
    return profile.select(F.lit(table_name).alias("table_name"), "row_count", F.inline("columns")).select(*[c.split()[0] for c in PARTS.split(", ")])


def combined_profile(parts: DataFrame) -> DataFrame:
    """The profile of all rows behind the ``parts``; quartiles are values near the exact rank."""
    column = Window.partitionBy("table_name", "column_name")
    mean = F.sum(F.col("mean") * F.col("count")).over(column) / F.sum(F.when(F.col("count") > 0, F.col("count"))).over(column)
    n = F.sum("count")
    totals = parts.withColumn("overall", mean).groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), n.alias("count"), F.first("overall").alias("mean"),
        F.when(n > 1, F.sqrt(F.sum(F.col("squares") + F.col("count") * (F.col("mean") - F.col("overall")) ** 2) / (n - 1))).alias("std"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    quartiles = F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUARTILES))))
    return totals.withColumn("q", quartiles).select(
        "table_name", "column_name", "row_count", "count", "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max",
    )
