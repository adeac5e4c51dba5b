"""Tables whose files are in order, so that they can be read or printed one after the other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.sources.sinks import run_folder, write_table


def write_in_order(df: DataFrame, order: Sequence[Column], path: str) -> DataFrame:
    """Write ``df`` with its ``position`` in ``order``, from 1 without gaps; files rise with their names.

    Rows are dealt to tasks by ranges of the order, and rows that are equal in it by their
    other columns, so a frequent key does not land in one task. Each task's rows are stored
    first: positions then only need the number of rows of every earlier task.
    """
    dealt = df.orderBy(*order, F.xxhash64(*df.columns))
    place = F.monotonically_increasing_id()
    stored = write_table(
        dealt.select("*", F.shiftright(place, 33).alias("_task"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_row")),
        run_folder(df.sparkSession, "ordered"),
    )
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("_task").agg(F.count("*").alias("_n")).select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = stored.join(tasks, "_task").select((F.col("_before") + F.col("_row") + 1).alias("position"), *df.columns)
    return write_table(placed.orderBy("position"), path)
