"""Snapshots of the input tables: validated, stored whole as Parquet, counted.

Every table is checked against its declared schema before anything is written, so
a table that drifted fails the job by name and no snapshot of a bad input exists.
Each snapshot replaces the previous one of the same table, so a rerun leaves
exactly one copy. The counts are read from the stored snapshots, which therefore
hold exactly the rows that were read (repeated rows included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.sources.schemas import REVIEW_TABLES, SCHEMAS, SCORING_TABLES
from rankwise.sources.tables import read_table

INPUT_TABLES = SCORING_TABLES + REVIEW_TABLES


def snapshot_tables(
    spark: SparkSession, tables_dir: str, out_dir: str, names: Sequence[str] = INPUT_TABLES
) -> DataFrame:
    """Validate every named table, overwrite its Parquet snapshot under ``out_dir/<name>``,
    and return (table_name, row_count) counted from the snapshots."""
    frames = {name: read_table(spark, tables_dir, name) for name in names}
    for name, df in frames.items():
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        typed.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    counts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB, tables registered as views under their names): rows per input table.
ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in INPUT_TABLES
)
