"""Input snapshots: counts equal plain SQL, reruns replace, a drifted table fails by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import compare, duck
from rankwise.sources.snapshots import INPUT_TABLES, ROW_COUNTS_SQL, snapshot_tables
from rankwise.sources.tables import SchemaMismatch, table_path
from table_folders import data_dir


def test_counts_match_sql_and_rerun_replaces(spark, tmp_path):
    tables = data_dir("odd")
    out = str(tmp_path / "snap")
    first = snapshot_tables(spark, tables, out)
    assert compare(first, duck(tables), ROW_COUNTS_SQL) is None
    again = snapshot_tables(spark, tables, out)
    assert sorted(again.collect()) == sorted(first.collect())
    stored = spark.read.parquet(f"{out}/serp_results")
    source = spark.read.parquet(table_path(tables, "serp_results"))
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


def test_drifted_table_fails_before_any_write(spark, tmp_path):
    src = tmp_path / "in"
    for name in INPUT_TABLES:
        df = spark.read.parquet(table_path(data_dir("odd"), name))
        if name == "prior_scores":
            # made-up drift for the test: the score column stored as text
            df = df.withColumn("score", F.col("score").cast("string"))
        df.write.parquet(str(src / f"{name}.parquet"))
    out = tmp_path / "snap"
    with pytest.raises(SchemaMismatch, match="prior_scores"):
        snapshot_tables(spark, str(src), str(out))
    assert not out.exists()
