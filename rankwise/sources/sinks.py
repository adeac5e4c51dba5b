"""Writing stages as tables: Parquet overwrite, replacing one partition and JDBC publishing.

Output folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller names another location.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session that names none gets a fresh scratch folder; a cluster session
    must name one every executor can reach.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` inside the workspace."""
    return f"{workspace(spark)}/{name}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where job ``name`` keeps its table for one input folder: a rerun replaces it, other inputs do not."""
    return f"{workspace(spark)}/{name}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table, read back.

    Reading back cuts the lineage: later stages start from the stored table.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Store ``df`` as the rows of one partition of the table at ``path``, even when there are none.

    All other partitions stay untouched.
    """
    df.write.mode("overwrite").parquet(f"{path}/{column}={value}")


class StageStore:
    """Stage tables of one run; a stage is complete once its table was written whole."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, stage: str) -> DataFrame | None:
        """The stored stage, or None if the run has not completed it."""
        try:
            self.spark.read.text(f"{self.folder}/{stage}/_SUCCESS")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return self.spark.read.parquet(f"{self.folder}/{stage}")

    def stage(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored stage, computing and storing it first unless this run completed it."""
        stored = self.read(stage)
        return write_table(build(), f"{self.folder}/{stage}") if stored is None else stored


def publish_jdbc(df: DataFrame, url: str, table: str, mode: str = "truncate", properties: dict | None = None) -> None:
    """Publish a stage to a warehouse table over JDBC.

    ``truncate`` empties the table and loads the rows (keeping the table's DDL);
    ``append`` adds rows to an append-only history.
    """
    if mode not in ("truncate", "append"):
        raise ValueError("mode must be 'truncate' or 'append'")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if mode == "truncate":
        writer.option("truncate", "true").mode("overwrite").save()
    else:
        writer.mode("append").save()
