"""Structured Streaming jobs over arriving search-result rows.

Result rows arrive as Parquet files in a folder (repeated and late rows
included). Every job keeps a checkpoint; output is written per micro-batch
into a folder keyed by the batch id, so a batch replayed after a restart
overwrites its own output instead of adding to it (exactly-once output).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankwise.plans import enrich as E
from rankwise.plans import monitoring as M
from rankwise.plans import reports as R
from rankwise.plans.stored_scores import StoredScores
from rankwise.sources.schemas import SERP_RESULTS
from rankwise.sources.tables import TableSet

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_source(tables_dir: str, name: str = "serp_results") -> str:
    """Stream source of a stored table: a glob matching its Parquet file or folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_results_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Result rows as an unbounded stream, with the declared result schema."""
    reader = spark.readStream.schema(SERP_RESULTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state (every result id seen) in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def start_dedup(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each result id once, however late or often it arrives.

    The set of ids seen lives in the streaming state store (no watermark: a copy may arrive
    at any time), so each id is emitted in exactly one micro-batch.
    """
    _use_rocksdb_state(spark)
    stream = read_results_stream(spark, source, max_files_per_trigger).dropDuplicates(["id"])
    writer = stream.writeStream.foreachBatch(_batch_writer(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def deduplicated_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upserted results table written by ``start_dedup``: one row per result id."""
    cols = [f.name for f in SERP_RESULTS.fields]
    return spark.read.parquet(out_dir).select(*cols)


def start_homepage_rank(
    spark: SparkSession, tables: TableSet, source: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Homepage rank per search, maintained as result rows arrive.

    Rows are deduplicated by id in state, joined to the static location profile, flagged,
    and aggregated per search; each micro-batch writes the searches that it changes.
    """
    _use_rocksdb_state(spark)
    profile = E.location_profile(tables["business_locations"], tables["tenants"])
    stream = read_results_stream(spark, source, max_files_per_trigger).dropDuplicates(["id"])
    located = E.homepage_flags(E.url_columns(E.locate_results(stream, profile, tables["tenants"])))
    ranks = R.homepage_rank(located)
    writer = (
        ranks.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_complaint_alerts(
    spark: SparkSession, tables: TableSet, source: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """When and how high complaint sites appear per location, maintained as result rows arrive.

    Only results on complaint sites enter the state, so it stays small beside the stream. Each
    micro-batch writes the sites that it changes.
    """
    _use_rocksdb_state(spark)
    profile = E.location_profile(tables["business_locations"], tables["tenants"])
    stream = E.url_columns(read_results_stream(spark, source, max_files_per_trigger))
    complaints = M.complaint_results(stream, tables["bad_domains"]).dropDuplicates(["id"])
    alerts = M.complaint_sites(E.locate_results(complaints, profile, tables["tenants"]))
    writer = (
        alerts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_rows(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key of a job whose micro-batches write the rows that they change."""
    changes = spark.read.parquet(out_dir)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def start_search_scores(
    spark: SparkSession, tables: TableSet, source: str, out_dir: str, checkpoint: str, as_of: dt.date,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Visibility scores kept current as result rows arrive.

    Each micro-batch adds its new (deduplicated) results to the stored ones and scores the
    searches of the industries that they touch; see ``StoredScores``.
    """
    _use_rocksdb_state(spark)
    stream = read_results_stream(spark, source, max_files_per_trigger).dropDuplicates(["id"])
    stored = StoredScores(tables, out_dir, as_of)
    writer = stream.writeStream.foreachBatch(stored.add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
