"""Runnable streaming jobs over the stored results table, each run to completion.

The table's files are read as a stream (``availableNow``), processed in micro-batches
with checkpointed state, and the job returns the final output table. Output and
checkpoint live in ``out_dir``: a job that was stopped, or whose table has new files,
goes on from there. By default it is a folder of the session's shared checkpoint folder
that belongs to the input files as they are, so the same run resumes and changed files
start afresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankwise.plans.reports import SEARCH
from rankwise.plans.scoring_plan import ScoringPlan
from rankwise.plans.stored_scores import StoredScores
from rankwise.sources.schemas import SCORING_TABLES
from rankwise.sources.sinks import workspace
from rankwise.sources.tables import TableSet
from rankwise.streaming import results_stream as RS


def _folder(tables: TableSet, job: str, names: Sequence[str]) -> str:
    return f"{workspace(tables.spark)}/{job}/{tables.state(names)}"


def results_dedup_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each result id once, from the results table read as a stream."""
    out = out_dir or _folder(TableSet(spark, tables_dir), "results_dedup_stream", ["serp_results"])
    q = RS.start_dedup(spark, RS.table_source(tables_dir), f"{out}/results", f"{out}/checkpoint")
    q.awaitTermination()
    return RS.deduplicated_results(spark, f"{out}/results")


def streaming_homepage_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Homepage rank per search, maintained over the results table read as a stream."""
    tables = TableSet(spark, tables_dir)
    out = out_dir or _folder(tables, "streaming_homepage_rank", ["serp_results", "business_locations", "tenants"])
    q = RS.start_homepage_rank(spark, tables, RS.table_source(tables_dir), f"{out}/ranks", f"{out}/checkpoint")
    q.awaitTermination()
    return RS.current_rows(spark, f"{out}/ranks", SEARCH)


def streaming_search_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Visibility scores kept current over the results table read as a stream."""
    tables = TableSet(spark, tables_dir)
    out = out_dir or _folder(tables, "streaming_search_scores", SCORING_TABLES)
    run_date = as_of or ScoringPlan(tables).as_of
    q = RS.start_search_scores(spark, tables, RS.table_source(tables_dir), out, f"{out}/checkpoint", run_date)
    q.awaitTermination()
    return StoredScores(tables, out, run_date).scores()


def negative_content_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complaint sites per location, kept current over the results table read as a stream."""
    tables = TableSet(spark, tables_dir)
    out = out_dir or _folder(tables, "negative_content_alerts", ["serp_results", "business_locations", "tenants", "bad_domains"])
    q = RS.start_complaint_alerts(spark, tables, RS.table_source(tables_dir), f"{out}/alerts", f"{out}/checkpoint")
    q.awaitTermination()
    return RS.current_rows(spark, f"{out}/alerts", ["location_id", "domain"])
