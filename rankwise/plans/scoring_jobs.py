"""Runnable scoring-side jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables and returns its result as a DataFrame
with a fixed set of columns. Jobs whose output is a published table also write
it (under the session's shared checkpoint folder) and return the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.plans import enrich as E
from rankwise.plans import monitoring as M
from rankwise.plans import reports as R
from rankwise.plans import scores as S
from rankwise.plans.scoring_plan import ScoringPlan
from rankwise.sources.sinks import replace_partition, run_folder, table_folder, workspace, write_table
from rankwise.sources.snapshots import snapshot_tables


def _plan(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> ScoringPlan:
    return ScoringPlan.from_path(spark, tables_dir, as_of)


def canonical_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical form, host and domain of every result URL."""
    p = _plan(spark, tables_dir)
    return E.url_columns(p.results.select("id", "url")).select(
        "id", "url", "url_scrubhttp", "url_scrublastslash", "canonical", "subdomain", "domain"
    )


def review_number_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric rating and review count parsed from each result's scraped text."""
    p = _plan(spark, tables_dir)
    return E.review_numbers(p.results).select("id", "rating_raw", "rating_num", "reviews_num")


def homepage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.homepage_counts(_plan(spark, tables_dir).t("business_locations"))


def location_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).profile.select(
        "id", "tenant_id", "country", "country_lookup", "industry", "web", "hp_count"
    )


def result_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).located.select("id", "location_id", "industry", "country", "hp", "hp_count")


def homepage_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).located.select("id", "is_hp", "is_hp_domain", "is_google")


def listing_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).located.select("id", "src", "is_comp", "is_my_src")


def homepage_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best homepage-domain rank per search; validates inputs and writes the table, replacing a previous run."""
    p = _plan(spark, tables_dir)
    p.tables.check(["serp_results", "business_locations", "tenants"])
    return write_table(p.homepage_rank, table_folder(spark, "homepage_rank", tables_dir))


def domain_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).baselines


def tenant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_by(_plan(spark, tables_dir).results, "tenant_id")


def industry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_by(_plan(spark, tables_dir).located, "industry")


def google_listing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).google_stats


LISTING_PROFILE_COLUMNS = [
    "id", "source", "url", "is_competitor", "industry", "country_lookup", "weight", "num_ratings",
    "num_display_ratings", "overall_rating", "created_date", "result_id", "in_serp", "has_review_info",
    "rank", "rating", "reviews", "subdomain", "domain",
]


def listing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).listing_profile.select(*LISTING_PROFILE_COLUMNS)


def source_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).source_domains


def listing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).listing_stats


def source_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.source_domain_counts(_plan(spark, tables_dir).listing_profile)


def domain_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).domain_weights


def source_domain_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).source_domain_weights


def result_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).rated.select(
        "id", "is_src2", "src_base_rating", "src_base_reviews", "src_avg_rank"
    )


def result_source_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).weighted.select("id", "dom_src", "dom_wgt", "goog_wgt", "top_src")


def result_listing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).enriched.select("id", "sum_srcs", "src_rating", "src_revs")


def listing_match_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).enriched.select("id", "src_match_score")


def enriched_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full enriched result row, written as a table with one row per result id."""
    p = _plan(spark, tables_dir)
    return write_table(p.enriched.select(*E.ENRICHED_COLUMNS), table_folder(spark, "enriched_results", tables_dir))


def term_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).term_volume


def distinct_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).searches


SEARCH_SUMMARY_COLUMNS = [
    "search_term_type", "term", "location_id", "ct", "sum_is_hp", "sum_my_srcs", "sum_google", "sum_google_hp",
    "min_hp_rank", "hp_missing_rhs", "hp_indents", "neg_content_ct", "neg_content_worst_rank",
]


def search_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).search_summary.select(*SEARCH_SUMMARY_COLUMNS)


def location_source_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).location_source_rank


def industry_source_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.industry_source_rank(_plan(spark, tables_dir).t("source_weights"))


def location_industry_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return R.location_industry_sources(p.profile, R.industry_source_rank(p.t("source_weights")))


def known_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).known_urls


def observed_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).observed_urls


def reconcile_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return R.reconcile_urls(p.known_urls, p.observed_urls).select(*R.RECONCILE_COLUMNS)


def observed_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).observed_slots


def score_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched results with source weight, rating summary, map-place statistics and the industry's category and thresholds."""
    extra = [
        "search_term_type", "term", "search_date", "subrank", "page", "has_map", "indent_count", "rating",
        "reviews", "rating_raw", "weight", "weight2", "num_ratings", "num_display_ratings", "overall_rating",
        "created_date",
    ]
    p = _plan(spark, tables_dir)
    enriched = p.with_listing_stats(S.attach_summaries(p.matched, p.latest))
    inputs = S.score_inputs(enriched, p.t("source_weights"), p.domain_weights)
    return inputs.select(*E.ENRICHED_COLUMNS, *extra).join(p.thresholds, "industry", "left")


def missing_homepages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).missing_homepages


def missing_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).missing_listings.select(
        "location_id", "url", "industry", "domain", "weight", "overall_rating", "num_ratings",
        "search_term_type", "term", "search_date", "rank", "page", "hp_count", "weight2", "dom_wgt",
        "goog_wgt", "is_hp", "is_hp_domain", "is_google", "is_comp", "is_my_src", "src_base_rating",
        "src_base_reviews", "src_avg_rank",
    )


def slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).slots


SLOT_ID = ["location_id", "search_term_type", "term", "search_date", "rank", "subrank", "domain", "url"]


def slot_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).scored_slots.select(
        *SLOT_ID, "w_rank", "w_hp", "w_map", "w_indent", "w_src", "w_else"
    )


def slot_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).scored_slots.select(
        *SLOT_ID, "net_ct", "net_rating", "net_me_not_me", "cat", "in_serp"
    )


def slot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-slot score and rank-weighted aggregate, written as a table."""
    p = _plan(spark, tables_dir)
    scored = S.score_slots(p.slots, p.t("position_weights"), p.t("bad_domains"))
    stored = write_table(scored, table_folder(spark, "slot_scores", tables_dir))
    return stored.select(*SLOT_ID, "slot_score", "slot_agg")


def domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).domain_scores


SEARCH_SCORE_COLUMNS = S.SEARCH_KEY + [
    "num_results", "num_hp", "ct_like_hp", "max_hp_score", "sum_src_score", "max_goog_score", "w_else",
    "max_indents", "max_map", "hp_google", "hp_goog_rating", "hp_reviews", "hp_group", "tot_score",
    "tot_abs_score", "num_srcs", "num_my_srcs", "src_diff", "flag_results",
]


def search_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).search_scores.select(*SEARCH_SCORE_COLUMNS)


def visibility_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).visibility


def best_search_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).best


def location_max_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.location_max_score(_plan(spark, tables_dir).search_scores)


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_by(_plan(spark, tables_dir).located, "location_id")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).term_counts


def homepage_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).homepage_suggestions()


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).coverage.select("location_id", "source", "src_rank", "weight", "url")


def missing_source_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return R.missing_source_listings(p.coverage, p.t("business_locations"))


def source_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).source_suggestions()


def google_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).google_suggestions()


def top_source_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).top_source_results


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).source_summary


def best_source_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return R.best_source_results(p.top_source_results, p.source_summary)


def visibility_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One diagnostic row per best search, written as a table replacing the previous run."""
    return write_table(_plan(spark, tables_dir).overview(), table_folder(spark, "visibility_overview", tables_dir))


def location_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.location_score_trend(_plan(spark, tables_dir).visibility)


def homepage_rank_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.homepage_rank_trend(_plan(spark, tables_dir).homepage_rank)


def approx_domain_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_domain_reach(_plan(spark, tables_dir).located)


def result_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that are new, gone, up, down or unchanged since the previous search of a term."""
    return M.result_movements(_plan(spark, tables_dir).located)


def domain_visibility_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of visibility of every domain in an industry."""
    p = _plan(spark, tables_dir)
    return M.domain_visibility_share(p.located, p.t("position_weights"))


def review_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reviews every location lacks by its industry's thresholds."""
    return _plan(spark, tables_dir).review_targets


def tenant_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard per tenant over all its locations, written as a table replacing the previous run."""
    p = _plan(spark, tables_dir)
    gaps = R.missing_source_listings(p.coverage, p.t("business_locations"))
    complaints = M.complaint_sites(M.complaint_results(p.located, p.t("bad_domains")))
    card = M.tenant_scorecard(p.profile, p.homepage_rank, p.best, gaps, p.review_targets, complaints)
    return write_table(card, table_folder(spark, "tenant_scorecard", tables_dir))


def results_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split distinct results into valid rows and quarantined rows with the first failed rule.

    Valid rows go to ``{out}/results`` (raw columns), failures to ``{out}/quarantine``.
    """
    p = _plan(spark, tables_dir)
    out = out_dir or run_folder(spark, "results_quarantine")
    checked = R.quarantine_reason(p.located)
    write_table(checked.where(F.col("reason").isNull()).select(*p.results.columns), f"{out}/results")
    return write_table(checked.where(F.col("reason").isNotNull()).select("id", "reason"), f"{out}/quarantine")


def score_history_merge(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, history_dir: str | None = None
) -> DataFrame:
    """Upsert this run's best searches into a history partitioned by run date.

    Only the partition of ``as_of`` is replaced, so rows of other run dates are never
    touched and rerunning a date replaces its rows instead of adding to them.
    """
    p = _plan(spark, tables_dir, as_of)
    path = history_dir or table_folder(spark, "score_history", tables_dir)
    replace_partition(p.best, path, "as_of", p.as_of)
    hist = spark.read.parquet(path)
    return hist.where(F.col("as_of") == F.lit(p.as_of).cast("date")).select(*S.VISIBILITY_COLUMNS, "as_of")


def search_visibility_scoring(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, out_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """The whole scoring job with stored, resumable stages; returns this run's visibility scores."""
    from rankwise.plans.scoring_job import run_scoring_job

    out = out_dir or f"{workspace(spark)}/search_visibility_scoring"
    return run_scoring_job(spark, tables_dir, out, as_of, jdbc_url)


def warehouse_ingest_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate all twelve scoring and review inputs and keep one Parquet snapshot of each.

    Snapshots live in a fixed folder (``out_dir`` or ``snapshots`` in the workspace), so a
    rerun replaces them; returns the row count of every snapshot.
    """
    return snapshot_tables(spark, tables_dir, out_dir or f"{workspace(spark)}/snapshots")
