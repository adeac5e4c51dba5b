"""The search-visibility scoring plan: every stage as a lazily built, memoised DataFrame.

``ScoringPlan`` wires the pure stage functions of ``enrich``, ``scores`` and
``reports`` over one set of input tables and one run date. Nothing executes
until a stage is written or collected; Catalyst sees each requested stage as
one plan and reuses shared exchanges inside it. The whole job
(``rankwise.plans.scoring_job``) cuts lineage by writing stages as tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.plans import enrich as E
from rankwise.plans import monitoring as M
from rankwise.plans import reports as R
from rankwise.plans import scores as S
from rankwise.sources.schemas import SCORING_TABLES
from rankwise.sources.sinks import run_folder, write_table
from rankwise.sources.tables import TableSet


def default_as_of(results: DataFrame) -> dt.date:
    """Run date used when none is given: the day after the newest search date."""
    newest = results.agg(F.max("search_date")).first()[0]
    return (newest or dt.date.today()) + dt.timedelta(days=1)


class ScoringPlan:
    """All stages of the scoring job over ``tables`` for run date ``as_of``."""

    def __init__(
        self,
        tables: TableSet,
        as_of: dt.date | None = None,
        places_source: str = E.PLACES_SOURCE,
        places_domain: str = E.PLACES_DOMAIN,
        persist: bool = True,
        stages: str | None = None,
        baseline_sums: DataFrame | None = None,
    ):
        """``stages``: folder whose stage tables each run replaces, instead of a new folder per run.

        ``baseline_sums``: stored sums of all results, from which baselines are taken.
        """
        self.tables = tables
        self._as_of = as_of
        self.places_source = places_source
        self.places_domain = places_domain
        self.persist = persist
        self.stages = stages
        self.baseline_sums = baseline_sums

    @classmethod
    def from_path(
        cls, spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, persist: bool = True
    ) -> "ScoringPlan":
        return cls(TableSet(spark, tables_dir), as_of, persist=persist)

    def validate(self) -> None:
        """Check all scoring inputs against their declared schemas."""
        self.tables.check(SCORING_TABLES)

    def t(self, name: str) -> DataFrame:
        return self.tables[name]

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Store a stage that several later stages read, so it is computed once.

        It becomes a Parquet table, by default in a fresh folder of the shared workspace: later
        plans start from its files, a lost executor never forces a recompute from the raw tables,
        and no later run sees it. A job that stores its stages itself passes
        ``persist=False``.
        """
        if not self.persist:
            return df
        return write_table(df, f"{self.stages}/{name}" if self.stages else run_folder(df.sparkSession, "stages"))

    @cached_property
    def as_of(self) -> dt.date:
        return self._as_of or default_as_of(self.t("serp_results"))

    # --- results, locations and URLs -------------------------------------------------

    @cached_property
    def results(self) -> DataFrame:
        return E.distinct_results(self.t("serp_results"))

    @cached_property
    def profile(self) -> DataFrame:
        return E.location_profile(self.t("business_locations"), self.t("tenants"))

    @cached_property
    def matched(self) -> DataFrame:
        """Distinct results with location, homepage flags and best listing match, without what follows from their texts."""
        facts = E.location_facts(self.profile, self.t("source_listings")).join(S.own_place_stats(self.google_stats), "id", "left")
        loc = E.match_listings(E.locate_distinct_results(self.t("serp_results"), facts, self.t("tenants")))
        flagged = E.homepage_flags(E.url_columns(loc)).drop(*E.TEXT_COLUMNS)
        return self._keep("matched", flagged.withColumn("places", F.when(F.col("is_google") == 1, F.col("places"))))

    @cached_property
    def located(self) -> DataFrame:
        """Matched results with canonical homepage, URL forms and parsed rating numbers."""
        return E.text_columns(self.matched)

    @cached_property
    def baselines(self) -> DataFrame:
        """Stored, so that Spark knows its size and need not move results to join it."""
        sums = E.baseline_sums(self.located) if self.baseline_sums is None else self.baseline_sums
        return self._keep("baselines", E.domain_baselines(sums))

    @cached_property
    def rated(self) -> DataFrame:
        """Located results with the review baselines of their domains."""
        return E.attach_baselines(self.located, self.baselines)

    @cached_property
    def latest(self) -> DataFrame:
        return E.latest_summaries(self.t("rating_summaries"))

    @cached_property
    def listing_profile(self) -> DataFrame:
        return self._keep(
            "listing_profile",
            E.listing_profile(
                self.t("source_listings"),
                self.t("business_locations"),
                self.t("tenants"),
                self.profile,
                self.t("source_weights"),
                self.latest,
                self.located,
            )
        )

    @cached_property
    def source_domains(self) -> DataFrame:
        return E.source_domains(self.listing_profile)

    @cached_property
    def listing_stats(self) -> DataFrame:
        return E.listing_stats(self.listing_profile)

    @cached_property
    def domain_weights(self) -> DataFrame:
        return self._keep("domain_weights", E.domain_weights(self.listing_profile))

    @cached_property
    def leading_sources(self) -> DataFrame:
        return self._keep("leading_sources", E.leading_sources(self.source_domains, self.places_domain))

    @cached_property
    def source_domain_weights(self) -> DataFrame:
        return E.source_domain_weights(self.listing_profile)

    @cached_property
    def weighted(self) -> DataFrame:
        """Rated results with the leading sources of their domains."""
        return E.attach_source_weights(self.rated, self.leading_sources, self.places_source)

    def completed(self, moved: DataFrame) -> DataFrame:
        """``matched`` rows, after they were moved, with all that follows from their texts or domains."""
        rated = E.attach_baselines(E.text_columns(moved), self.baselines)
        return E.attach_source_weights(rated, self.leading_sources, self.places_source)

    def with_listing_stats(self, results: DataFrame) -> DataFrame:
        """``matched`` rows as full enriched rows (a superset of the published enriched columns)."""
        moved = E.attach_listing_stats(results, self.listing_stats)
        return E.listing_match_score(E.leading_source_stats(self.completed(moved)))

    @cached_property
    def summarised(self) -> DataFrame:
        """``weighted`` with the rating summaries of the urls."""
        return self.completed(S.attach_summaries(self.matched, self.latest))

    @cached_property
    def enriched(self) -> DataFrame:
        return self.with_listing_stats(self.matched)

    # --- slots and scores ---------------------------------------------------------------

    @cached_property
    def google_stats(self) -> DataFrame:
        return S.google_listing_stats(self.t("source_listings"), self.latest, self.profile, self.t("source_weights"))

    @cached_property
    def score_inputs(self) -> DataFrame:
        return S.score_inputs(self.summarised, self.t("source_weights"), self.domain_weights)

    @cached_property
    def observed_slots(self) -> DataFrame:
        return S.observed_slots(self.score_inputs)

    @cached_property
    def missing_homepages(self) -> DataFrame:
        return S.missing_homepages(self.located, self.t("business_locations"), self.as_of)

    @cached_property
    def missing_listings(self) -> DataFrame:
        return S.missing_listings(
            self.listing_profile, self.located, self.t("business_locations"), self.baselines, self.as_of
        )

    @cached_property
    def slots(self) -> DataFrame:
        return S.slots(self.score_inputs, self.missing_listings, self.missing_homepages)

    @cached_property
    def scored_slots(self) -> DataFrame:
        return self._keep("scored_slots", S.score_slots(self.slots, self.t("position_weights"), self.t("bad_domains")))

    @cached_property
    def domain_measures(self) -> DataFrame:
        return S.domain_measures(self.scored_slots)

    @cached_property
    def domain_scores(self) -> DataFrame:
        return S.attach_tenants(self.domain_measures, self.t("business_locations"))

    @cached_property
    def search_scores(self) -> DataFrame:
        return self._keep("search_scores", S.attach_tenants(S.search_scores(self.domain_measures), self.t("business_locations")))

    @cached_property
    def visibility(self) -> DataFrame:
        return S.visibility_scores(self.search_scores, self.t("prior_scores"))

    @cached_property
    def best(self) -> DataFrame:
        return self._keep("best", S.best_search_scores(self.visibility))

    # --- reports ------------------------------------------------------------------------

    @cached_property
    def searches(self) -> DataFrame:
        return R.distinct_searches(self.located)

    @cached_property
    def term_volume(self) -> DataFrame:
        return R.term_volume(self.results)

    @cached_property
    def term_counts(self) -> DataFrame:
        return R.count_by(self.best, "term")

    @cached_property
    def search_summary(self) -> DataFrame:
        return R.search_summary(self.located, self.t("bad_domains"), self.places_domain)

    @cached_property
    def location_source_rank(self) -> DataFrame:
        return R.location_source_rank(self.t("business_locations"), self.t("location_source_weights"))

    @cached_property
    def coverage(self) -> DataFrame:
        return R.source_coverage(self.location_source_rank, self.t("source_listings"))

    @cached_property
    def top_source_results(self) -> DataFrame:
        return R.top_source_results(self.coverage, self.searches, self.latest, self.weighted)

    @cached_property
    def source_summary(self) -> DataFrame:
        return R.source_summary(self.coverage, self.searches, self.latest, self.weighted)

    @cached_property
    def known_urls(self) -> DataFrame:
        return R.known_urls(self.t("source_listings"), self.latest, self.t("business_locations"), self.results)

    @cached_property
    def observed_urls(self) -> DataFrame:
        return R.observed_urls(self.rated, self.as_of)

    @cached_property
    def homepage_rank(self) -> DataFrame:
        return R.homepage_rank(self.located)

    @cached_property
    def thresholds(self) -> DataFrame:
        return M.default_thresholds(self.t("industries"), self.t("industry_thresholds"))

    @cached_property
    def review_targets(self) -> DataFrame:
        return M.review_targets(self.profile, self.t("source_listings"), self.latest, self.thresholds)

    def overview(self) -> DataFrame:
        return R.visibility_overview(
            self.best,
            self.search_scores,
            self.term_counts,
            self.term_volume,
            self.search_summary,
            self.source_summary,
            self.profile,
        )

    def homepage_suggestions(self) -> DataFrame:
        return R.homepage_suggestions(self.best, self.search_scores, self.domain_scores, self.scored_slots)

    def source_suggestions(self) -> DataFrame:
        return R.source_suggestions(
            self.coverage, self.source_domain_weights, self.best, self.located, self.t("business_locations")
        )

    def google_suggestions(self) -> DataFrame:
        return R.google_suggestions(
            self.coverage, self.best, self.located, self.t("business_locations"), self.places_source
        )
