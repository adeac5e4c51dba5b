"""Diagnostic reports over enriched results and scores: summaries, rankings, suggestions, trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.parsing import flag
from rankwise.operators.relational import join_null_safe
from rankwise.plans.enrich import PLACES_DOMAIN, PLACES_SOURCE
from rankwise.plans.scores import SEARCH_KEY

SEARCH = ["location_id", "search_term_type", "term", "search_date"]


def homepage_rank(flagged: DataFrame) -> DataFrame:
    """Per located search: the best rank of the homepage domain (99 when absent), homepage hits, results."""
    d = F.col("is_hp_domain") == 1
    return (
        flagged.where(F.col("location_id").isNotNull())
        .groupBy(*SEARCH)
        .agg(
            F.coalesce(F.min(F.when(d, F.col("rank"))), F.lit(99)).alias("min_hp_rank"),
            F.sum("is_hp").cast("bigint").alias("sum_is_hp"),
            F.count(F.lit(1)).alias("ct"),
        )
    )


def term_volume(results: DataFrame) -> DataFrame:
    return results.groupBy("term").agg(
        F.count(F.lit(1)).alias("ct"),
        F.avg("total_search_count").alias("avg_tsc"),
        F.min("total_search_count").alias("min_tsc"),
    )


def distinct_searches(located: DataFrame) -> DataFrame:
    return located.select("location_id", "term", "search_term_type").distinct()


def count_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("ct"))


def search_summary(enriched: DataFrame, bad_domains: DataFrame, places_domain: str = PLACES_DOMAIN) -> DataFrame:
    """Per (term type, term, location): homepage, map-pack, own-source and negative-content measures."""
    bad = bad_domains.select("domain", F.lit(True).alias("_bad"))
    e = enriched.join(bad, "domain", "left")
    d = F.col("is_hp_domain") == 1
    g = F.col("is_google") == 1
    big_g = g | (F.col("domain") == places_domain)
    is_bad = F.coalesce(F.col("_bad"), F.lit(False))
    n = F.col("indent_count")
    return e.groupBy("search_term_type", "term", "location_id").agg(
        F.count(F.lit(1)).alias("ct"),
        F.sum("is_hp").cast("bigint").alias("sum_is_hp"),
        F.sum("is_my_src").cast("bigint").alias("sum_my_srcs"),
        F.count(F.when(big_g, 1)).alias("sum_google"),
        F.count(F.when(d & big_g, 1)).alias("sum_google_hp"),
        F.min(F.when(d, F.col("rank")).otherwise(F.lit(99))).alias("min_hp_rank"),
        F.count(F.when(d & g & ~F.coalesce(F.col("has_map"), F.lit(False)), 1)).alias("hp_missing_rhs"),
        F.sum(F.when(d & (n > 3), n).otherwise(F.lit(0))).cast("bigint").alias("hp_indents"),
        F.count(F.when(is_bad, 1)).alias("neg_content_ct"),
        F.min(F.when(is_bad, F.col("rank")).otherwise(F.lit(99))).alias("neg_content_worst_rank"),
    )


def location_source_rank(locations: DataFrame, location_source_weights: DataFrame) -> DataFrame:
    """Each location's sources ranked by its own weight (weight >= 0.01); ties share a rank.

    The window is per location, and a location has one row per source, so no partition grows
    with the number of results.
    """
    w = (
        location_source_weights.dropDuplicates(["id", "source"])
        .join(locations.select("id"), "id", "left_semi")
        .where(F.col("weight") >= 0.01)
    )
    rank = F.rank().over(Window.partitionBy("id").orderBy(F.desc("weight")))
    return w.select(
        F.col("id").alias("location_id"),
        "source",
        "weight",
        F.col("country").alias("country_lookup"),
        "industry",
        rank.cast("int").alias("src_rank"),
    )


def industry_source_rank(source_weights: DataFrame) -> DataFrame:
    """Default sources ranked within each (country, industry) by weight (weight > 0.01)."""
    rank = F.rank().over(Window.partitionBy("country", "industry").orderBy(F.desc("weight")))
    return source_weights.where(F.col("weight") > 0.01).select(
        F.col("id").alias("source"), "industry", "country", "weight", rank.cast("int").alias("src_rank")
    )


def location_industry_sources(profile: DataFrame, ranked: DataFrame) -> DataFrame:
    p = profile.select(F.col("id").alias("location_id"), "industry", "country")
    return p.join(ranked, ["industry", "country"]).select(
        "location_id", "source", "weight", "src_rank"
    )


def known_urls(listings: DataFrame, latest: DataFrame, locations: DataFrame, results: DataFrame) -> DataFrame:
    """Listings with a rating summary that belong to a searched tenant."""
    searched = results.select("tenant_id").distinct()
    return (
        listings.dropDuplicates()
        .join(locations.select("id", "tenant_id"), "id")
        .join(searched, "tenant_id", "left_semi")
        .join(latest, "url")
        .select(
            F.col("id").alias("location_id"),
            "source",
            "url",
            "is_competitor",
            "num_ratings",
            "num_display_ratings",
            "num_scored_ratings",
            "overall_rating",
        )
    )


def observed_urls(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Results on domains with review baselines, as observed listing URLs."""
    return enriched.where(F.col("is_src2") == 1).select(
        "id",
        "location_id",
        "src",
        "url",
        "rating",
        F.col("review_link_text").alias("reviews"),
        "rank",
        "rating_raw",
        "is_comp",
        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz").alias("ts"),
    )


RECONCILE_COLUMNS = [
    "location_id", "source", "url", "in_v", "in_s", "rate_v", "ct_v", "rate_s", "ct_s", "rank", "is_comp",
]


def reconcile_urls(known: DataFrame, observed: DataFrame) -> DataFrame:
    """Known versus observed listing URLs per location, as a full outer match on (location, url)."""
    v = known.select(
        "location_id", "url", "source", "is_competitor",
        F.col("overall_rating").alias("rate_v"), F.col("num_ratings").alias("ct_v"),
    )
    s = observed.select(
        "location_id", "url", F.col("src").alias("_s_src"), F.col("rating").alias("rate_s"),
        F.col("reviews").alias("ct_s"), "rank", F.col("is_comp").alias("_s_comp"), F.lit(True).alias("_s"),
    )
    both = v.join(s, ["location_id", "url"], "left").select(
        "location_id", "source", "url", F.lit(1).alias("in_v"), flag(F.col("_s")).alias("in_s"),
        "rate_v", "ct_v", "rate_s", "ct_s", "rank", F.col("is_competitor").alias("is_comp"),
    )
    only_s = s.join(v.select("location_id", "url"), ["location_id", "url"], "left_anti").select(
        "location_id", F.col("_s_src").alias("source"), "url", F.lit(0).alias("in_v"), F.lit(1).alias("in_s"),
        F.lit(None).cast("double").alias("rate_v"), F.lit(None).cast("int").alias("ct_v"),
        "rate_s", "ct_s", "rank", F.col("_s_comp").alias("is_comp"),
    )
    return both.unionByName(only_s).distinct()


def source_coverage(ranked: DataFrame, listings: DataFrame) -> DataFrame:
    """Each ranked (location, source) with the location's own listing url there; NULL marks a gap.

    Also carries the ranking row's industry and country for the suggestion reports.
    """
    own = (
        listings.where(F.col("is_competitor") == "F")
        .select(F.col("id").alias("location_id"), "source", "url")
        .distinct()
    )
    return ranked.join(own, ["location_id", "source"], "left").select(
        "location_id", "source", "src_rank", "weight", "url", "industry", "country_lookup"
    )


def missing_source_listings(coverage: DataFrame, locations: DataFrame) -> DataFrame:
    names = locations.select(F.col("id").alias("location_id"), "name")
    return coverage.where(F.col("url").isNull()).join(names, "location_id").select(
        "location_id", "source", "src_rank", "weight", "name"
    )


def _best_terms(best: DataFrame) -> DataFrame:
    return best.select("location_id", F.col("term").alias("b_term"), F.col("search_term_type").alias("b_type"))


def _location_names(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("id").alias("location_id"), "tenant_id", F.col("name").alias("location_name"))


def source_suggestions(
    coverage: DataFrame, sdw: DataFrame, best: DataFrame, enriched: DataFrame, locations: DataFrame
) -> DataFrame:
    """For each source gap, results in the best term type on that source's domains."""
    gaps = coverage.where(F.col("url").isNull()).select(
        "location_id", "source", "weight", "industry", "country_lookup"
    )
    doms = sdw.select("industry", "source", "country_lookup", "domain")
    r = enriched.select(
        "location_id", "domain", F.col("search_term_type").alias("b_type"), "rank", "rating",
        F.col("review_link_text").alias("reviews"), "google_places_link", "url",
    )
    return (
        gaps.join(doms, ["industry", "source", "country_lookup"])
        .join(_best_terms(best), "location_id")
        .join(r, ["location_id", "domain", "b_type"])
        .join(_location_names(locations), "location_id")
        .select(
            "tenant_id", "location_id", "location_name", "industry", "source", "weight",
            F.col("b_term").alias("term"), "rank", "domain", "rating", "reviews", "google_places_link", "url",
        )
    )


def google_suggestions(
    coverage: DataFrame, best: DataFrame, enriched: DataFrame, locations: DataFrame,
    places_source: str = PLACES_SOURCE,
) -> DataFrame:
    """For a missing map-place listing, results in the best term type that carry a places link."""
    gaps = coverage.where(F.col("url").isNull() & (F.col("source") == places_source)).select(
        "location_id", "source", "weight", "industry"
    )
    r = enriched.where(F.col("google_places_link").isNotNull()).select(
        "location_id", F.col("search_term_type").alias("b_type"), "rank", "rating",
        F.col("review_link_text").alias("reviews"), "google_places_link",
    )
    return (
        gaps.join(_best_terms(best), "location_id")
        .join(r, ["location_id", "b_type"])
        .join(_location_names(locations), "location_id")
        .select(
            "tenant_id", "location_id", "location_name", "industry", "source", "weight",
            F.col("b_term").alias("term"), "rank", "rating", "reviews", "google_places_link",
        )
    )


def _top_sources(coverage: DataFrame, latest: DataFrame) -> DataFrame:
    summ = latest.select(F.col("url").alias("db_url"), "num_display_ratings", "overall_rating")
    return (
        coverage.where(F.col("src_rank") <= 2)
        .select("location_id", "source", "src_rank", F.col("url").alias("db_url"))
        .join(summ, "db_url", "left")
    )


def _led_results(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("rank") >= 0).select(
        "location_id", F.col("top_src").alias("source"), "search_term_type", "rank",
        F.col("url").alias("serp_url"), "rating", F.col("review_link_text").alias("reviews"), "is_my_src",
    )


TOP_SOURCE_COLUMNS = [
    "location_id", "source", "src_rank", "db_url", "term", "search_term_type", "num_display_ratings",
    "overall_rating", "rank", "serp_url", "rating", "reviews", "is_my_src",
]


def top_source_results(coverage: DataFrame, searches: DataFrame, latest: DataFrame, enriched: DataFrame) -> DataFrame:
    """Top-two sources x searched terms, with listing summary and results those sources lead."""
    terms = searches.where(F.col("location_id").isNotNull())
    return (
        _top_sources(coverage, latest)
        .join(terms, "location_id")
        .join(_led_results(enriched), ["location_id", "source", "search_term_type"], "left")
        .select(*TOP_SOURCE_COLUMNS)
    )


def source_summary(coverage: DataFrame, searches: DataFrame, latest: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per (location, source, source rank, term type): own-source flag, listing gap share, ratings, best rank.

    Equal to aggregating top_source_results, but computed without forming its
    terms-by-results rows: every listing field is constant per source, and each led
    result repeats once per term, which changes neither a maximum nor a minimum.
    """
    types = searches.where(F.col("location_id").isNotNull()).select("location_id", "search_term_type").distinct()
    led = _led_results(enriched).groupBy("location_id", "source", "search_term_type").agg(
        F.max("is_my_src").alias("is_my_src"),
        F.min(F.coalesce("rank", F.lit(99))).alias("_min_rank"),
    )
    top = _top_sources(coverage, latest).join(types, "location_id")
    out = top.join(led, ["location_id", "source", "search_term_type"], "left")
    min_rank = F.coalesce("_min_rank", F.lit(99))
    return out.groupBy("location_id", "source", "src_rank", "search_term_type").agg(
        F.max("is_my_src").alias("is_my_src"),
        F.avg(flag(F.col("db_url").isNull()).cast("double")).alias("no_db_url"),
        F.avg("num_display_ratings").alias("avg_display_ratings"),
        F.avg("overall_rating").alias("avg_rating"),
        F.min(min_rank).cast("int").alias("min_rank"),
    )


def best_source_results(top: DataFrame, summary: DataFrame) -> DataFrame:
    """Top-source rows whose rank is missing or equals the best rank of their group."""
    s = summary.select(
        "location_id", "source", "src_rank", "search_term_type",
        F.col("min_rank").alias("_min_rank"), F.col("is_my_src").alias("is_my_src_n"),
    )
    keys = ["location_id", "source", "src_rank", "search_term_type"]
    j = top.join(s, keys, "left")
    best = j.where(F.col("rank").isNull() | (F.col("rank") == F.col("_min_rank")))
    return best.select(*top.columns, "is_my_src_n")


def visibility_overview(
    best: DataFrame,
    searches: DataFrame,
    term_counts: DataFrame,
    volume: DataFrame,
    summary: DataFrame,
    src_summary: DataFrame,
    profile: DataFrame,
) -> DataFrame:
    """One diagnostic row per best search (more when source ranks tie)."""
    m = searches.select(
        *SEARCH_KEY,
        F.col("sum_src_score").alias("_m_sum_src"),
        F.col("max_hp_score").alias("_m_max_hp"),
        F.col("num_srcs").alias("_m_num_srcs"),
    )
    b = join_null_safe(best, m, SEARCH_KEY, "inner")
    tc = term_counts.select("term", F.col("ct").alias("term_ct"))
    tv = volume.select("term", F.col("avg_tsc").alias("total_search_count"))
    u = summary.select(
        "location_id", "search_term_type", "term",
        F.col("sum_is_hp").alias("_u_hp"), F.col("sum_google").alias("_u_google"),
        F.col("sum_my_srcs").alias("_u_my"), F.col("min_hp_rank").alias("hp_rank"),
    )

    def rank_n(n: int) -> DataFrame:
        return src_summary.where(F.col("src_rank") == n).select(
            "location_id", "search_term_type",
            F.col("source").alias(f"src{n}"), F.col("min_rank").alias(f"src{n}_rank"),
            F.col("avg_rating").alias(f"src{n}_rating"), F.col("no_db_url").alias(f"_s{n}_nodb"),
            F.col("is_my_src").alias(f"_s{n}_my"),
        )

    hp = profile.select(F.col("id").alias("location_id"), "hp_count")
    j = (
        b.join(tc, "term", "left")
        .join(tv, "term", "left")
        .join(u, ["location_id", "search_term_type", "term"], "left")
        .join(rank_n(1), ["location_id", "search_term_type"], "left")
        .join(rank_n(2), ["location_id", "search_term_type"], "left")
        .join(hp, "location_id", "left")
    )
    broad = (
        (F.col("_m_sum_src") == 0)
        & ((F.col("total_search_count") >= 1000000) | (F.col("term_ct") >= 3))
        & (F.col("_s1_my") == 0)
        & (F.col("_s2_my") == 0)
        & (F.col("_u_hp") == 0)
    )
    return j.select(
        "location_id", "search_term_type", "term",
        flag(broad).alias("broad_term"),
        flag((F.col("_m_max_hp") <= 0.7) & (F.col("_m_num_srcs") == 0)).alias("bad_term"),
        flag((F.col("_u_google") == 0) & ((F.col("_u_hp") + F.col("_u_my")) > 0)).alias("missing_google"),
        "hp_rank",
        "src1", "src1_rank", "src1_rating",
        F.when(F.col("_s1_nodb") == 1, F.lit(-1)).otherwise(F.lit(1)).alias("src1_cat"),
        "src2", "src2_rank", "src2_rating",
        F.when(F.col("_s2_nodb") == 1, F.lit(-1)).otherwise(F.lit(1)).alias("src2_cat"),
        "term_ct", "total_search_count", "hp_count", "serp_score", "tot_score",
    )


def homepage_suggestions(best: DataFrame, searches: DataFrame, domains: DataFrame, scored: DataFrame) -> DataFrame:
    """For best searches of locations with no homepage on file, slots on domains scoring like a homepage."""
    m = searches.select(*SEARCH_KEY, "hp_group", F.round("max_hp_score", 9).alias("_mhs"))
    b = join_null_safe(best, m, SEARCH_KEY, "inner").where(F.col("hp_group") == -1).select(
        "tenant_id", "location_id", "term", "search_term_type", "hp_group", "_mhs"
    )
    a = domains.select(
        "location_id", "search_term_type", "domain", "max_hp_score", F.round("max_hp_score", 9).alias("_mhs")
    )
    i = scored.select("location_id", "search_term_type", "domain", "is_hp", "is_hp_domain", "rank", "url")
    return (
        b.join(a, ["location_id", "search_term_type", "_mhs"])
        .join(i, ["location_id", "search_term_type", "domain"])
        .select(
            "tenant_id", "location_id", "term", "hp_group", "is_hp", "is_hp_domain", "domain", "rank",
            "max_hp_score", "url",
        )
    )


def location_score_trend(visibility: DataFrame) -> DataFrame:
    v = visibility.where(F.col("location_id").isNotNull() & F.col("serp_score").isNotNull())
    return v.groupBy("location_id", "search_term_type", "search_date").agg(
        F.max("serp_score").alias("best_serp_score"),
        F.count(F.lit(1)).alias("searches"),
        F.avg("serp_score").alias("avg_serp_score"),
    )


def homepage_rank_trend(ranks: DataFrame) -> DataFrame:
    """Weekly (Monday-start) homepage visibility per location and term type."""
    found = F.col("min_hp_rank") < 99
    week = F.date_trunc("week", F.col("search_date")).cast("date")
    return ranks.groupBy("location_id", "search_term_type", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(found, 1)).alias("found"),
        F.min("min_hp_rank").alias("best_rank"),
        F.avg(F.when(found, F.col("min_hp_rank"))).alias("avg_found_rank"),
    )


def approx_domain_reach(located: DataFrame, exact_below: int = 200, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations and searches per result domain.

    A HyperLogLog++ sketch per domain gives the estimate with map-side partial
    aggregation, so no domain's values are ever gathered in one place. Domains
    whose estimate falls under ``exact_below`` are recounted exactly (their
    distinct values are few by construction), so small counts are exact.
    """
    d = located.where(F.col("domain").isNotNull()).select(
        "domain",
        "location_id",
        F.when(
            F.col("location_id").isNotNull(),
            F.struct(*[F.col(c) for c in SEARCH]),
        ).alias("_search"),
    )
    approx = d.groupBy("domain").agg(
        F.approx_count_distinct("location_id", rsd).alias("_loc_est"),
        F.approx_count_distinct(F.xxhash64("_search"), rsd).alias("_srch_est"),
        F.count("_search").alias("_srch_rows"),
    )
    small = approx.where(
        (F.col("_loc_est") < exact_below) | (F.col("_srch_est") < exact_below)
    ).select("domain")
    exact = (
        d.join(small, "domain", "left_semi")
        .groupBy("domain")
        .agg(
            F.countDistinct("location_id").alias("_loc_exact"),
            F.countDistinct("_search").alias("_srch_exact"),
        )
    )
    out = approx.join(exact, "domain", "left")

    def pick(est: str, ex: str):
        return F.when(F.col(ex).isNotNull() & (F.col(est) < exact_below), F.col(ex)).otherwise(F.col(est))

    return out.select(
        "domain",
        pick("_loc_est", "_loc_exact").cast("bigint").alias("locations"),
        F.when(F.col("_srch_rows") == 0, F.lit(0)).otherwise(pick("_srch_est", "_srch_exact")).cast("bigint").alias("searches"),
    )


QUARANTINE_RULES = ("unknown_location", "null_url", "bad_rank")


def quarantine_reason(located: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule (unknown location, NULL url, rank below 1), or NULL."""
    return located.withColumn(
        "reason",
        F.when(F.col("location_id").isNull(), F.lit("unknown_location"))
        .when(F.col("url").isNull(), F.lit("null_url"))
        .when(F.col("rank") < 1, F.lit("bad_rank")),
    )
