"""Reports for account managers: page movements, domain shares, complaint sites, review targets, scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.plans.reports import SEARCH

TERM = ["location_id", "search_term_type", "term"]
DEFAULT_THRESHOLDS = "DEFAULT"


def result_movements(located: DataFrame) -> DataFrame:
    """Each search against the one before it for the same location and term, page by page.

    Every page of a search is one row for that search and one for the next; grouping both
    by page puts the two ranks side by side, without joining results with results. Only
    the distinct search dates of a term pass through a window.
    """
    pages = (
        located.where(F.col("location_id").isNotNull() & F.col("url").isNotNull())
        .groupBy(*SEARCH, F.col("canonical").alias("page"))
        .agg(F.min("rank").alias("rank"))
    )
    by_date = Window.partitionBy(*TERM).orderBy("search_date")
    dates = pages.select(*SEARCH).distinct().withColumns(
        {"_before": F.lag("search_date").over(by_date), "_after": F.lead("search_date").over(by_date)}
    )
    shown = pages.join(dates, SEARCH)
    now = shown.select(*SEARCH, "page", F.col("_before").alias("previous_date"), "rank", F.lit(None).cast("int").alias("previous_rank"))
    then = shown.select(
        *TERM, F.col("_after").alias("search_date"), "page", F.col("search_date").alias("previous_date"),
        F.lit(None).cast("int").alias("rank"), F.col("rank").alias("previous_rank"),
    )
    both = now.unionByName(then).where(F.col("search_date").isNotNull() & F.col("previous_date").isNotNull())
    rank, before = F.col("rank"), F.col("previous_rank")
    return (
        both.groupBy(*SEARCH, "page", "previous_date")
        .agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"))
        .withColumn(
            "movement",
            F.when(before.isNull(), "new").when(rank.isNull(), "gone").when(rank < before, "up")
            .when(rank > before, "down").otherwise("same"),
        )
    )


def domain_visibility_share(located: DataFrame, position_weights: DataFrame) -> DataFrame:
    """Weekly share of position-weighted visibility per industry, term type and domain.

    A domain counts once in a search, at its best rank.
    """
    weights = position_weights.select(F.col("position").alias("rank"), "pos_parameter")
    group = ["industry", "search_term_type", "week_start"]
    domains = (
        located.where(F.col("location_id").isNotNull() & F.col("industry").isNotNull() & F.col("domain").isNotNull())
        .groupBy("industry", *SEARCH, "domain")
        .agg(F.min("rank").alias("rank"))
        .join(weights, "rank", "left")
        .withColumn("week_start", F.date_trunc("week", "search_date").cast("date"))
        .groupBy(*group, "domain")
        .agg(F.count("*").alias("searches"), F.sum(F.coalesce("pos_parameter", F.lit(0.0))).alias("visibility"))
    )
    totals = domains.groupBy(*group).agg(F.sum("visibility").alias("_total"))
    return domains.join(totals, group).select(
        *group, "domain", "searches", "visibility", F.try_divide("visibility", "_total").alias("share")
    )


def complaint_results(results: DataFrame, bad_domains: DataFrame) -> DataFrame:
    """Results on complaint sites, with the site's value."""
    return results.join(bad_domains.select("domain", "bad_value"), "domain")


def complaint_sites(located: DataFrame) -> DataFrame:
    """Per location and complaint site: when it appears, how high and how often."""
    return located.where(F.col("location_id").isNotNull()).groupBy("location_id", "domain").agg(
        F.min("search_date").alias("first_seen"),
        F.max("search_date").alias("last_seen"),
        F.min("rank").alias("best_rank"),
        F.count("*").alias("results"),
        F.max("bad_value").alias("bad_value"),
    )


def default_thresholds(industries: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Category and default-country review thresholds of each industry; NULL where either table lacks it."""
    defaults = thresholds.where(F.col("country") == DEFAULT_THRESHOLDS).dropDuplicates(["id"]).drop("country")
    return industries.select("id", "category").join(defaults, "id", "full").withColumnRenamed("id", "industry")


def review_targets(profile: DataFrame, listings: DataFrame, latest: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each location's reviews on its own listings, and how many it lacks by its industry's thresholds."""
    own = listings.where(F.col("is_competitor") == "F").select("id", "url").distinct()
    rated = own.join(latest.select("url", "num_ratings", "overall_rating"), "url").groupBy("id").agg(
        F.sum(F.coalesce("num_ratings", F.lit(0))).alias("_reviews"), F.avg("overall_rating").alias("avg_rating")
    )
    reviews = F.coalesce("_reviews", F.lit(0)).cast("bigint")

    def lacking(wanted: str):
        return F.when(F.col(wanted).isNotNull(), F.greatest(F.col(wanted) - reviews, F.lit(0))).cast("bigint")

    return (
        profile.select("id", "industry").join(rated, "id", "left").join(thresholds, "industry", "left")
        .select(
            F.col("id").alias("location_id"), "industry", "category", reviews.alias("reviews"), "avg_rating",
            "average_star_rating", lacking("min_number_total_reviews").alias("to_minimum"),
            lacking("ideal_review_num").alias("to_ideal"),
        )
    )


def tenant_scorecard(
    profile: DataFrame, ranks: DataFrame, best: DataFrame, gaps: DataFrame, targets: DataFrame, complaints: DataFrame
) -> DataFrame:
    """One row per tenant over all its locations; every input is first reduced to one row per location."""

    def per_location(df: DataFrame, measure) -> DataFrame:
        return df.groupBy("location_id").agg(measure)

    locations = profile.select("tenant_id", F.col("id").alias("location_id"))
    for part in (
        per_location(ranks, F.min("min_hp_rank").alias("hp_rank")),
        per_location(best, F.max("serp_score").alias("serp_score")),
        per_location(gaps, F.count("*").alias("gaps")),
        targets.select("location_id", "to_minimum"),
        per_location(complaints, F.sum("results").alias("complaints")),
    ):
        locations = locations.join(part, "location_id", "left")
    return locations.groupBy("tenant_id").agg(
        F.count("*").alias("locations"),
        F.count("hp_rank").alias("searched"),
        F.count_if(F.col("hp_rank") < 99).alias("found"),
        F.avg("serp_score").alias("avg_serp_score"),
        F.coalesce(F.sum("gaps"), F.lit(0)).alias("listing_gaps"),
        F.count_if(F.col("to_minimum") > 0).alias("below_minimum"),
        F.coalesce(F.sum("complaints"), F.lit(0)).alias("complaint_results"),
    )
