"""Declared schemas of every input table.

Inputs are validated against these on entry: a table whose column names or
types differ fails the job with the table named, before anything is written.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SERP_RESULTS = _schema(
    ("id", LongType()),
    ("search_term_type", StringType()),
    ("term", StringType()),
    ("search_date", DateType()),
    ("rank", IntegerType()),
    ("subrank", IntegerType()),
    ("has_map", BooleanType()),
    ("page", IntegerType()),
    ("has_indents", BooleanType()),
    ("indent_count", IntegerType()),
    ("url", StringType()),
    ("rating", StringType()),
    ("review_link_text", StringType()),
    ("google_places_link", StringType()),
    ("tenant_id", LongType()),
    ("location_code", StringType()),
    ("total_search_count", LongType()),
)

BUSINESS_LOCATIONS = _schema(
    ("id", StringType()),
    ("tenant_id", LongType()),
    ("code", StringType()),
    ("name", StringType()),
    ("web", StringType()),
    ("country", StringType()),
    ("industry", StringType()),
)

TENANTS = _schema(("id", LongType()), ("industry", StringType()))

SOURCE_LISTINGS = _schema(
    ("id", StringType()),
    ("source", StringType()),
    ("url", StringType()),
    ("is_competitor", StringType()),
)

SOURCE_WEIGHTS = _schema(
    ("id", StringType()),
    ("industry", StringType()),
    ("country", StringType()),
    ("weight", DoubleType()),
)

LOCATION_SOURCE_WEIGHTS = _schema(
    ("id", StringType()),
    ("country", StringType()),
    ("industry", StringType()),
    ("source", StringType()),
    ("weight", DoubleType()),
)

RATING_SUMMARIES = _schema(
    ("url", StringType()),
    ("num_ratings", IntegerType()),
    ("num_display_ratings", IntegerType()),
    ("num_scored_ratings", IntegerType()),
    ("overall_rating", DoubleType()),
    ("created_date", TimestampNTZType()),
)

POSITION_WEIGHTS = _schema(("position", IntegerType()), ("pos_parameter", DoubleType()))

BAD_DOMAINS = _schema(("domain", StringType()), ("bad_value", DoubleType()))

PRIOR_SCORES = _schema(("id", StringType()), ("score", DoubleType()))

REVIEWS = _schema(
    ("id", StringType()),
    ("comment", StringType()),
    ("industry", StringType()),
    ("location_name", StringType()),
    ("tenant_id", StringType()),
    ("tenant_type", StringType()),
)

REVIEW_ANNOTATIONS = _schema(
    ("id", LongType()),
    ("comment", StringType()),
    ("what_topics_is_this_review_about", StringType()),
)

REVIEW_RATINGS = _schema(("id", StringType()), ("normalized_rating", DoubleType()))

INDUSTRIES = _schema(("id", StringType()), ("category", StringType()))

INDUSTRY_THRESHOLDS = _schema(
    ("id", StringType()),
    ("country", StringType()),
    ("average_star_rating", DoubleType()),
    ("characteristic_frequency", DoubleType()),
    ("ideal_review_num", IntegerType()),
    ("min_number_total_reviews", IntegerType()),
)

# Table name -> declared schema, in the order the scoring and review jobs list them.
SCHEMAS: dict[str, StructType] = {
    "serp_results": SERP_RESULTS,
    "business_locations": BUSINESS_LOCATIONS,
    "tenants": TENANTS,
    "source_listings": SOURCE_LISTINGS,
    "source_weights": SOURCE_WEIGHTS,
    "location_source_weights": LOCATION_SOURCE_WEIGHTS,
    "rating_summaries": RATING_SUMMARIES,
    "position_weights": POSITION_WEIGHTS,
    "bad_domains": BAD_DOMAINS,
    "prior_scores": PRIOR_SCORES,
    "reviews": REVIEWS,
    "review_annotations": REVIEW_ANNOTATIONS,
    "review_ratings": REVIEW_RATINGS,
    "industries": INDUSTRIES,
    "industry_thresholds": INDUSTRY_THRESHOLDS,
}

SCORING_TABLES = (
    "serp_results",
    "business_locations",
    "tenants",
    "source_listings",
    "source_weights",
    "location_source_weights",
    "rating_summaries",
    "position_weights",
    "bad_domains",
    "prior_scores",
)

REVIEW_TABLES = ("reviews", "review_annotations")
