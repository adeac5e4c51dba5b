"""Search results are moved as seldom as possible, and a busy location is spread over several tasks."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rankwise.plans import enrich as E
from rankwise.plans.scoring_plan import ScoringPlan
from table_folders import data_dir


def test_scoring_moves_stored_results_by_url_only(spark, capsys):
    """All other joins of a result are with small stored tables, whose size Spark knows."""
    plan = ScoringPlan.from_path(spark, data_dir("sf0.01"))
    plan.score_inputs.explain()
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", capsys.readouterr().out)
    assert set(keys) == {"url"} or not keys


def test_busy_locations_give_the_same_results(spark):
    plan = ScoringPlan.from_path(spark, data_dir("odd"))
    serp, tenants = plan.t("serp_results"), plan.t("tenants")
    facts = plan.profile.withColumns({"listings": F.lit(None).cast("string"), "places": F.lit(None).cast("string")})
    columns = ["id", "term", "search_date", "rank", "url", "location_id", "industry", "country", "hp", "hp_count"]
    expected = E.locate_results(E.distinct_results(serp), plan.profile, tenants).select(*columns)
    spread = E.locate_distinct_results(serp, facts, tenants, most=5).select(*columns)
    assert E.busy_locations(serp, 5).count() > 1
    assert sorted(map(str, spread.collect())) == sorted(map(str, expected.collect()))


def test_listing_statistics_are_moved_before_the_leading_source_is_known(spark):
    """One entry per source of the location, of which the result's leading source picks one."""
    stats = spark.createDataFrame(
        [("a", "X", "F", 2, 10.0, 4.5), ("a", "Y", "F", 1, None, 3.0), ("a", "Z", "T", 1, 7.0, 1.0), (None, "X", "F", 9, 9.0, 9.0)],
        "id string, source string, is_competitor string, ct long, num_ratings double, overall_rating double",
    )
    results = spark.createDataFrame([(1, "a", "X"), (2, "a", "Y"), (3, "a", "Z"), (4, "b", "X"), (5, None, "X")], "id long, location_id string, lead string")
    moved = E.attach_listing_stats(results.drop("lead"), stats).join(results.select("id", F.col("lead").alias("dom_src")), "id")
    found = {r["id"]: (r["sum_srcs"], r["src_rating"], r["src_revs"]) for r in E.leading_source_stats(moved).collect()}
    assert found == {1: (2, 4.5, 10.0), 2: (1, 3.0, None), 3: (0, 0.0, 0.0), 4: (0, 0.0, 0.0), 5: (0, 0.0, 0.0)}


def exchanges(df, capsys) -> int:
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_listings_are_moved_once_to_their_locations(spark, capsys):
    listings = ScoringPlan.from_path(spark, data_dir("sf0.01")).t("source_listings")
    assert exchanges(E.own_listings(listings).groupBy("id").count(), capsys) == 1


def test_coverage_drops_repeated_listings_once(spark, capsys):
    """One move makes the location's own listings distinct; those of the ranking come first."""
    plan = ScoringPlan.from_path(spark, data_dir("sf0.01"))
    ranked = exchanges(plan.location_source_rank, capsys)
    assert exchanges(plan.coverage, capsys) <= ranked + 1


def test_baseline_sums_need_only_rated_results(spark):
    """Results without a rating or a review count are not moved to their locations; repeated ones count once."""
    columns = "id long, tenant_id long, location_code string, rank int, rating string, review_link_text string, url string, has_map boolean, google_places_link string"
    reviews = "https://reviews.example/a"
    results = spark.createDataFrame(
        [
            (1, 7, "A", 2, "0.50", "10", reviews, None, None),
            (1, 7, "A", 2, "0.50", "10", reviews, None, None),
            (2, 7, "B", 4, "1.00", "30", reviews, False, None),
            (3, 7, "A", 9, "", "10", reviews, None, None),
            (4, 7, "A", 9, "0.50", None, reviews, None, None),
            (5, 7, "A", 9, "4.5", "10", reviews, True, None),
            (6, 7, "A", 9, "4.5", "10", reviews, None, "https://maps.places.example/x"),
            (7, 8, "C", 5, "0.80", "20", reviews, None, None),
        ],
        columns,
    )
    locations = spark.createDataFrame([("7_A", 7, "A", "a", "http://a.example", "US", "dental")], "id string, tenant_id long, code string, name string, web string, country string, industry string")
    tenants = spark.createDataFrame([(7, "dental")], "id long, industry string")
    rated = E.locate_rated_results(results, E.location_profile(locations, tenants), tenants)
    assert sorted(r["id"] for r in rated.collect()) == [1, 2, 7]
    found = {r["industry"]: (r["domain"], r["ct"], r["sum_rank"], r["sum_rating"], r["sum_reviews"]) for r in E.baseline_sums(rated).collect()}
    assert found == {"dental": ("reviews.example", 2, 6.0, 1.5, 40.0), None: ("reviews.example", 1, 5.0, 0.8, 20.0)}
