"""Reports for account managers on small made-up rows, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rankwise.plans import monitoring as M
from rankwise.plans.enrich import latest_summaries


def day(n: int) -> dt.date:
    return dt.date(2026, 1, n)


@pytest.fixture(scope="module")
def located(spark):
    """Made-up results of one industry; 5 January 2026 is a Monday."""
    rows = [
        ("L1", "name", "t", day(5), "a.x/1", "a.x", 3, "i"),
        ("L1", "name", "t", day(5), "a.x/1", "a.x", 1, "i"),
        ("L1", "name", "t", day(5), "b.x", "b.x", 2, "i"),
        ("L1", "name", "t", day(5), "c.x", "c.x", 4, "i"),
        ("L1", "name", "t", day(20), "a.x/1", "a.x", 2, "i"),
        ("L1", "name", "t", day(20), "c.x", "c.x", 3, "i"),
        ("L1", "name", "t", day(20), "d.x", "d.x", 99, "i"),
        ("L1", "name", "t", day(21), "d.x", "d.x", 99, "i"),
        ("L1", "category", "t", day(21), "d.x", "d.x", 1, "i"),
        ("L2", "name", "t", day(11), "a.x/1", "a.x", 2, "i"),
        ("L2", "name", "t", day(12), None, None, 2, "i"),
        (None, "name", "t", day(5), "a.x/1", "a.x", 1, "i"),
        ("L3", "name", "t", day(5), "a.x/1", "a.x", 1, None),
    ]
    names = "location_id string, search_term_type string, term string, search_date date, canonical string, domain string, rank int, industry string"
    return spark.createDataFrame(rows, names).selectExpr("*", "canonical AS url").repartition(3)


def test_movements_compare_with_the_previous_search(located):
    got = {(r["search_date"].day, r["page"]): (r["previous_date"].day, r["rank"], r["previous_rank"], r["movement"]) for r in M.result_movements(located).collect()}
    assert got == {
        (20, "a.x/1"): (5, 2, 1, "down"),
        (20, "b.x"): (5, None, 2, "gone"),
        (20, "c.x"): (5, 3, 4, "up"),
        (20, "d.x"): (5, 99, None, "new"),
        (21, "a.x/1"): (20, None, 2, "gone"),
        (21, "c.x"): (20, None, 3, "gone"),
        (21, "d.x"): (20, 99, 99, "same"),
    }
    assert M.result_movements(located.where("false")).count() == 0


def test_domain_shares_of_a_week_sum_to_one(spark, located):
    weights = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.2), (4, 0.05)], "position int, pos_parameter double")
    rows = M.domain_visibility_share(located, weights).collect()
    week = {r["domain"]: (r["searches"], r["visibility"], r["share"]) for r in rows if r["week_start"] == day(5)}
    assert week == {
        "a.x": (2, pytest.approx(0.75), pytest.approx(0.75 / 1.05)),
        "b.x": (1, pytest.approx(0.25), pytest.approx(0.25 / 1.05)),
        "c.x": (1, pytest.approx(0.05), pytest.approx(0.05 / 1.05)),
    }
    assert {r["industry"] for r in rows} == {"i"}
    hidden = M.domain_visibility_share(located.where("rank = 99"), weights).collect()
    assert [(r["visibility"], r["share"]) for r in hidden] == [(0.0, None)]


def test_review_targets(spark):
    profile = spark.createDataFrame([("L1", "i"), ("L2", "i"), ("L3", "unlisted"), ("L4", None)], "id string, industry string")
    listings = spark.createDataFrame(
        [("L1", "A", "u1", "F"), ("L1", "B", "u1", "F"), ("L1", "B", "u2", "F"), ("L1", "B", "u3", "T"), ("L2", "A", "u4", "F"), ("L3", "A", "u2", "F")],
        "id string, source string, url string, is_competitor string",
    )
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    summaries = spark.createDataFrame(
        [("u1", 90, 1.0, old), ("u1", 4, 3.0, new), ("u2", None, 5.0, new), ("u3", 50, 1.0, new)],
        "url string, num_ratings int, overall_rating double, created_date timestamp",
    )
    industries = spark.createDataFrame([("i", "cat"), ("unlisted", "other")], "id string, category string")
    thresholds = spark.createDataFrame(
        [("i", "DEFAULT", 4.0, 3, 10), ("i", "US", 4.5, 70, 100)],
        "id string, country string, average_star_rating double, min_number_total_reviews int, ideal_review_num int",
    )
    got = M.review_targets(profile, listings, latest_summaries(summaries), M.default_thresholds(industries, thresholds))
    assert {r["location_id"]: tuple(r)[1:] for r in got.collect()} == {
        "L1": ("i", "cat", 4, 4.0, 4.0, 0, 6),
        "L2": ("i", "cat", 0, None, 4.0, 3, 10),
        "L3": ("unlisted", "other", 0, 5.0, None, None, None),
        "L4": (None, None, 0, None, None, None, None),
    }


def test_scorecard_weighs_each_location_once(spark):
    profile = spark.createDataFrame([("L1", 1), ("L2", 1), ("L3", 1), ("L4", 2)], "id string, tenant_id long")
    ranks = spark.createDataFrame([("L1", 99), ("L1", 3), ("L2", 99), (None, 1)], "location_id string, min_hp_rank int")
    best = spark.createDataFrame([("L1", 500), ("L1", 700), ("L2", 100), ("L3", None)], "location_id string, serp_score int")
    gaps = spark.createDataFrame([("L1", "A"), ("L1", "B"), ("L3", "A")], "location_id string, source string")
    targets = spark.createDataFrame([("L1", 0), ("L2", 5), ("L3", None), ("L4", None)], "location_id string, to_minimum long")
    complaints = spark.createDataFrame([("L2", "p", 3), ("L2", "q", 4)], "location_id string, domain string, results long")
    got = M.tenant_scorecard(profile, ranks, best, gaps, targets, complaints)
    assert {r["tenant_id"]: tuple(r)[1:] for r in got.collect()} == {1: (3, 2, 1, 400.0, 3, 1, 7), 2: (1, 0, 0, None, 0, 0, 0)}
