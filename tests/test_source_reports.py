"""Top-source reports and listing suggestions of one made-up location, with rows worked out by hand."""

from __future__ import annotations

import pytest

from rankwise.plans import reports as R


@pytest.fixture(scope="module")
def tables(spark):
    """Source A has a listing and leads two category results; B has none and leads one name result."""
    frame = spark.createDataFrame
    return {
        "coverage": frame(
            [("L1", "A", 1, "a1", 0.5, "x", "US"), ("L1", "B", 2, None, 0.4, "x", "US"), ("L1", "GOOGLE_PLACES", 3, None, 0.3, "x", "US")],
            "location_id string, source string, src_rank int, url string, weight double, industry string, country_lookup string",
        ),
        "searches": frame([("L1", "plumber", "category"), ("L1", "joes", "name"), (None, "lost", "name")], "location_id string, term string, search_term_type string"),
        "latest": frame([("a1", 10, 4.5), ("other", 3, 1.0)], "url string, num_display_ratings int, overall_rating double"),
        "enriched": frame(
            [
                ("L1", "a.example", "category", 3, "0.9", "5 reviews", None, "u1", "A", 1),
                ("L1", "a.example", "category", 7, "0.8", None, None, "u2", "A", 0),
                ("L1", "a.example", "category", -1, None, None, None, "u0", "A", 1),
                ("L1", "b.example", "category", 5, "0.7", "2", "maps/x", "u3", None, 0),
                ("L1", "b.example", "name", 2, "0.6", "1", None, "u4", "B", 0),
                ("L2", "b.example", "category", 1, "0.5", "9", "maps/y", "u5", "A", 0),
            ],
            "location_id string, domain string, search_term_type string, rank int, rating string, review_link_text string, "
            "google_places_link string, url string, top_src string, is_my_src int",
        ),
        "best": frame([("L1", "plumber", "category")], "location_id string, term string, search_term_type string"),
        "locations": frame([("L1", 7, "Joe's")], "id string, tenant_id long, name string"),
    }


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_top_sources_and_their_best_results(tables):
    inputs = [tables[t] for t in ("coverage", "searches", "latest", "enriched")]
    top, summary = R.top_source_results(*inputs), R.source_summary(*inputs)
    first = ("L1", "A", 1, "a1", "plumber", "category", 10, 4.5, 3, "u1", "0.9", "5 reviews", 1)
    second = ("L1", "A", 1, "a1", "plumber", "category", 10, 4.5, 7, "u2", "0.8", None, 0)
    others = [
        ("L1", "A", 1, "a1", "joes", "name", 10, 4.5, None, None, None, None, None),
        ("L1", "B", 2, None, "plumber", "category", None, None, None, None, None, None, None),
        ("L1", "B", 2, None, "joes", "name", None, None, 2, "u4", "0.6", "1", 0),
    ]
    assert _rows(top) == sorted([first, second, *others], key=str)
    own = {("A", "category"): 1, ("A", "name"): None, ("B", "category"): None, ("B", "name"): 0}
    assert _rows(summary) == sorted([
        ("L1", "A", 1, "category", 1, 0.0, 10.0, 4.5, 3),
        ("L1", "A", 1, "name", None, 0.0, 10.0, 4.5, 99),
        ("L1", "B", 2, "category", None, 1.0, None, None, 99),
        ("L1", "B", 2, "name", 0, 1.0, None, None, 2),
    ], key=str)
    assert _rows(R.best_source_results(top, summary)) == sorted([(*r, own[r[1], r[5]]) for r in (first, *others)], key=str)


def test_suggestions_for_missing_listings(spark, tables):
    coverage, best, enriched, locations = (tables[t] for t in ("coverage", "best", "enriched", "locations"))
    domains = spark.createDataFrame([("x", "B", "US", "b.example"), ("x", "A", "US", "a.example"), ("y", "B", "US", "a.example")], "industry string, source string, country_lookup string, domain string")
    assert _rows(R.source_suggestions(coverage, domains, best, enriched, locations)) == [
        (7, "L1", "Joe's", "x", "B", 0.4, "plumber", 5, "b.example", "0.7", "2", "maps/x", "u3")
    ]
    assert _rows(R.google_suggestions(coverage, best, enriched, locations)) == [
        (7, "L1", "Joe's", "x", "GOOGLE_PLACES", 0.3, "plumber", 5, "0.7", "2", "maps/x")
    ]
