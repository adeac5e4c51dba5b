"""Cohorts, tokens, vocabulary and seed queries of the review search on made-up reviews, expected rows by hand."""

from __future__ import annotations

import pytest

from rankwise.plans import reviews as RV

LONG = "The doctor explained everything, and the staff stayed calm all day"


def test_cohort_leaves_out_other_care_types_and_tenants(spark):
    keep = ("keep", LONG, RV.COHORT_INDUSTRY, "Dr. Example", "1", "customer")
    changes = {
        "short": {1: "Too short"},
        "comment": {1: LONG + " DENTAL"},
        "no comment": {1: None},
        "industry": {2: "retail"},
        "name": {3: "Example Wellness"},
        "no name": {3: None},
        "tenant": {4: "4634"},
        "demo": {5: "demo"},
        "trial": {5: "trial"},
    }
    rows = [keep] + [tuple({**dict(enumerate(keep)), 0: name, **change}.values()) for name, change in changes.items()]
    reviews = spark.createDataFrame(rows, "id string, comment string, industry string, location_name string, tenant_id string, tenant_type string")
    assert {r["id"] for r in RV.review_cohort(reviews).collect()} == {"keep", "trial"}

    def picked(by: str, value: str) -> set[str]:
        return {r["id"] for r in RV.tenant_cohort(reviews, by, value).collect()}

    assert picked("industry", "ret") == {"industry"}
    assert picked("tenant_id", "4634") == {"tenant"}
    assert picked("tenant_name", "example WELL") == {"name"}
    with pytest.raises(ValueError):
        RV.tenant_cohort(reviews, "colour", "x")


@pytest.fixture(scope="module")
def tokens(spark):
    rows = [
        ("a", "The doctor, was kind; KIND and patient!"),
        ("b", "doctor late again\nwait too long"),
        ("c", "kind words only here once"),
        ("d", "four pieces not enough"),
        ("e", "the and to in is"),
    ]
    return RV.review_tokens(spark.createDataFrame(rows, "id string, comment string")).cache()


def test_tokens_vocabulary_and_counts(tokens):
    assert {r["id"]: r["tokens"] for r in tokens.collect()} == {
        "a": ["doctor", "kind", "kind", "patient"],
        "b": ["doctor", "late", "again", "wait", "too", "long"],
        "c": ["kind", "words", "only", "here", "once"],
        "e": [],
    }
    vocabulary = RV.token_vocabulary(tokens)
    assert {tuple(r) for r in vocabulary.collect()} == {("doctor", 0, 2, 2), ("kind", 1, 3, 2)}
    assert {tuple(r) for r in RV.bag_of_words(tokens, vocabulary).collect()} == {("a", 0, 1), ("a", 1, 2), ("b", 0, 1), ("c", 1, 1)}


def test_seed_queries(spark, tokens):
    vocabulary = RV.token_vocabulary(tokens)
    annotations = spark.createDataFrame(
        [(1, "Kind DOCTOR kind nobody", "history"), (2, "doctor", "history\nprice"), (3, "kind", "price"), (4, "kind", None)],
        f"id long, comment string, {RV.LABEL_COLUMN} string",
    )
    assert {tuple(r) for r in RV.seed_query(annotations, vocabulary, "history").collect()} == {(0, 2), (1, 2)}
    assert {tuple(r) for r in RV.seed_query(annotations, vocabulary, "history", ["price"]).collect()} == {(0, 1), (1, 2)}
    assert RV.seed_query(annotations, vocabulary, "unknown").count() == 0
    assert {(r["id"], r["token_id"], r["n"]) for r in RV.keyword_seed(tokens, vocabulary, "kind").collect()} == {("a", 0, 1), ("a", 1, 2)}
    assert RV.keyword_seed(tokens, vocabulary, "late").count() == 0  # seen once, so not in the vocabulary
