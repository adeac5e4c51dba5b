"""Streaming jobs equal their batch forms; the latent semantic index equals a dense SVD."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import compare, duck
from rankwise.plans import review_jobs as RJ
from rankwise.plans import reviews as RV
from rankwise.plans import scoring_jobs as SJ
from rankwise.plans.reference_sql import NEGATIVE_CONTENT_ALERTS_SQL
from rankwise.sources.tables import TableSet, read_table
from rankwise.streaming import jobs as ST
from table_folders import data_dir


def test_dedup_stream_keeps_each_result_once(spark):
    tables = data_dir("odd")
    got = ST.results_dedup_stream(spark, tables)
    source = read_table(spark, tables, "serp_results")
    assert got.count() == source.select("id").distinct().count()
    distinct = source.distinct()
    assert got.exceptAll(distinct).count() == 0 and distinct.exceptAll(got).count() == 0


def test_streaming_homepage_rank_equals_batch(spark):
    tables = data_dir("odd")
    stream = ST.streaming_homepage_rank(spark, tables)
    batch = SJ.homepage_rank(spark, tables)
    assert sorted(stream.columns) == sorted(batch.columns)
    stream = stream.select(*batch.columns)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_complaint_alerts_equal_reference_sql(spark):
    tables = data_dir("odd")
    assert compare(ST.negative_content_alerts(spark, tables), duck(tables), NEGATIVE_CONTENT_ALERTS_SQL) is None


JOBS = {
    ST.results_dedup_stream: lambda spark, tables: TableSet(spark, tables)["serp_results"].distinct(),
    ST.streaming_homepage_rank: SJ.homepage_rank,
    ST.negative_content_alerts: lambda spark, tables: ST.negative_content_alerts(spark, tables),
    ST.streaming_search_scores: SJ.visibility_scores,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stopped_stream_goes_on_where_it_was(spark, tmp_path, job):
    """The table's files arrive in two parts with repeated rows; the job is stopped between them."""
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    for file in Path(data_dir("sf0.001")).glob("*.parquet"):
        if file.name != "serp_results.parquet":
            (tables / file.name).symlink_to(file)
    results = read_table(spark, data_dir("sf0.001"), "serp_results")
    target = str(tables / "serp_results.parquet")
    results.where("id % 3 = 0").coalesce(1).write.parquet(target)
    job(spark, str(tables), out_dir=out).count()
    results.where("id % 3 > 0 OR id % 2 = 0").coalesce(1).write.mode("append").parquet(target)
    got, want = job(spark, str(tables), out_dir=out), JOBS[job](spark, str(tables))
    rounded = [F.round(c, 7).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    got, want = got.select(rounded), want.select(rounded)
    assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rating_bands(spark):
    matches = spark.createDataFrame([(i, f"r{i}") for i in range(6)], "row_index int, id string")
    ratings = spark.createDataFrame([("r0", 0.3), ("r1", 0.31), ("r2", 0.7), ("r3", None), ("r4", 0.0), ("other", 1.0)], "id string, normalized_rating double")
    got = {r["id"]: r["band"] for r in RV.rating_bands(matches, ratings).collect()}
    assert got == {"r0": "negative", "r1": "neutral", "r2": "positive", "r3": None, "r4": "negative", "r5": None}


@pytest.fixture(scope="module")
def plan(spark):
    return RJ.ReviewPlan.from_path(spark, data_dir("odd"))


def _dense(plan):
    vocab = {r["token_id"]: r["token"] for r in plan.vocabulary.collect()}
    ids = sorted({r["id"] for r in plan.bag.select("id").collect()})
    row = {i: k for k, i in enumerate(ids)}
    a = np.zeros((len(ids), len(vocab)))
    for r in plan.bag.collect():
        a[row[r["id"]], r["token_id"]] = r["n"]
    return a, ids


def test_lsi_singular_values_and_vectors_equal_dense_svd(plan):
    a, ids = _dense(plan)
    s = np.linalg.svd(a, compute_uv=False)
    values, loadings = plan.model
    got = [r["singular_value"] for r in values.orderBy("topic").collect()]
    k = len(got)
    assert k == min(RJ.LSI_TOPICS, np.linalg.matrix_rank(a))
    assert np.allclose(got, s[:k], rtol=1e-6, atol=1e-6)
    v = np.zeros((a.shape[1], k))
    for r in loadings.collect():
        v[r["token_id"]] = r["loadings"]
    for t in range(k):
        assert v[np.abs(v[:, t]).argmax(), t] > 0
    want = a @ v
    vectors = {r["id"]: r["vector"] for r in plan.vectors.collect()}
    for i, rid in enumerate(ids):
        assert np.allclose(vectors[rid], want[i], atol=1e-6)


def test_similarity_is_cosine_with_the_seed_query(plan):
    q = np.array(plan.query)
    qn = np.linalg.norm(q)
    for r in plan.similarity.join(plan.vectors, "id").collect():
        v = np.array(r["vector"])
        vn = np.linalg.norm(v)
        want = 0.0 if vn == 0 or qn == 0 else float(v @ q / (vn * qn))
        assert math.isclose(r["similarity_score"], want, rel_tol=1e-7, abs_tol=1e-9)


def test_top_similar_orders_by_score_then_id(spark, plan):
    reviews = read_table(spark, data_dir("odd"), "reviews")
    top = RV.top_similar(plan.similarity, reviews, 25).orderBy("row_index").collect()
    scores = sorted(((-r["similarity_score"], r["id"]) for r in plan.similarity.collect()))[:25]
    assert [(r["id"]) for r in top] == [i for _, i in scores]
    assert [r["row_index"] for r in top] == list(range(len(top)))
    assert all(c is None or c.isascii() for c in (r["comment"] for r in top))


@pytest.mark.parametrize("n", [1, 37, 400, 10_000])
def test_review_sample_is_the_bottom_n_by_seeded_hash(spark, n):
    cohort = read_table(spark, data_dir("odd"), "reviews").select("id", "comment")
    got = sorted(r["id"] for r in RV.review_sample(cohort, n, 7).collect())
    everything = cohort.withColumn("_h", F.xxhash64(F.lit(7), F.col("id"))).orderBy("_h", "id")
    want = sorted(r["id"] for r in everything.limit(n).collect())
    assert got == want and len(got) == min(n, cohort.count())
