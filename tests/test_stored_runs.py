"""Stored runs: every input state has its own run, and replaced tables are read anew."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from rankwise.plans import reviews as RV
from rankwise.plans import scores as S
from rankwise.plans import scoring_jobs as SJ
from rankwise.sources.sinks import StageStore
from table_folders import data_dir


def test_runs_of_other_inputs_stay_apart_and_replaced_tables_count(spark, tmp_path):
    tables = tmp_path / "tables"
    shutil.copytree(data_dir("sf0.001"), tables, copy_function=shutil.copyfile)
    first = SJ.search_visibility_scoring(spark, str(tables), out_dir=str(tmp_path / "out")).count()
    flags = SJ.homepage_flags(spark, str(tables)).count()

    results = tables / "serp_results.parquet"
    kept = pq.read_table(results).slice(0, 500)
    whole = Path(tmp_path / "whole.parquet")
    shutil.copyfile(results, whole)
    pq.write_table(kept, results)
    fewer = SJ.search_visibility_scoring(spark, str(tables), out_dir=str(tmp_path / "out")).count()
    assert SJ.homepage_flags(spark, str(tables)).count() < flags
    assert 0 < fewer <= first
    shutil.copyfile(whole, results)
    assert SJ.search_visibility_scoring(spark, str(tables), out_dir=str(tmp_path / "out")).count() == first


def test_only_completed_stages_are_read_back(spark, tmp_path):
    store, built = StageStore(spark, str(tmp_path)), []

    def build():
        built.append(1)
        return spark.range(3)

    assert store.read("stage") is None
    assert store.stage("stage", build).count() == store.stage("stage", build).count() == 3
    assert len(built) == 1


def test_keyword_seen_once_is_no_seed(spark):
    tokens = spark.createDataFrame([("a", ["rare", "kind", "kind"]), ("b", ["kind", "nurse", "nurse"])], "id string, tokens array<string>")
    vocabulary = RV.token_vocabulary(tokens)
    assert RV.keyword_seed(tokens, vocabulary, "rare").count() == 0
    rows = RV.keyword_seed(tokens, vocabulary, "nurse").join(vocabulary, "token_id").select("id", "token", "n").collect()
    assert sorted(map(tuple, rows)) == [("b", "kind", 1), ("b", "nurse", 2)]


def test_search_totals_of_map_rows_and_missing_scores(spark):
    """Map rows add 0 to the source scores; a search whose source scores are all missing has no total."""
    columns = {"num_results": 1, "num_hp": 0, "ct_like_hp": 0, "max_hp_score": 0.0, "max_goog_score": 1.0, "w_else": 0.5, "max_indents": 0, "max_map": 0, "hp_google": 0, "hp_goog_rating": 0.0, "hp_reviews": 0.0, "hp_group": 0, "max_w_map": 1.0, "max_w_indent": 0.0, "is_my_src": 0}
    rows = spark.createDataFrame([("maps", 1, 5.0), ("missing", 0, None), ("source", 0, 2.0)], "term string, is_google int, max_src_score double")
    key = {c: F.lit(None).cast("string") for c in S.SEARCH_KEY if c != "term"}
    found = S.search_scores(rows.withColumns({**{c: F.lit(v) for c, v in columns.items()}, **key}))
    totals = {r["term"]: (r["sum_src_score"], r["tot_score"]) for r in found.collect()}
    assert totals == {"maps": (0.0, 2.5), "missing": (None, None), "source": (2.0, 4.5)}
