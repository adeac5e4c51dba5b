"""Stored scores equal scores of all results at once, and only touched industries are written."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

from pyspark.sql import functions as F

from rankwise.plans import enrich as E
from rankwise.plans import scoring_jobs as SJ
from rankwise.plans.scores import SEARCH_KEY, VISIBILITY_COLUMNS
from rankwise.plans.stored_scores import StoredScores
from rankwise.sources.sinks import write_table
from rankwise.sources.tables import TableSet
from table_folders import data_dir

AS_OF = dt.date(2024, 1, 1)


def _by_search(scores):
    return {tuple(r[k] for k in SEARCH_KEY): r[len(SEARCH_KEY) :] for r in scores.select(*VISIBILITY_COLUMNS).collect()}


def _equal(a, b) -> bool:
    """Baselines are added up in another order, which may change the last digits."""
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)) for x, y in zip(a, b, strict=True))


def _files(folder: Path) -> dict[str, int]:
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_deliveries_add_up_and_leave_other_industries_alone(spark, tmp_path):
    tables = TableSet(spark, data_dir("odd"))
    results = tables["serp_results"].dropDuplicates(["id"])
    profile = E.location_profile(tables["business_locations"], tables["tenants"])
    located = write_table(E.locate_results(results, profile, tables["tenants"]), str(tmp_path / "located"))
    hot = located.where("industry IS NOT NULL").groupBy("industry").count().orderBy(F.desc("count")).first()[0]
    is_late = (F.col("industry") == hot) & (F.col("id") % 2 != 0)
    late = located.where(is_late).select(results.columns)
    stored = StoredScores(tables, str(tmp_path), AS_OF)
    assert stored.scores().count() == 0

    stored.add(located.where(~F.coalesce(is_late, F.lit(False))).select(results.columns), 0)
    before = _files(tmp_path / "scores")
    others = {f for f in before if f"of_industry={hot}/" not in f}
    stored.add(late, 1)
    stored.add(late, 1)
    stored.add(results.limit(0), 2)
    after = _files(tmp_path / "scores")
    assert others and all(after.get(f) == before[f] for f in others)

    got, want = _by_search(stored.scores()), _by_search(SJ.visibility_scores(spark, data_dir("odd")))
    assert got.keys() == want.keys()
    assert [search for search in want if not _equal(got[search], want[search])] == []
