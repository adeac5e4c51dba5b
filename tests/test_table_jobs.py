"""Aliases, profiles, ordered files, script previews and published tables, against plain Python."""

from __future__ import annotations

import json
import math
import random
import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rankwise.plans import stage_scripts, url_aliases
from rankwise.plans.column_profile import combined_profile, profile_part
from rankwise.sources.ordered_files import write_in_order
from rankwise.sources.tables import read_table
from table_folders import data_dir


def _followed(target: dict[str, str | None], url: str) -> tuple[str, bool]:
    seen = []
    while url not in seen:
        seen.append(url)
        if not target.get(url):
            return url, False
        url = target[url]
    return min(seen[seen.index(url) :]), True


@pytest.mark.parametrize("seed", range(4))
def test_aliases_end_where_following_them_does(spark, seed):
    """Made-up aliases: a long chain, cycles with tails, URLs with several targets, repeated and NULL rows."""
    rng = random.Random(seed)
    rows = [(f"c{i:03}", f"c{i + 1:03}") for i in range(70)] + [("z1", "z2"), ("z2", "Z1"), ("Z1", "z1"), ("t", "z2"), ("own", "own"), ("alone", None), (None, "x")]
    rows += [(f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(rng.choice([5, 40, 80]))] + [("c000", "c001")]
    target: dict[str, str | None] = {}
    for url, other in rows:
        for u in (url, other):
            if u:
                target.setdefault(u, None)
        if url and other and url != other:
            target[url] = min(target[url] or other, other)
    resolved = url_aliases.resolve_aliases(spark.createDataFrame(rows, "url string, target string")).cache()
    assert {r["url"]: (r["final_url"], r["cyclic"]) for r in resolved.collect()} == {u: _followed(target, u) for u in target}
    assert resolved.count() == len(target)
    pages = spark.createDataFrame([("c000", 1), ("elsewhere", 2), (None, 3)], "page string, n int")
    assert {r["n"]: r["page"] for r in url_aliases.with_final_urls(pages, "page", resolved).collect()} == {1: "c070", 2: "elsewhere", 3: None}


def test_homepages_without_web_have_no_alias(spark):
    rows = [("1_a", 1, "http://www.x.example/"), ("1_b", 1, None), ("1_c", 1, "x.example"), ("1_d", 1, "y.example"), ("2_a", 2, "z.example")]
    found = url_aliases.homepage_aliases(spark.createDataFrame(rows, "id string, tenant_id long, web string")).collect()
    assert sorted((r["url"], r["target"] or "") for r in found) == [("x.example", ""), ("x.example", "y.example"), ("y.example", ""), ("z.example", "")]


def test_profile_of_parts_is_the_profile_of_the_whole(spark):
    rng = random.Random(1)
    values = [rng.choice([None, math.nan, rng.gauss(1e6, 1), rng.expovariate(1)]) for _ in range(6000)]
    rows = spark.createDataFrame([(i, v, None, "text", i % 3) for i, v in enumerate(values)], "`a.b` long, x double, none int, text string, part int")
    parts = [profile_part(rows.where(f"part = {i}").drop("part"), "t") for i in range(3)]
    whole, added = (
        {r["column_name"]: r for r in combined_profile(p).collect()}
        for p in (profile_part(rows.drop("part"), "t"), parts[0].unionByName(parts[1]).unionByName(parts[2]))
    )
    assert set(whole) == set(added) == {"a.b", "x", "none"}
    known = {"a.b": list(range(6000)), "x": sorted(v for v in values if v is not None and not math.isnan(v)), "none": []}
    for name, own in known.items():
        for r in (whole[name], added[name]):
            n = len(own)
            assert (r["row_count"], r["count"]) == (6000, n)
            if not n:
                assert {r[c] for c in ("mean", "std", "min", "p25", "p50", "p75", "max")} == {None}
                continue
            assert (r["min"], r["max"]) == (own[0], own[-1])
            assert r["mean"] == pytest.approx(statistics.fmean(own)) and r["std"] == pytest.approx(statistics.stdev(own))
            for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
                assert own[max(1, math.floor((q - 0.01) * n)) - 1] <= r[c] <= own[min(n, math.ceil((q + 0.01) * n) + 1) - 1]


def test_ordered_files_follow_each_other(spark, tmp_path):
    """Nearly all rows share the first key, and many rows are equal in the whole order."""
    rows = [("hot" if i % 10 else f"k{i}", i % 4 or None, i) for i in range(3000)] + [("hot", 1, 1)] * 5
    table = spark.createDataFrame(rows, "name string, n int, i int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = write_in_order(table, [F.desc("name"), F.asc("n")], str(tmp_path / "report"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [f.name for f in found.schema] == ["position", "name", "n", "i"]
    files = [pq.read_table(f).to_pylist() for f in sorted(Path(tmp_path / "report").glob("*.parquet"))]
    assert len(files) > 3
    read = [r for file in files for r in file]
    assert [r["position"] for r in read] == list(range(1, len(rows) + 1))
    order = [(r["name"], r["n"] or 0) for r in read]
    assert order == sorted(sorted(order, key=lambda r: r[1]), key=lambda r: r[0], reverse=True)
    assert sorted((r["name"], r["n"] or 0, r["i"]) for r in read) == sorted((a, b or 0, c) for a, b, c in rows)
    assert write_in_order(table.where("false"), [F.asc("name")], str(tmp_path / "none")).count() == 0


def test_statements_end_outside_quotes_and_comments():
    script = "-- a; b\nselect ';' as x, '--' y /* ; */ ; ; -- last;\n drop table \"a;b\"\n;\n-- nothing;\n"
    assert [s.split()[0] for s in stage_scripts.statements(script)] == ["select", "drop"]
    assert stage_scripts.statements("") == [] and stage_scripts.statements("select 'it''s; '") == ["select 'it''s; '"]


def test_scripts_do_not_see_each_others_stages(spark):
    tables = {"tenants": read_table(spark, data_dir("odd"), "tenants")}
    scripts = [
        ("a", "create table s as select count(*) n, 'a;' t from tenants; Create Table s2 As Select n + 1 m from s; drop table s2;"),
        ("b", "drop table s; create table s as select id from tenants; update s set id = 0; with w as (select id from s) select null x, id from w where id < 0"),
        ("c", "-- no select\ndrop table s"),
    ]
    found = stage_scripts.preview_scripts(spark.createDataFrame(scripts, "name string, script string"), tables).collect()
    n = tables["tenants"].count()
    assert [(r["statement"], r["stage"], r["row"], json.loads(r["content"])) for r in found if r["script"] == "a"] == [(1, "s", 1, {"n": n, "t": "a;"}), (2, "s2", 1, {"m": n + 1})]
    assert [(r["statement"], r["stage"], r["row"]) for r in found if r["script"] == "b"] == [(2, "s", i) for i in range(1, min(n, 10) + 1)]
    assert not {"s", "s2"} & {t.name for t in spark.catalog.listTables()}
