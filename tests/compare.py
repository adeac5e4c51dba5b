"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "serp_results", "business_locations", "tenants", "source_listings", "source_weights", "location_source_weights",
    "rating_summaries", "position_weights", "bad_domains", "prior_scores", "reviews", "review_annotations",
    "industries", "industry_thresholds",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """Sort key: floats coarsened so near-equal values sort together; None first."""
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "", round(v, 3)))
        elif v is None:
            out.append((0, "", 0.0))
        else:
            out.append((2, repr(v), 0.0))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (floats equal within 1e-7); else a description."""
    cols = spark_df.columns
    rel = con.sql(sql)
    dcols = rel.columns
    if sorted(cols) != sorted(dcols):
        return f"columns differ: spark {cols} vs sql {dcols}"
    s = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    d = sorted((tuple(_norm(dict(zip(dcols, r))[c]) for c in cols) for r in rel.fetchall()), key=_key)
    if len(s) != len(d):
        cs, cd = collections.Counter(s), collections.Counter(d)
        return (
            f"row counts differ: spark {len(s)} vs sql {len(d)}; columns {cols}\n"
            f"spark only: {list(cs - cd)[:limit]}\nsql only: {list(cd - cs)[:limit]}"
        )
    bad = [(a, b) for a, b in zip(s, d) if not all(_close(x, y) for x, y in zip(a, b))]
    if not bad:
        return None
    return f"{len(bad)} of {len(s)} rows differ; columns {cols}\n" + "\n".join(
        f"spark {a}\nsql   {b}" for a, b in bad[:limit]
    )
