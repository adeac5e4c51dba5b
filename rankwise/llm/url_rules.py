"""Allow and block rules for URLs, looked up by hashed host and path expressions.

Each URL expands into the expressions a rule could have: every suffix of its host, at
label boundaries, with every prefix of its path. They meet the rules on a short prefix
of their digest; the full digest confirms a match, and the longest rule wins. Rules can
thus be kept and exchanged as digests, and a large rule set is an ordinary equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")


def _digest(expression: str) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("prefix")]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict; replaces columns of those names.

    ``rules`` has host, path and verdict. A rule fits a URL whose host is the rule's or a
    subdomain of it, and whose path starts with the rule's. The longest rule decides; of
    equal ones that differ in verdict, ``block`` does. Where none fits, rule is NULL and
    the verdict is ``default``. A NULL URL, or one without ``://``, has an empty host and
    path. Repeated pages are judged alike, one row each.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("chars"), F.size(F.split("host", r"\.")).alias("labels"))
    chars, labels = rules.agg(F.coalesce(F.max("chars"), F.lit(0)), F.coalesce(F.max("labels"), F.lit(1))).first()
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("rule", "verdict")
    names = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), "."))
    paths = F.transform(F.sequence(F.lit(0), F.least(F.length("path"), F.lit(chars))), lambda n: F.substr("path", F.lit(1), n))
    best = (
        pages.select("host", "path")
        .where("host != ''")
        .distinct()
        .select("host", "path", F.explode(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))).alias("expression"))
        .select("host", "path", *_digest("expression"))
        .join(rules.select("rule", "verdict", *[c.alias(f"rule_{n}") for c, n in zip(_digest("rule"), ("digest", "prefix"), strict=True)]), F.col("prefix") == F.col("rule_prefix"))
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
