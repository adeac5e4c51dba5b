"""Resolve URL aliases, so that a renamed homepage compares equal to its new address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.urls import canonical_homepage
from rankwise.sources.sinks import run_folder, write_table


def homepage_aliases(locations: DataFrame) -> DataFrame:
    """(url, target): every location's homepage as an alias of its tenant's next one by id, if they differ.

    Stands in for a table of renamed homepages. Every homepage has a row; the last one, and
    one without another target, has a NULL ``target``.
    """
    pages = locations.where("web is not null").select("tenant_id", "id", canonical_homepage(F.col("web")).alias("url"))
    following = F.lead("url").over(Window.partitionBy("tenant_id").orderBy("id"))
    return pages.select("url", following.alias("target")).withColumn("target", F.when(F.col("target") != F.col("url"), F.col("target")))


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """(url, final_url, cyclic) of every URL in ``aliases`` (url, target), targets included.

    A URL with several targets keeps the smallest. ``final_url`` is where the aliases end,
    or the smallest URL of the cycle that they run into.

    Each round doubles how many aliases a row has followed and keeps the smallest URL on
    that way. URLs at their end drop out. Once more steps were made than URLs are left,
    these have been all around a cycle. Chains of n aliases take about log2(n) rounds.
    """
    spark, folder = aliases.sparkSession, run_folder(aliases.sparkSession, "url_aliases")
    both = aliases.select("url", "target").unionByName(aliases.select(F.col("target").alias("url"), F.lit(None).cast("string").alias("target")))
    own = both.where("url is not null").groupBy("url").agg(F.min(F.when(F.col("target") != F.col("url"), F.col("target"))).alias("target"))
    # at: where ``steps`` aliases lead; least: the smallest URL among those passed, without ``at``.
    state = own.select("url", F.coalesce("target", "url").alias("at"), F.col("url").alias("least"), F.col("target").isNull().alias("ended"))
    state = write_table(state, f"{folder}/0")
    steps, rounds, left = 1, 0, state.where("not ended").count()
    while left:
        further = state.select(F.col("url").alias("at"), F.col("at").alias("next"), F.col("least").alias("next_least"), F.col("ended").alias("next_ended"))
        moved = state.where("not ended").join(further, "at").select(
            "url", F.col("next").alias("at"), F.least("least", "next_least").alias("least"), F.col("next_ended").alias("ended")
        )
        rounds += 1
        state = write_table(state.where("ended").unionByName(moved), f"{folder}/{rounds}")
        # With as many steps made before this round as URLs were left, the rest cannot end.
        if steps >= left:
            break
        steps, left = 2 * steps, state.where("not ended").count()
    around = state.where("not ended").select(F.col("url").alias("at"), F.col("least").alias("smallest"))
    return state.join(around, "at", "left").select(
        "url", F.when(F.col("ended"), F.col("at")).otherwise(F.col("smallest")).alias("final_url"), (~F.col("ended")).alias("cyclic")
    )


def with_final_urls(df: DataFrame, column: str, resolved: DataFrame) -> DataFrame:
    """``df`` with the final URL in place of every alias in ``column``; other values stay."""
    final = resolved.select(F.col("url").alias("_alias"), F.col("final_url").alias("_final"))
    return df.join(final, F.col(column) == F.col("_alias"), "left").withColumn(column, F.coalesce("_final", column)).drop("_alias", "_final")
