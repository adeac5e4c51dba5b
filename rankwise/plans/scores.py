"""From enriched results to slots, slot scores, domain and search scores, and 0-999 visibility.

A slot is one row of a results page, observed or a placeholder for something that
should have been there (a missing homepage or a missing weighted listing).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.parsing import flag
from rankwise.operators.relational import first_per_group
from rankwise.plans.enrich import PLACES_SOURCE

SLOT_COLUMNS = [
    ("search_term_type", "string"),
    ("term", "string"),
    ("industry", "string"),
    ("search_date", "date"),
    ("location_id", "string"),
    ("rank", "int"),
    ("subrank", "int"),
    ("page", "int"),
    ("weight", "double"),
    ("weight2", "double"),
    ("dom_wgt", "double"),
    ("goog_wgt", "double"),
    ("domain", "string"),
    ("hp_count", "bigint"),
    ("is_hp", "int"),
    ("is_google", "int"),
    ("is_hp_domain", "int"),
    ("indent_count", "int"),
    ("has_map", "int"),
    ("is_comp", "string"),
    ("is_my_src", "int"),
    ("rating", "double"),
    ("overall_rating", "double"),
    ("src_base_rating", "double"),
    ("reviews", "double"),
    ("num_ratings", "double"),
    ("src_base_reviews", "bigint"),
    ("src_avg_rank", "double"),
    ("rating_raw", "string"),
    ("url", "string"),
]

SEARCH_KEY = ["search_term_type", "tenant_id", "term", "location_id", "industry", "search_date"]
# A location belongs to one tenant.
OWN_SEARCH_KEY = [c for c in SEARCH_KEY if c != "tenant_id"]


def google_listing_stats(
    listings: DataFrame, latest: DataFrame, profile: DataFrame, source_weights: DataFrame
) -> DataFrame:
    """Per location, competitor flag and weight industry: map-place listing statistics."""
    sw = source_weights.select(
        F.col("id").alias("source"),
        F.col("industry").alias("w_industry"),
        F.col("country").alias("country_lookup"),
        "weight",
    )
    prof = profile.select("id", F.col("industry").alias("eff_industry"), "country_lookup")
    g = (
        listings.dropDuplicates()
        .where(F.col("source").startswith("GOOGLE"))
        .join(latest.select("url", "num_ratings", "num_display_ratings", "overall_rating", "created_date"), "url")
        .join(prof, "id")
    )
    g = g.join(
        sw,
        (g["source"] == sw["source"])
        & (g["eff_industry"] == sw["w_industry"])
        & (g["country_lookup"] == sw["country_lookup"]),
        "left",
    ).select(g["id"], g["is_competitor"], sw["w_industry"], sw["weight"], g["num_ratings"],
             g["num_display_ratings"], g["overall_rating"], g["created_date"])
    return g.groupBy(
        F.col("id").alias("location_id"), "is_competitor", F.col("w_industry").alias("industry")
    ).agg(
        F.count(F.lit(1)).alias("ct"),
        F.avg("weight").alias("avg_weight"),
        F.avg("num_ratings").alias("avg_num_ratings"),
        F.avg("num_display_ratings").alias("avg_num_display_ratings"),
        F.avg("overall_rating").alias("avg_overall_rating"),
        F.max("created_date").alias("max_created_date"),
    )


def own_place_stats(google_stats: DataFrame) -> DataFrame:
    """Per location ``id``: the map-place statistics of its own listings, as one column ``places``."""
    first = first_per_group(
        google_stats.where(F.col("is_competitor") == "F"), ["location_id"], [F.asc_nulls_last("industry")]
    )
    stats = ["avg_weight", "avg_num_ratings", "avg_num_display_ratings", "avg_overall_rating", "max_created_date"]
    return first.select(F.col("location_id").alias("id"), F.struct(*stats).alias("places"))


def attach_summaries(results: DataFrame, latest: DataFrame) -> DataFrame:
    """Add the latest rating ``summary`` of each result's url, NULL when none.

    This moves every result once, to the summaries; url_group spreads those without a url.
    """
    stats = F.struct("num_ratings", "num_display_ratings", "overall_rating", "created_date")
    search = F.xxhash64("search_term_type", "term", "search_date", "location_id")
    group = F.when(F.col("url").isNull(), F.pmod(search, F.lit(1000)).cast("int")).otherwise(F.lit(0))
    return results.withColumn("url_group", group).join(
        latest.select("url", F.lit(0).alias("url_group"), stats.alias("summary")), ["url", "url_group"], "left"
    )


def score_inputs(results: DataFrame, source_weights: DataFrame, dom_weights: DataFrame) -> DataFrame:
    """Results with source weight, fallback domain weight and rating counts.

    ``results`` have the summaries of their urls. Map-pack results carry the
    location's own map-place statistics (``places``), which come first.
    """
    sw = source_weights.select(
        F.col("id").alias("src"), "industry", "country", F.col("weight").alias("_sw_weight")
    )
    dw = dom_weights.select(
        "industry", "domain", F.col("country_lookup").alias("country"), F.col("weight").alias("_dw_weight")
    )
    out = results.join(sw, ["src", "industry", "country"], "left").join(dw, ["industry", "domain", "country"], "left")
    weight = F.coalesce("places.avg_weight", "_sw_weight")
    return out.withColumns(
        {
            "weight": weight,
            "weight2": F.coalesce(weight, F.col("_dw_weight")),
            "num_ratings": F.coalesce(F.col("places.avg_num_ratings"), F.col("summary.num_ratings").cast("double")),
            "num_display_ratings": F.coalesce(
                F.col("places.avg_num_display_ratings"), F.col("summary.num_display_ratings").cast("double")
            ),
            "overall_rating": F.coalesce("summary.overall_rating", "places.avg_overall_rating"),
            "created_date": F.coalesce("summary.created_date", "places.max_created_date"),
            "has_map": flag(F.col("has_map")),
            "rating": F.col("rating_num"),
            "reviews": F.col("reviews_num"),
        }
    ).drop("places", "summary", "_sw_weight", "_dw_weight")


OBSERVED_SLOT_COLUMNS = ["id"] + [c for c, _ in SLOT_COLUMNS]


def observed_slots(inputs: DataFrame) -> DataFrame:
    """Each enriched result as a slot (id plus the thirty slot columns, typed)."""
    return inputs.select("id", *[F.col(c).cast(t).alias(c) for c, t in SLOT_COLUMNS])


def missing_homepages(located: DataFrame, locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Placeholders for searched locations whose homepage never appears among their results.

    A location's homepage appears when its trimmed web equals a result's URL minus one
    trailing slash; a NULL web never appears.
    """
    searched = located.where(F.col("location_id").isNotNull()).select(
        F.col("location_id").alias("id")
    ).distinct()
    hits = (
        located.where(F.trim(F.col("web")) == F.col("url_scrublastslash"))
        .select(F.col("location_id").alias("id"))
        .distinct()
    )
    return (
        locations.join(searched, "id", "left_semi")
        .join(hits, "id", "left_anti")
        .select(
            F.col("id").alias("location_id"),
            F.col("web").alias("url"),
            F.lit("").alias("search_term_type"),
            F.col("name").alias("term"),
            F.lit(as_of).cast("date").alias("search_date"),
            F.lit(-1).alias("rank"),
            F.lit(1.0).alias("weight"),
            F.lit(1).alias("is_hp"),
            F.lit(1).alias("is_hp_domain"),
            F.lit(0).alias("is_google"),
            F.lit(None).cast("string").alias("industry"),
            F.lit(None).cast("string").alias("domain"),
        )
    )


def missing_listings(
    lp: DataFrame, located: DataFrame, locations: DataFrame, baselines: DataFrame, as_of: dt.date
) -> DataFrame:
    """Placeholders for weighted listings of searched locations that no result shows at that URL."""
    searched = located.where(F.col("location_id").isNotNull()).select(
        F.col("location_id").alias("id")
    ).distinct()
    base = baselines.select(
        "industry",
        "domain",
        F.col("avg_rating").alias("src_base_rating"),
        F.col("avg_reviews").alias("src_base_reviews"),
        F.col("avg_rank").alias("src_avg_rank"),
    )
    rows = (
        lp.where((F.col("in_serp") == 0) & (F.col("weight") >= 0.01))
        .join(searched, "id", "left_semi")
        .join(locations.select("id", "name"), "id")
        .select(
            F.col("id").alias("location_id"),
            "url",
            "industry",
            "domain",
            "weight",
            "overall_rating",
            "num_ratings",
            F.lit("").alias("search_term_type"),
            F.col("name").alias("term"),
            F.lit(as_of).cast("date").alias("search_date"),
            F.lit(-1).alias("rank"),
            F.lit(-1).alias("page"),
            F.lit(-1).alias("hp_count"),
            F.col("weight").alias("weight2"),
            F.col("weight").alias("dom_wgt"),
            F.lit(0.0).alias("goog_wgt"),
            F.lit(0).alias("is_hp"),
            F.lit(0).alias("is_hp_domain"),
            flag(F.col("source").contains("GOOGLE")).alias("is_google"),
            F.col("is_competitor").alias("is_comp"),
            F.lit(1).alias("is_my_src"),
        )
    )
    return rows.join(base, ["industry", "domain"], "left").distinct()


def slots(inputs: DataFrame, listings_missing: DataFrame, homepages_missing: DataFrame) -> DataFrame:
    """Union of observed (``score_inputs``) and placeholder slots on the thirty slot columns; identical rows collapse."""
    listing_defaults = {
        "subrank": F.lit(0),
        "indent_count": F.lit(0),
        "has_map": F.lit(0),
        "rating": F.lit(None),
        "reviews": F.lit(None),
        "rating_raw": F.lit(None),
    }
    homepage_defaults = {
        "subrank": F.lit(0),
        "page": F.lit(-1),
        "hp_count": F.lit(-1),
        "indent_count": F.lit(0),
        "has_map": F.lit(0),
        "weight2": F.lit(1.0),
        "dom_wgt": F.lit(0.0),
        "goog_wgt": F.lit(0.0),
        "is_comp": F.lit(""),
        "is_my_src": F.lit(0),
        "rating": F.lit(-1.0),
        "reviews": F.lit(-1.0),
        "rating_raw": F.lit(None),
        "overall_rating": F.lit(None),
        "num_ratings": F.lit(-1.0),
        "src_base_rating": F.lit(-1.0),
        "src_base_reviews": F.lit(-1),
        "src_avg_rank": F.lit(-1.0),
    }

    def shape(df: DataFrame, defaults: dict[str, Column], *more: str) -> DataFrame:
        return df.withColumns(defaults).select(*[F.col(c).cast(t).alias(c) for c, t in SLOT_COLUMNS], *more)

    # Equal slots have the same url and url_group, by which the inputs are dealt out already.
    observed = shape(inputs, {}, "url_group").distinct().drop("url_group")
    missing = shape(listings_missing, listing_defaults).unionByName(shape(homepages_missing, homepage_defaults))
    # All placeholders have rank -1, so only such results can equal one.
    placed = observed.where("rank = -1").unionByName(missing).distinct()
    return observed.where("rank != -1 or rank is null").unionByName(placed)


def _curve(r: Column) -> Column:
    return F.when(r.isNull() | (r == 0), F.lit(0.4)).otherwise(
        F.least(F.lit(1.2), F.greatest(F.lit(-0.2), r - 0.4) / 0.5)
    )


def score_slots(slot_rows: DataFrame, position_weights: DataFrame, bad_domains: DataFrame) -> DataFrame:
    """Add slot weights, signals, category, slot_score and slot_agg to every slot."""
    pw = position_weights.select(F.col("position").alias("rank"), "pos_parameter")
    bd = bad_domains.select("domain", "bad_value")
    s = slot_rows.join(pw, "rank", "left").join(bd, "domain", "left")
    g, m, h, d = (F.col(c) for c in ("is_google", "has_map", "is_hp", "is_hp_domain"))
    n = F.col("indent_count")
    part_indent = F.least(F.lit(1.0), n / 4)
    indent_level = F.least(n / 3, F.lit(2.0))
    s = s.withColumns(
        {
            "w_rank": F.col("pos_parameter") / 2,
            "w_hp": F.greatest((g + m + part_indent) / 4, h, d / 2)
            * (h / 2 + d / 2 + 0.75 * indent_level + 1.5 * m),
            "w_map": F.greatest((g + m) / 4, h, d / 2) * (h / 2 + d / 2 + 1.5 * m),
            "w_indent": F.greatest(part_indent / 4, h, d / 2) * (h / 2 + d / 2 + 0.75 * indent_level),
            "w_src": F.coalesce(
                F.when(F.col("subrank") > 0, F.lit(0.5)).otherwise(F.lit(1.0))
                * (3 * F.greatest("dom_wgt", "goog_wgt") + 0.25),
                F.lit(0.0),
            ),
            "w_else": 0.2 * d + 0.75 * F.coalesce("bad_value", F.lit(0.0)),
            "net_ct": F.when(
                (F.col("weight2") > 0) | (g == 1),
                F.greatest(F.lit(0.7), F.least(F.lit(1.2), (F.coalesce("reviews", F.lit(0.0)) + 10) / 40)),
            ).otherwise(F.lit(0.0)),
            "net_rating": F.when(g == 1, _curve(F.coalesce("rating", "overall_rating") / 5))
            .when(F.col("weight2") > 0, _curve(F.col("rating")))
            .otherwise(F.lit(0.0)),
            "net_me_not_me": F.when(F.col("is_comp") == "T", F.lit(-1.0)).otherwise(F.lit(0.0))
            + F.when((F.col("is_comp") == "F") | (d == 1), F.lit(1.0)).otherwise(F.lit(0.7)),
            "cat": F.when(h == 1, F.when(F.col("rank") > 0, "HP match").otherwise("HP not match"))
            .when(F.col("is_my_src") > 0, F.when(F.col("rank") > 0, "src pos").otherwise("src 0"))
            .when(F.col("weight2") > 0, "src other")
            .otherwise("else"),
            "in_serp": flag(F.col("rank") > 0),
        }
    )
    s = s.withColumn(
        "slot_score",
        (F.col("w_hp") + F.col("w_src") * F.col("net_ct") * F.col("net_rating")) * F.col("net_me_not_me"),
    ).withColumn("slot_agg", F.col("w_rank") * (F.col("slot_score") + F.col("w_else")))
    return s.drop("pos_parameter", "bad_value")


def attach_tenants(scores: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the location's tenant_id to scores of searches; hp_group is -1 for locations without a homepage."""
    loc = locations.select(F.col("id").alias("location_id"), "tenant_id", F.col("web").isNull().alias("_no_web"))
    out = scores.join(loc, "location_id", "left").withColumn(
        "hp_group", F.when(F.col("_no_web"), F.lit(-1)).otherwise(F.col("hp_group"))
    )
    return out.select(*SEARCH_KEY, *[c for c in scores.columns if c not in SEARCH_KEY])


def domain_measures(scored: DataFrame) -> DataFrame:
    """Per search, industry, domain and map flag: homepage, source and map measures.

    Slots are moved once, to those of their search, where domains and searches are summed up.
    """
    s = scored.where(F.col("rank") >= 0).repartition(*OWN_SEARCH_KEY)
    h, g, d = F.col("is_hp"), F.col("is_google"), F.col("is_hp_domain")
    w_rank, me = F.col("w_rank"), F.col("net_me_not_me")
    src = F.col("w_src") * F.col("net_ct") * F.col("net_rating") * me * w_rank
    keys = OWN_SEARCH_KEY + ["domain", "is_google"]
    return s.groupBy(*keys).agg(
        F.count(F.when(F.col("rank") > 0, 1)).alias("num_results"),
        F.sum(h).cast("bigint").alias("num_hp"),
        F.count(F.when(F.col("w_hp") > 0, 1)).alias("ct_like_hp"),
        F.max((F.col("w_hp") + me) * w_rank).alias("max_hp_score"),
        F.max(F.least(F.lit(1.5), F.col("w_map"))).alias("max_w_map"),
        F.max((F.col("w_indent") + me) * w_rank).alias("max_w_indent"),
        F.max(src).alias("max_src_score"),
        F.max(src * g).alias("max_goog_score"),
        F.sum(w_rank * F.col("w_else")).alias("w_else"),
        F.max("indent_count").alias("max_indents"),
        F.max("has_map").alias("max_map"),
        F.max("hp_count").alias("hp_count"),
        F.sum(h * g).cast("bigint").alias("hp_google"),
        F.sum(h * g * F.col("overall_rating")).alias("hp_goog_rating"),
        F.sum(h * g * F.col("reviews")).alias("hp_reviews"),
        F.max(flag((me == 1) & (d == 0))).alias("is_my_src"),
        F.max(flag(h == 1)).alias("hp_group"),
    )


def search_scores(domains: DataFrame) -> DataFrame:
    """Roll domain measures up to one row per search: totals, absolute totals and source counts."""
    g0 = F.col("is_google") == 0
    src = F.col("max_src_score")
    hp2 = F.max("max_w_map") + F.max("max_w_indent")
    sum_src = F.sum(F.when(g0, src).otherwise(F.lit(0.0)))
    out = domains.groupBy(*OWN_SEARCH_KEY).agg(
        F.sum("num_results").cast("bigint").alias("num_results"),
        F.sum("num_hp").cast("bigint").alias("num_hp"),
        F.sum("ct_like_hp").cast("bigint").alias("ct_like_hp"),
        F.max("max_hp_score").alias("max_hp_score"),
        sum_src.alias("sum_src_score"),
        F.max("max_goog_score").alias("max_goog_score"),
        F.sum("w_else").alias("w_else"),
        F.max("max_indents").alias("max_indents"),
        F.max("max_map").alias("max_map"),
        F.sum("hp_google").cast("bigint").alias("hp_google"),
        F.sum("hp_goog_rating").alias("hp_goog_rating"),
        F.sum("hp_reviews").alias("hp_reviews"),
        F.max("hp_group").alias("hp_group"),
        (hp2 + sum_src + F.max("max_goog_score") + F.sum("w_else")).alias("tot_score"),
        (
            hp2
            + F.sum(F.when(g0, F.abs(src)).otherwise(F.lit(0.0)))
            + F.max(F.abs("max_goog_score"))
            + F.sum(F.abs("w_else"))
        ).alias("tot_abs_score"),
        F.count(F.when(g0 & (src > 0), 1)).alias("num_srcs"),
        F.count(F.when(g0 & (F.col("is_my_src") == 1), 1)).alias("num_my_srcs"),
    )
    return out.withColumns(
        {
            "src_diff": 2 * F.col("num_my_srcs") - F.col("num_srcs"),
            "flag_results": flag(F.col("num_results") < 11),
        }
    )


def serp_score(tot_score: Column) -> Column:
    """Piecewise-linear 0-999 visibility score of a search total (NULL stays NULL)."""
    t = F.round(tot_score, 9)
    raw = (
        F.when(t < 1, 190 + 30 * (t - 1))
        .when(t < 7, 190 + 110 * (t - 1))
        .otherwise(850 + 50 * (t - 7))
    )
    return F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(999.0), raw)).cast("int"))


VISIBILITY_COLUMNS = SEARCH_KEY + [
    "tot_score",
    "tot_abs_score",
    "serp_score",
    "serp_score_gp",
    "old_rep_score",
    "new_rep_score",
    "score_change",
    "flag_no_reviews",
]


def visibility_scores(searches: DataFrame, prior_scores: DataFrame) -> DataFrame:
    """Each search's visibility score, its hundreds bucket and the 95/5 blended reputation score."""
    prior = prior_scores.select(F.col("id").alias("location_id"), F.col("score").alias("_prior"))
    out = (
        searches.join(prior, "location_id", "left")
        .withColumn("serp_score", serp_score(F.col("tot_score")))
        .withColumn("serp_score_gp", F.round(F.col("serp_score"), -2).cast("int"))
        .withColumn("old_rep_score", F.col("_prior") * 1000)
        .withColumn("new_rep_score", F.col("old_rep_score") * 0.95 + F.col("serp_score") * 0.05)
        .withColumn("score_change", (F.col("new_rep_score") - F.col("old_rep_score")).cast("int"))
        .withColumn("flag_no_reviews", flag(F.col("_prior") == 0))
    )
    return out.select(*VISIBILITY_COLUMNS)


def location_max_score(searches: DataFrame) -> DataFrame:
    """Largest absolute search total per location (NULL location included)."""
    return searches.groupBy("location_id").agg(F.max("tot_abs_score").alias("max_abs_score"))


def best_search_scores(visibility: DataFrame) -> DataFrame:
    """Per location, every search whose absolute total (9 decimals) equals the location's largest.

    The per-location maximum is a partial-then-final aggregate joined back, so a location
    with very many searches never has to be sorted in one task.
    """
    key = F.round(F.col("tot_abs_score"), 9)
    kept = visibility.where(F.col("location_id").isNotNull() & F.col("tot_abs_score").isNotNull())
    top = kept.groupBy("location_id").agg(F.max(key).alias("_top"))
    return kept.join(top, "location_id").where(key == F.col("_top")).select(*VISIBILITY_COLUMNS)


__all__ = ["PLACES_SOURCE"]
