"""Enrichment of raw search results: location, URLs, flags, listing matches and weights.

Every function is a pure ``DataFrame -> DataFrame`` step. Big inputs (results)
stay on the streamed side of joins. Spark picks each join by the size of its
sides, and adaptive execution splits skewed partitions (one location may hold a
large share of all results).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.parsing import (
    DEFAULT_COUNTRY,
    country_lookup,
    flag,
    parse_review_number,
    plain_number,
)
from rankwise.functions.urls import (
    canonical_homepage,
    canonical_url,
    host_domain,
    strip_last_slash,
    strip_scheme,
    url_host,
)
from rankwise.operators.relational import first_per_group, join_null_safe

# Source name of map-place listings and the domain their pages live on.
PLACES_SOURCE = "GOOGLE_PLACES"
PLACES_DOMAIN = "places.example"

# Results of one location that one task handles at once.
MOST_RESULTS = 100_000


def distinct_results(serp: DataFrame) -> DataFrame:
    """One row per result id; rows sharing an id are copies, so any one represents it."""
    return serp.dropDuplicates(["id"])


def busy_locations(serp: DataFrame, most: int = MOST_RESULTS) -> DataFrame:
    """Locations with more than ``most`` result rows, and over how many slices these are spread."""
    return (
        serp.groupBy("tenant_id", "location_code")
        .agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("slices"))
        .where("slices > 1")
    )


def locate_distinct_results(serp: DataFrame, facts: DataFrame, tenants: DataFrame, most: int = MOST_RESULTS) -> DataFrame:
    """``locate_results`` of the distinct results, which are moved only once for both steps.

    Copies of a result share its location and its search, so they meet where the location's
    results are. Locations with very many results are spread by search over several tasks.
    """
    # One row for every ``most`` results at the most, so this stays small.
    busy = F.broadcast(busy_locations(serp, most))
    search = F.xxhash64("search_term_type", "term", "search_date")
    spread = (
        join_null_safe(serp, busy, ["tenant_id", "location_code"], "left")
        .withColumn("slice", F.coalesce(F.pmod(search, F.col("slices")).cast("int"), F.lit(0)))
        .drop("slices")
        .repartition("tenant_id", "location_code", "slice")
    )
    keys = ["tenant_id", "location_code", "slice"]
    copies = (
        facts.withColumnRenamed("code", "location_code")
        .join(busy, ["tenant_id", "location_code"], "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)))
        .withColumnRenamed("location_code", "code")
        .drop("slices")
    )
    return locate_results(spread.dropDuplicates([*keys, "id"]), copies, tenants, ["slice"], ["listings", "places"]).drop("slice")


def homepage_counts(locations: DataFrame) -> DataFrame:
    """Locations per raw homepage value, NULL included."""
    return locations.groupBy("web").agg(F.count(F.lit(1)).alias("hp_count"))


def location_profile(locations: DataFrame, tenants: DataFrame) -> DataFrame:
    """Locations of known tenants with lookup country, effective industry and homepage sharing.

    Keeps name and code for later joins; ``hp_count`` is NULL for a NULL homepage. The
    canonical homepage (``hp``) and its domain are computed here, once per location.
    """
    ten = tenants.select(F.col("id").alias("tenant_id"), F.col("industry").alias("_tenant_industry"))
    shared = homepage_counts(locations).where(F.col("web").isNotNull())
    return (
        locations.join(ten, "tenant_id")
        .join(shared, "web", "left")
        .select(
            "id",
            "tenant_id",
            "code",
            "name",
            "country",
            country_lookup(F.col("country")).alias("country_lookup"),
            F.coalesce("industry", "_tenant_industry").alias("industry"),
            "web",
            "hp_count",
        )
        .withColumn("hp", canonical_homepage(F.col("web")))
        .withColumn("hp_domain", host_domain(url_host(F.col("hp"))))
    )


def url_columns(df: DataFrame) -> DataFrame:
    """Add the canonical URL forms, host and domain of ``url``."""
    return df.withColumns(
        {
            "url_scrubhttp": strip_scheme(F.col("url")),
            "url_scrublastslash": strip_last_slash(F.col("url")),
            "canonical": canonical_url(F.col("url")),
        }
    ).withColumns(
        {"subdomain": url_host(F.col("url_scrubhttp"))}
    ).withColumn("domain", host_domain(F.col("subdomain")))


def locate_results(
    results: DataFrame, profile: DataFrame, tenants: DataFrame, keys: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Attach location, effective industry, lookup country and canonical homepage to each result.

    Adds location_id, industry, country, web (raw), hp and hp_count, and the ``extra`` columns of
    ``profile``; unmatched results keep their row. ``keys`` must agree besides tenant and code.
    """
    prof = profile.select(
        "tenant_id",
        F.col("code").alias("location_code"),
        F.col("id").alias("location_id"),
        F.col("industry").alias("_loc_industry"),
        F.col("country_lookup").alias("_country_lookup"),
        "web",
        "hp",
        "hp_domain",
        F.col("hp_count").alias("_hp_count"),
        *keys,
        *extra,
    )
    ten = tenants.select(F.col("id").alias("tenant_id"), F.col("industry").alias("_tenant_industry"))
    return (
        results.join(prof, ["tenant_id", "location_code", *keys], "left")
        .join(ten, "tenant_id", "left")
        .withColumns(
            {
                "industry": F.coalesce("_loc_industry", "_tenant_industry"),
                "country": F.coalesce("_country_lookup", F.lit(DEFAULT_COUNTRY)),
                "hp_count": F.coalesce("_hp_count", F.lit(0).cast("bigint")),
            }
        )
        .drop("_loc_industry", "_tenant_industry", "_country_lookup", "_hp_count")
    )


def map_entry() -> Column:
    """1 for results of the map pack or with a places link."""
    return flag(F.col("has_map") | F.col("google_places_link").isNotNull())


def homepage_flags(located: DataFrame, max_shared: int = 3) -> DataFrame:
    """Add is_hp, is_hp_domain and is_google to located results with URL columns.

    A homepage shared by more than ``max_shared`` locations never counts as this location's own.
    """
    return located.withColumns(
        {
            "is_hp": flag((F.col("canonical") == F.col("hp")) & (F.col("hp_count") <= max_shared)),
            "is_hp_domain": flag(F.col("domain") == F.col("hp_domain")),
            "is_google": map_entry(),
        }
    )


def review_numbers(df: DataFrame) -> DataFrame:
    """Add rating_raw, rating_num and reviews_num parsed from the scraped text fields."""
    return df.withColumns(
        {
            "rating_raw": F.coalesce("rating", "review_link_text"),
            "rating_num": parse_review_number(F.col("rating")),
            "reviews_num": parse_review_number(F.col("review_link_text"), blank_is_zero=True),
        }
    )


# Columns that follow from a result's texts: computed where they are needed, not stored or moved.
TEXT_COLUMNS = ["url_scrubhttp", "url_scrublastslash", "canonical", "subdomain", "domain", "hp", "hp_domain"]


def text_columns(matched: DataFrame) -> DataFrame:
    """Add the canonical homepage, the URL forms and the parsed rating numbers."""
    return review_numbers(url_columns(matched.withColumn("hp", canonical_homepage(F.col("web")))))


def own_listings(listings: DataFrame) -> DataFrame:
    """Distinct listing rows (repeated rows count once), dealt out by location, to which later steps join them."""
    return listings.repartition("id").dropDuplicates()


def location_facts(profile: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per location: its profile and the list of its own and its competitors' listings.

    A location has a few listings per review source, so the list stays short.
    """
    own = own_listings(listings).groupBy("id").agg(
        F.collect_list(F.struct("source", "url", "is_competitor")).alias("listings")
    )
    return profile.join(own, "id", "left")


def match_listings(located: DataFrame) -> DataFrame:
    """Replace ``listings`` by the best matching one: src, is_comp and is_my_src ('', '' and 0 when none).

    Pass 1: result url longer than 3 characters and either url contains the other.
    Pass 2: the places link contains, or is contained in, the listing url; it overrides pass 1.
    Within a pass the longest listing url wins, then the smallest source, url, competitor flag.
    Also adds shows_listing: whether the result's url is exactly that of a listing.
    """
    url, link = F.col("url"), F.col("google_places_link")

    def ranked(listing: Column) -> Column:
        own = listing["url"]
        by_link = link.isNotNull() & (link.contains(own) | own.contains(link))
        by_url = (F.length(url) > 3) & (url.contains(own) | own.contains(url))
        return F.when(
            (own != "") & (by_link | by_url),
            F.struct(
                F.when(by_link, 0).otherwise(1).alias("order"),
                (-F.length(own)).alias("shortness"),
                listing["source"].alias("source"),
                own.alias("url"),
                listing["is_competitor"].isNull().alias("unknown"),
                listing["is_competitor"].alias("is_comp"),
            ),
        )

    best = F.array_min(F.transform("listings", ranked))
    return (
        located.withColumns(
            {"_best": best, "shows_listing": F.coalesce(F.exists("listings", lambda x: x["url"] == url), F.lit(False))}
        )
        .withColumns(
            {
                "src": F.coalesce("_best.source", F.lit("")),
                "is_comp": F.when(F.col("_best").isNotNull(), F.col("_best.is_comp")).otherwise(F.lit("")),
                "is_my_src": flag(F.col("_best").isNotNull()),
            }
        )
        .drop("_best", "listings")
    )


def rated_results(flagged: DataFrame) -> DataFrame:
    """Non-map results with a rating and a review count, from which baselines are taken."""
    return flagged.where(
        (F.col("is_google") == 0)
        & F.col("rating").isNotNull()
        & (F.col("rating") != "")
        & F.col("review_link_text").isNotNull()
        & (F.col("review_link_text") != "")
    )


def locate_rated_results(results: DataFrame, profile: DataFrame, tenants: DataFrame) -> DataFrame:
    """The distinct rated results with what ``baseline_sums`` needs; nothing else of them is moved."""
    rated = rated_results(url_columns(results).withColumn("is_google", map_entry()))
    columns = ["id", "tenant_id", "location_code", "rank", "rating", "review_link_text", "domain", "is_google"]
    return locate_results(distinct_results(rated.select(*columns)), profile, tenants)


def baseline_sums(flagged: DataFrame) -> DataFrame:
    """What the baselines of rated non-map results add up from, per (industry, domain).

    Sums of separate sets of results add up to those of all of them (``domain_baselines``).
    """
    rated = rated_results(flagged)
    values = {
        "rank": F.col("rank").cast("double"),
        "rating": plain_number(F.col("rating")),
        "reviews": plain_number(F.col("review_link_text")),
    }
    return rated.groupBy("industry", "domain").agg(
        F.count(F.lit(1)).alias("ct"),
        *[F.sum(v).alias(f"sum_{name}") for name, v in values.items()],
        *[F.count(v).alias(f"n_{name}") for name, v in values.items()],
    )


def domain_baselines(sums: DataFrame) -> DataFrame:
    """Average rank, rating and review count per (industry, domain), from one or more sets of sums."""

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}"))

    return sums.groupBy("industry", "domain").agg(
        F.sum("ct").alias("ct"),
        mean("rank").alias("avg_rank"),
        mean("rating").alias("avg_rating"),
        mean("reviews").cast("bigint").alias("avg_reviews"),
        F.lit(0).alias("perc_google"),
    )


def attach_baselines(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add is_src2 and the domain's baseline rating, reviews and rank (-1 when none)."""
    b = baselines.select(
        "industry",
        "domain",
        F.col("avg_rating").alias("_b_rating"),
        F.col("avg_reviews").alias("_b_reviews"),
        F.col("avg_rank").alias("_b_rank"),
        F.lit(True).alias("_b"),
    )
    return (
        df.join(b, ["industry", "domain"], "left")
        .withColumns(
            {
                "is_src2": flag(F.col("_b")),
                "src_base_rating": F.when(F.col("_b"), F.col("_b_rating")).otherwise(F.lit(-1.0)),
                "src_base_reviews": F.when(F.col("_b"), F.col("_b_reviews")).otherwise(
                    F.lit(-1).cast("bigint")
                ),
                "src_avg_rank": F.when(F.col("_b"), F.col("_b_rank")).otherwise(F.lit(-1.0)),
            }
        )
        .drop("_b_rating", "_b_reviews", "_b_rank", "_b")
    )


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """The latest rating summary of each url."""
    return first_per_group(
        summaries,
        ["url"],
        [F.desc("created_date"), F.desc_nulls_last("num_ratings"), F.desc_nulls_last("overall_rating")],
    )


def listing_profile(
    listings: DataFrame,
    locations: DataFrame,
    tenants: DataFrame,
    profile: DataFrame,
    source_weights: DataFrame,
    latest: DataFrame,
    located: DataFrame,
) -> DataFrame:
    """Every listing with industry, lookup country, weight, latest summary and the results showing it.

    A listing shown by k results yields k rows; one with no such result yields one row with
    NULL result columns. Matching results are found with an inner join (adaptive execution
    may split a hot key on either side) and the unmatched listings with an anti join against
    distinct (location, url) keys, so no hot result key is ever held in one task. Only results
    that show a listing of their location are moved.
    """
    loc = locations.select("id", "tenant_id", F.col("industry").alias("_loc_industry"))
    ten = tenants.select(F.col("id").alias("tenant_id"), F.col("industry").alias("_tenant_industry"))
    prof = profile.select("id", "country_lookup")
    sw = source_weights.select(
        F.col("id").alias("source"),
        "industry",
        F.col("country").alias("country_lookup"),
        "weight",
    )
    summ = latest.select(
        "url", "num_ratings", "num_display_ratings", "overall_rating", "created_date"
    )
    base = (
        own_listings(listings)
        .join(loc, "id", "left")
        .join(prof, "id", "left")
        .join(ten, "tenant_id", "left")
        .withColumn("industry", F.coalesce("_loc_industry", "_tenant_industry"))
        .drop("tenant_id", "_loc_industry", "_tenant_industry")
        .join(sw, ["source", "industry", "country_lookup"], "left")
        .join(summ, "url", "left")
    )
    shown = located.where("shows_listing").select(
        F.col("location_id").alias("id"),
        "url",
        F.col("id").alias("result_id"),
        "rank",
        "rating",
        F.col("review_link_text").alias("reviews"),
        "rating_raw",
    )
    matched = base.join(shown, ["id", "url"]).withColumns(
        {
            "in_serp": F.lit(1),
            "has_review_info": flag(F.length("rating_raw") > 2),
        }
    )
    unmatched = (
        base.join(shown.select("id", "url").distinct(), ["id", "url"], "left_anti")
        .withColumns(
            {
                "result_id": F.lit(None).cast("bigint"),
                "in_serp": F.lit(0),
                "has_review_info": F.lit(0),
                "rank": F.lit(None).cast("int"),
                "rating": F.lit(None).cast("string"),
                "reviews": F.lit(None).cast("string"),
            }
        )
    )
    cols = [
        "id",
        "source",
        "url",
        "is_competitor",
        "industry",
        "country_lookup",
        "weight",
        "num_ratings",
        "num_display_ratings",
        "overall_rating",
        "created_date",
        "result_id",
        "in_serp",
        "has_review_info",
        "rank",
        "rating",
        "reviews",
    ]
    out = matched.select(*cols).unionByName(unmatched.select(*cols))
    sub = url_host(strip_scheme(F.col("url")))
    return out.withColumn("subdomain", sub).withColumn("domain", host_domain(F.col("subdomain")))


def source_domains(lp: DataFrame) -> DataFrame:
    return lp.groupBy("source", "domain", "industry", "country_lookup", "weight").agg(
        F.count(F.lit(1)).alias("ct")
    )


def listing_stats(lp: DataFrame) -> DataFrame:
    return lp.groupBy("id", "source", "industry", "is_competitor", "country_lookup").agg(
        F.count(F.lit(1)).alias("ct"),
        F.avg("num_ratings").alias("num_ratings"),
        F.avg("overall_rating").alias("overall_rating"),
    )


def source_domain_counts(lp: DataFrame) -> DataFrame:
    return lp.groupBy("industry", "source", "domain", "weight").agg(F.count(F.lit(1)).alias("ct"))


def domain_weights(lp: DataFrame) -> DataFrame:
    return lp.groupBy("industry", "domain", "country_lookup").agg(F.avg("weight").alias("weight"))


def source_domain_weights(lp: DataFrame) -> DataFrame:
    return lp.groupBy("industry", "domain", "source", "country_lookup").agg(
        F.avg("weight").alias("weight")
    )


def leading_sources(src_domains: DataFrame, places_domain: str = PLACES_DOMAIN) -> DataFrame:
    """The heaviest source on each (domain, country, industry), and the heaviest on the map-place domain (NULL domain)."""
    cand = src_domains.where(
        (F.col("weight") > 0)
        & F.col("domain").isNotNull()
        & F.col("country_lookup").isNotNull()
        & F.col("industry").isNotNull()
    )
    heaviest = first_per_group(
        cand, ["domain", "country_lookup", "industry"], [F.desc("weight"), F.asc("source")]
    ).select(
        "domain",
        F.col("country_lookup").alias("country"),
        "industry",
        "source",
        "weight",
    )
    places = (
        cand.where(F.col("domain") == places_domain)
        .groupBy(F.col("country_lookup").alias("country"), "industry")
        .agg(F.max("weight").alias("weight"))
    )
    return heaviest.unionByName(places, allowMissingColumns=True)


def attach_source_weights(df: DataFrame, leading: DataFrame, places_source: str = PLACES_SOURCE) -> DataFrame:
    """Add dom_src, dom_wgt (heaviest source on the result's domain), goog_wgt and top_src."""
    heaviest = leading.where(F.col("domain").isNotNull()).select(
        "domain", "country", "industry", F.col("source").alias("_dom_src"), F.col("weight").alias("_dom_wgt")
    )
    places = leading.where(F.col("domain").isNull()).select("country", "industry", F.col("weight").alias("_goog_max"))
    return (
        df.join(heaviest, ["domain", "country", "industry"], "left")
        .join(places, ["country", "industry"], "left")
        .withColumns(
            {
                "dom_src": F.coalesce("_dom_src", F.lit("")),
                "dom_wgt": F.coalesce("_dom_wgt", F.lit(0.0)),
                "goog_wgt": F.when(F.col("is_google") == 1, F.coalesce("_goog_max", F.lit(0.0))).otherwise(
                    F.lit(0.0)
                ),
            }
        )
        .withColumn(
            "top_src",
            F.when(F.col("goog_wgt") > F.col("dom_wgt"), F.lit(places_source)).otherwise(F.col("dom_src")),
        )
        .drop("_dom_src", "_dom_wgt", "_goog_max")
    )


def attach_listing_stats(results: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``own_stats``: the statistics of the location's own listings, one entry per source.

    This moves every result once, to its location; what follows from its texts is best added afterwards.
    """
    entry = F.struct("source", "ct", "overall_rating", "num_ratings")
    own = (
        stats.where((F.col("is_competitor") == "F") & F.col("id").isNotNull())
        .groupBy(F.col("id").alias("location_id"))
        .agg(F.collect_list(entry).alias("own_stats"))
    )
    return results.join(own, "location_id", "left")


def leading_source_stats(df: DataFrame) -> DataFrame:
    """Replace ``own_stats`` by those on dom_src: sum_srcs, src_rating, src_revs (0 when none)."""
    found = F.filter("own_stats", lambda s: s["source"] == F.col("dom_src"))
    own = F.col("_own")
    return (
        df.withColumn("_own", F.explode_outer(found))
        .withColumns(
            {
                "sum_srcs": F.when(own.isNotNull(), own["ct"]).otherwise(F.lit(0).cast("bigint")),
                "src_rating": F.when(own.isNotNull(), own["overall_rating"]).otherwise(F.lit(0.0)),
                "src_revs": F.when(own.isNotNull(), own["num_ratings"]).otherwise(F.lit(0.0)),
            }
        )
        .drop("_own", "own_stats")
    )


def listing_match_score(df: DataFrame) -> DataFrame:
    """Add src_match_score: agreement of the result's rating and reviews with its listing stats."""
    r = F.coalesce(plain_number(F.col("rating")), F.lit(0.0))
    v = plain_number(F.col("review_link_text"))
    src_rating = F.coalesce("src_rating", F.lit(0.0))
    revs = F.col("src_revs")
    close = (F.floor(revs * 0.85) < v) & (v < F.ceil(revs * 1.15))
    penalty = F.when(close, F.lit(0.0)).otherwise(F.lit(0.3))
    score = (
        F.when(F.col("sum_srcs") == 0, F.lit(0.0))
        .when(F.col("sum_srcs") > 1, F.lit(0.5))
        .otherwise(F.lit(1.0) - F.abs(r - src_rating / 5) - penalty)
    )
    return df.withColumn("src_match_score", score)


ENRICHED_COLUMNS = [
    "id",
    "url",
    "rank",
    "location_id",
    "industry",
    "country",
    "hp",
    "hp_count",
    "canonical",
    "domain",
    "is_hp",
    "is_hp_domain",
    "is_google",
    "src",
    "is_comp",
    "is_my_src",
    "is_src2",
    "src_base_rating",
    "src_base_reviews",
    "src_avg_rank",
    "dom_src",
    "dom_wgt",
    "goog_wgt",
    "top_src",
    "sum_srcs",
    "src_rating",
    "src_revs",
    "src_match_score",
]
