"""Similar-review search: cohort selection, tokens, vocabulary, latent semantic index and cosine ranking.

Text is split, filtered and counted with native array functions; the count
matrix is kept as a long (review, token, count) table. Its truncated SVD leaves the
term loadings in a table, and every projection and similarity is a join plus grouped sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.parsing import ascii_only
from rankwise.operators.relational import consecutive_ids
from rankwise.operators.singular_vectors import largest_singular_vectors

# Cohort rules of the physician-review study: the industry kept, words that mark other care
# types in a location name or comment, tenants left out and tenant types left out.
COHORT_INDUSTRY = "health-care-physicians"
EXCLUDED_NAME_WORDS = (
    "physician", "clinic", "emergency", "center", "health", "massage", "spa", "dental", "wellness",
)
EXCLUDED_COMMENT_WORDS = ("dental", "dentist")
EXCLUDED_TENANTS = ("4634", "3054")
EXCLUDED_TENANT_TYPES = ("demo",)
MIN_COMMENT_LENGTH = 50

# Review tokenizer: one separator character (; , . ! * ? ~ + ' CR LF or white space) and any
# white space after it.
TOKEN_SPLIT = r"(?U)[;,.!*?~+'\r\n\s]\s*"
MIN_PIECES = 5

# Stop words removed from review tokens.
REVIEW_STOP_WORDS = (
    "with", "been", "him", "at", "am", "but", "not", "so", "for", "a", "of", "the", "and", "to", "in",
    "is", "very", "i", "my", "on", "it", "was", "as", "he", "his", "her", "you", "your", "we", "are",
    "have", "she", "had", "they", "us", "this", "hello", "hi", "over", "that", "me",
)

DEFAULT_LABEL = "medical_history"
LABEL_COLUMN = "what_topics_is_this_review_about"


def _contains_any(col: Column, words: Sequence[str]) -> Column:
    lowered = F.lower(col)
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w.lower())
    return cond


def review_cohort(
    reviews: DataFrame,
    industry: str = COHORT_INDUSTRY,
    name_words: Sequence[str] = EXCLUDED_NAME_WORDS,
    comment_words: Sequence[str] = EXCLUDED_COMMENT_WORDS,
    tenants: Sequence[str] = EXCLUDED_TENANTS,
    tenant_types: Sequence[str] = EXCLUDED_TENANT_TYPES,
    min_length: int = MIN_COMMENT_LENGTH,
) -> DataFrame:
    """Reviews of one industry, excluding other care types, short comments and listed tenants.

    Substring tests ignore case; a NULL in any tested column drops the row.
    """
    keep = (
        (F.col("industry") == industry)
        & F.col("location_name").isNotNull()
        & ~_contains_any(F.col("location_name"), name_words)
        & F.col("comment").isNotNull()
        & ~_contains_any(F.col("comment"), comment_words)
        & (F.length("comment") > min_length)
        & F.col("tenant_id").isNotNull()
        & ~F.col("tenant_id").isin(*tenants)
        & F.col("tenant_type").isNotNull()
        & ~F.col("tenant_type").isin(*tenant_types)
    )
    return reviews.where(keep).select("id", "comment")


def tenant_cohort(reviews: DataFrame, by: str, value: str) -> DataFrame:
    """Reviews selected by industry substring, exact tenant id, or tenant (location) name ignoring case."""
    if by == "industry":
        cond = F.col("industry").contains(value)
    elif by == "tenant_id":
        cond = F.col("tenant_id") == value
    elif by == "tenant_name":
        cond = F.lower(F.col("location_name")).contains(value.lower())
    else:
        raise ValueError("by must be 'industry', 'tenant_id' or 'tenant_name'")
    return reviews.where(cond).select("id", "comment")


def review_sample(cohort: DataFrame, n: int = 50_000, seed: int = 42) -> DataFrame:
    """At most ``n`` rows: those with the smallest seeded hash of their id (ties by id).

    Inclusion depends only on the id and the seed, so any cluster picks the same rows.
    Hashes are uniform over the 64-bit range, so a cutoff that admits about 1.2 n rows
    in expectation is computed from the cohort size; every row at or below it is a
    candidate, and the exact n smallest are taken among the candidates. If too few pass
    (rare), the cutoff widens. No task ever sorts more than the candidates.
    """
    keyed = cohort.withColumn("_h", F.xxhash64(F.lit(seed), F.col("id")))
    total = keyed.count()
    if total <= n:
        return cohort
    share = min(1.0, (1.2 * n + 6 * n**0.5) / total)
    while True:
        cutoff = min(-(2**63) + int(share * 2**64), 2**63 - 1)
        candidates = keyed.where(F.col("_h") <= F.lit(cutoff))
        if share >= 1.0 or candidates.count() >= n:
            break
        share = min(1.0, share * 2)
    return candidates.orderBy("_h", "id").limit(n).drop("_h")


def review_tokens(cohort: DataFrame, stop_words: Sequence[str] = REVIEW_STOP_WORDS, min_pieces: int = MIN_PIECES) -> DataFrame:
    """Token lists in text order: split the lower-cased comment, drop short reviews, drop stop words.

    Reviews splitting into fewer than ``min_pieces`` pieces (empty pieces counted) are dropped.
    """
    pieces = F.split(F.lower(F.col("comment")), TOKEN_SPLIT, -1)
    stops = F.array(*[F.lit(w) for w in stop_words])
    return (
        cohort.withColumn("_pieces", pieces)
        .where(F.size("_pieces") >= min_pieces)
        .select(
            "id",
            F.filter("_pieces", lambda x: (x != "") & ~F.array_contains(stops, x)).alias("tokens"),
        )
    )


def token_vocabulary(tokens: DataFrame, min_count: int = 2) -> DataFrame:
    """Tokens seen at least ``min_count`` times in the corpus, with ids in code-point order, tf and df."""
    per_review = tokens.select("id", F.explode("tokens").alias("token")).groupBy("id", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = per_review.groupBy("token").agg(F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df"))
    kept = counts.where(F.col("tf") >= min_count)
    return consecutive_ids(kept, "token", "token_id").select("token", "token_id", "tf", "df")


def bag_of_words(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count of each vocabulary token in each review; other tokens are ignored."""
    vocab = vocabulary.select("token", "token_id")
    return (
        tokens.select("id", F.explode("tokens").alias("token"))
        .join(vocab, "token")
        .groupBy("id", "token_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def lsi_fit(bag: DataFrame, vocabulary: DataFrame, topics: int = 50) -> tuple[DataFrame, DataFrame]:
    """Truncated SVD of the raw review-by-token count matrix.

    Returns (singular values: topic, singular_value) and (loadings: token, token_id, loadings),
    the right singular vectors with each vector's largest-magnitude entry made positive.
    No centring, weighting or normalisation is applied. Fewer than ``topics`` rows come back
    when the matrix has lower rank.
    """
    entries = bag.select(F.xxhash64("id").alias("row"), F.col("token_id").cast("long").alias("col"), F.col("n").alias("value"))
    values, vectors = largest_singular_vectors(entries, vocabulary.select(F.col("token_id").cast("long").alias("key")), topics)
    loadings = vocabulary.select("token", "token_id").join(vectors, F.col("token_id") == F.col("key")).select("token", "token_id", F.col("vector").alias("loadings"))
    return bag.sparkSession.createDataFrame(list(enumerate(values.tolist())), "topic int, singular_value double"), loadings


def lsi_topics(loadings: DataFrame, topics: int = 10, words: int = 10) -> DataFrame:
    """The ``words`` tokens of largest absolute loading in each of the leading ``topics``."""
    long = loadings.select("token", F.posexplode("loadings").alias("topic", "loading")).where(
        F.col("topic") < topics
    )
    w = Window.partitionBy("topic").orderBy(F.desc(F.abs("loading")), F.asc("token"))
    return (
        long.withColumn("word_rank", F.row_number().over(w))
        .where(F.col("word_rank") <= words)
        .select(F.col("topic").cast("int"), F.col("word_rank").cast("int"), "token", "loading")
    )


def _sum_arrays(col: Column, width: int) -> Column:
    zero = F.array_repeat(F.lit(0.0), width)
    return F.aggregate(col, zero, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))


def project_counts(bag: DataFrame, loadings: DataFrame, key: str, width: int) -> DataFrame:
    """Counts times term loadings: one ``width``-vector per ``key``, summed over its tokens."""
    lo = loadings.select("token_id", "loadings")
    scaled = bag.join(lo, "token_id").select(
        key, F.transform("loadings", lambda x: x * F.col("n")).alias("_v")
    )
    return scaled.groupBy(key).agg(_sum_arrays(F.collect_list("_v"), width).alias("vector"))


def lsi_vectors(tokens: DataFrame, bag: DataFrame, loadings: DataFrame, width: int) -> DataFrame:
    """Each review's topic vector; a review without vocabulary tokens gets an all-zero vector."""
    vec = project_counts(bag, loadings, "id", width)
    zero = F.array_repeat(F.lit(0.0), width)
    return tokens.select("id").join(vec, "id", "left").select("id", F.coalesce("vector", zero).alias("vector"))


def seed_query(annotations: DataFrame, vocabulary: DataFrame, label: str = DEFAULT_LABEL, without: Sequence[str] = ()) -> DataFrame:
    """Pooled counts of vocabulary words in all annotated comments whose label cell contains ``label``.

    Comments are lower-cased and split on white space only; ``without`` lists labels whose
    presence (as a substring of the label cell) excludes a comment.
    """
    cell = F.col(LABEL_COLUMN)
    keep = cell.contains(label)
    for other in without:
        keep = keep & ~cell.contains(other)
    words = annotations.where(keep).select(
        F.explode(F.split(F.lower(F.col("comment")), r"(?U)\s+", -1)).alias("token")
    ).where(F.col("token") != "")
    vocab = vocabulary.select("token", "token_id")
    return words.join(vocab, "token").groupBy("token_id").agg(F.count(F.lit(1)).alias("n"))


def keyword_seed(tokens: DataFrame, vocabulary: DataFrame, keyword: str) -> DataFrame:
    """The vocabulary counts of the smallest-id review whose vocabulary tokens include ``keyword``.

    No rows when no review has it, or when the vocabulary lacks it as too rare.
    """
    vocab = vocabulary.select("token", "token_id")
    kept = tokens.select("id", F.filter("tokens", lambda t: t.isNotNull()).alias("tokens"))
    first = (
        kept.where(F.array_contains("tokens", keyword))
        .select("id", F.lit(keyword).alias("token"))
        .join(vocab, "token", "left_semi")
        .agg(F.min("id").alias("id"))
    )
    return (
        kept.join(first, "id")
        .select("id", F.explode("tokens").alias("token"))
        .join(vocab, "token")
        .groupBy("id", "token_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def query_vector(seed: DataFrame, loadings: DataFrame, width: int) -> list[float]:
    """The seed bag projected on the loadings: a ``width``-vector, small enough to return."""
    row = (
        seed.withColumn("_q", F.lit(0))
        .transform(lambda d: project_counts(d, loadings, "_q", width))
        .first()
    )
    return list(row["vector"]) if row else [0.0] * width


def cosine_scores(vectors: DataFrame, query: Sequence[float]) -> DataFrame:
    """Cosine of each vector with ``query``; 0 when either is all zero."""
    q = F.array(*[F.lit(float(x)) for x in query])
    q_norm = float(np.sqrt(np.dot(query, query))) if len(query) else 0.0
    dot = F.aggregate(F.zip_with("vector", q, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate(F.transform("vector", lambda a: a * a), F.lit(0.0), lambda acc, x: acc + x))
    score = F.when((norm == 0) | F.lit(q_norm == 0.0), F.lit(0.0)).otherwise(dot / (norm * F.lit(q_norm or 1.0)))
    return vectors.select("id", score.alias("similarity_score"))


def top_similar(scores: DataFrame, reviews: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` highest scores (ties by id) with 0-based row_index and ASCII-only comment."""
    top = scores.orderBy(F.desc("similarity_score"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("similarity_score"), F.asc("id"))
    ranked = top.withColumn("row_index", (F.row_number().over(w) - 1).cast("int"))
    return ranked.join(reviews.select("id", "comment"), "id").select(
        "row_index", "id", ascii_only(F.col("comment")).alias("comment"), "similarity_score"
    )


# Star ratings from 0 (worst) to 1: up to the first bound is negative, from the second on positive.
NEGATIVE_TO, POSITIVE_FROM = 0.3, 0.7


def rating_bands(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Matches with their normalised star rating and its band; NULL for a review without a rating."""
    rating = F.col("normalized_rating")
    band = F.when(rating <= NEGATIVE_TO, "negative").when(rating >= POSITIVE_FROM, "positive").when(rating.isNotNull(), "neutral")
    return matches.join(ratings.select("id", "normalized_rating"), "id", "left").select(*matches.columns, "normalized_rating", band.alias("band"))


def write_matches_csv(matches: DataFrame, path: str) -> None:
    """Export matches as one headed CSV file: row_index, id, comment, similarity_score."""
    (
        matches.orderBy("row_index")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )
