"""Tag reviews with topics learned from annotated ones.

The model is one MLlib pipeline: TF-IDF weights of words and word pairs, then one decision
tree per topic that writes its prediction to a column named after the topic. It is saved
whole, so later reviews can be tagged without fitting again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.plans import topics as TP

# The vectorizer keeps only its most frequent n-grams unless told how many there may be.
ALL_NGRAMS = (1 << 31) - 1


def _with_ngrams(reviews: DataFrame) -> DataFrame:
    """``reviews`` with their lower-cased words and pairs, stop words left out; none for a NULL comment."""
    words = F.regexp_extract_all(F.lower(F.coalesce("comment", F.lit(""))), F.lit(TP.WORD_PATTERN), 0)
    stops = F.array(*[F.lit(w) for w in TP.english_stop_words()])
    kept = reviews.withColumn("_words", F.filter(words, lambda w: ~F.array_contains(stops, w)))
    return kept.withColumn("_ngrams", TP.word_ngrams(F.col("_words"), 2)).drop("_words")


def fit_topic_tagger(labelled: DataFrame, tree: TP.TreeSettings = TP.TreeSettings(), threads: int = 8) -> PipelineModel:
    """Fit one tree per topic on labelled reviews (comment, topics_list); at least one needs a word."""
    ngrams = _with_ngrams(labelled)
    counter = CountVectorizer(inputCol="_ngrams", outputCol="_counts", vocabSize=ALL_NGRAMS).fit(ngrams)
    # One more than MLlib's inverse frequency, so that an n-gram of every review still counts.
    rarity = IDF(inputCol="_counts").fit(counter.transform(ngrams)).idf
    features = PipelineModel([
        counter,
        ElementwiseProduct(inputCol="_counts", outputCol="_tfidf", scalingVec=Vectors.dense(rarity.toArray() + 1)),
        Normalizer(inputCol="_tfidf", outputCol="_features"),
    ])
    data = features.transform(ngrams).select("_features", "topics_list").persist()

    def fit(topic: str) -> DecisionTreeClassificationModel:
        learner = DecisionTreeClassifier(
            featuresCol="_features", labelCol="_label", predictionCol=topic, rawPredictionCol="", probabilityCol="",
            maxDepth=tree.max_depth, maxBins=tree.max_bins, seed=tree.seed,
        )
        return learner.fit(data.select("_features", F.array_contains("topics_list", topic).cast("double").alias("_label")))

    with ThreadPoolExecutor(max_workers=threads) as pool:
        trees = list(pool.map(fit, TP.topic_names(labelled)))
    data.unpersist()
    return PipelineModel([*features.stages, *trees])


def tag_reviews(reviews: DataFrame, tagger: PipelineModel) -> DataFrame:
    """(id, topics): the predicted topics of every review in ascending order; none for a NULL comment."""
    topics = [s.getPredictionCol() for s in tagger.stages if isinstance(s, DecisionTreeClassificationModel)]

    def tag(topic: str) -> Column:
        predicted = F.col("`" + topic.replace("`", "``") + "`") == 1
        return F.when(predicted & F.col("_commented"), F.lit(topic))

    scored = tagger.transform(_with_ngrams(reviews.select(F.col("id").alias("_id"), "comment")).withColumn("_commented", F.col("comment").isNotNull()).drop("comment"))
    return scored.select(F.col("_id").alias("id"), F.array_compact(F.array(*map(tag, topics))).alias("topics"))
