"""Runnable review-side jobs: similar-review search and topic classification.

Each job takes a session and the folder holding the input tables and returns a
DataFrame over the whole ``reviews`` / ``review_annotations`` tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import BucketedRandomProjectionLSH, CountVectorizerModel
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.plans import reviews as RV
from rankwise.plans import topic_grid as TG
from rankwise.plans import topic_tagging as TT
from rankwise.plans import topics as TP
from rankwise.sources.sinks import StageStore, run_folder, workspace, write_table
from rankwise.sources.tables import TableSet

LSI_TOPICS = 50
TOP_K = 200
SAMPLE_SIZE = 50_000
SAMPLE_SEED = 42


class ReviewPlan:
    """The similar-review search over one set of tables, stage by stage (lazily, memoised)."""

    def __init__(self, tables: TableSet, label: str = RV.DEFAULT_LABEL, topics: int = LSI_TOPICS, sample: int | None = None):
        self.tables = tables
        self.label = label
        self.topics = topics
        self.sample = sample

    @classmethod
    def from_path(cls, spark: SparkSession, tables_dir: str, **kw) -> "ReviewPlan":
        return cls(TableSet(spark, tables_dir), **kw)

    @cached_property
    def cohort(self) -> DataFrame:
        c = RV.review_cohort(self.tables["reviews"])
        return RV.review_sample(c, self.sample, SAMPLE_SEED) if self.sample is not None else c

    @cached_property
    def tokens(self) -> DataFrame:
        return RV.review_tokens(self.cohort).persist()

    @cached_property
    def vocabulary(self) -> DataFrame:
        return RV.token_vocabulary(self.tokens).persist()

    @cached_property
    def bag(self) -> DataFrame:
        return RV.bag_of_words(self.tokens, self.vocabulary).persist()

    @cached_property
    def model(self) -> tuple[DataFrame, DataFrame]:
        values, loadings = RV.lsi_fit(self.bag, self.vocabulary, self.topics)
        return values, loadings.persist()

    @property
    def width(self) -> int:
        return self.model[0].count()

    @cached_property
    def vectors(self) -> DataFrame:
        return RV.lsi_vectors(self.tokens, self.bag, self.model[1], self.width).persist()

    @cached_property
    def seed(self) -> DataFrame:
        return RV.seed_query(self.tables["review_annotations"], self.vocabulary, self.label)

    @cached_property
    def query(self) -> list[float]:
        return RV.query_vector(self.seed, self.model[1], self.width)

    @cached_property
    def similarity(self) -> DataFrame:
        return RV.cosine_scores(self.vectors, self.query)


def review_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RV.review_cohort(TableSet(spark, tables_dir)["reviews"])


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RV.review_sample(review_cohort(spark, tables_dir), SAMPLE_SIZE, SAMPLE_SEED)


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ReviewPlan.from_path(spark, tables_dir).tokens


def token_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ReviewPlan.from_path(spark, tables_dir).vocabulary


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ReviewPlan.from_path(spark, tables_dir).bag


def lsi_model(spark: SparkSession, tables_dir: str, loadings_dir: str | None = None) -> DataFrame:
    """Singular values of the count matrix; the term loadings are written as a table."""
    p = ReviewPlan.from_path(spark, tables_dir)
    values, loadings = p.model
    write_table(loadings.select("token", "loadings"), loadings_dir or run_folder(spark, "lsi_loadings"))
    return values


def lsi_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RV.lsi_topics(ReviewPlan.from_path(spark, tables_dir).model[1])


def seed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ReviewPlan.from_path(spark, tables_dir).seed


def exclusive_seed(spark: SparkSession, tables_dir: str, label: str = RV.DEFAULT_LABEL, without: tuple[str, ...] = ("billing", "price")) -> DataFrame:
    p = ReviewPlan.from_path(spark, tables_dir)
    return RV.seed_query(p.tables["review_annotations"], p.vocabulary, label, without)


def keyword_seed(spark: SparkSession, tables_dir: str, keyword: str = "doctor") -> DataFrame:
    p = ReviewPlan.from_path(spark, tables_dir)
    return RV.keyword_seed(p.tokens, p.vocabulary, keyword)


def tenant_cohort(spark: SparkSession, tables_dir: str, by: str = "industry", value: str = "health-care") -> DataFrame:
    return RV.tenant_cohort(TableSet(spark, tables_dir)["reviews"], by, value)


def lsi_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ReviewPlan.from_path(spark, tables_dir).vectors


def review_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ReviewPlan.from_path(spark, tables_dir).similarity


def similar_review_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = TOP_K, sample: int | None = SAMPLE_SIZE) -> DataFrame:
    """Whole job: cohort, seeded sample, LSI fit, seed query, the k nearest reviews.

    At most ``sample`` reviews of the cohort are searched; None searches all of them.

    Writes the matches as headed CSV and the term loadings as a table under ``out_dir``.
    """
    out = out_dir or run_folder(spark, "similar_review_search")
    p = ReviewPlan.from_path(spark, tables_dir, sample=sample)
    matches = RV.top_similar(p.similarity, p.tables["reviews"], k)
    stored = write_table(matches, f"{out}/matches_table")
    RV.write_matches_csv(stored, f"{out}/matches_csv")
    write_table(p.model[1].select("token", "loadings"), f"{out}/loadings")
    return stored


def rating_bands(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` reviews most similar to the label's comments, in negative, neutral and positive bands."""
    p = ReviewPlan.from_path(spark, tables_dir, sample=SAMPLE_SIZE)
    return RV.rating_bands(RV.top_similar(p.similarity, p.tables["reviews"], k), p.tables["review_ratings"])


def approx_similar_reviews(spark: SparkSession, tables_dir: str, k: int = TOP_K, tables: int = 8, bucket_length: float = 2.0) -> DataFrame:
    """Approximate top-k by random-projection LSH over unit topic vectors, scored by exact cosine.

    On unit vectors Euclidean distance orders like cosine; the LSH probe only looks at
    reviews sharing a hash bucket with the query. It searches the same sample as
    ``similar_review_search``.
    """
    p = ReviewPlan.from_path(spark, tables_dir, sample=SAMPLE_SIZE)
    norm = F.sqrt(F.aggregate(F.transform("vector", lambda a: a * a), F.lit(0.0), lambda acc, x: acc + x))
    unit = p.vectors.where(norm > 0).select(
        "id", array_to_vector(F.transform("vector", lambda a: a / norm)).alias("features")
    )
    q = p.query
    q_norm = sum(x * x for x in q) ** 0.5
    if q_norm == 0:
        return p.similarity.limit(0)
    key = Vectors.dense([x / q_norm for x in q])
    lsh = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes", numHashTables=tables,
                                      bucketLength=bucket_length, seed=SAMPLE_SEED).fit(unit)
    near = lsh.approxNearestNeighbors(unit, key, k).select("id")
    return near.join(p.similarity, "id").select("id", "similarity_score")


def lda_similarity(spark: SparkSession, tables_dir: str, k: int = TOP_K, topics: int = 450, iterations: int = 10) -> DataFrame:
    """The similar-review search in an LDA topic space: cosine of topic mixtures, top k."""
    p = ReviewPlan.from_path(spark, tables_dir)
    vocab = [r["token"] for r in p.vocabulary.orderBy("token_id").select("token").collect()]
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features")
    docs = cv.transform(p.tokens).select("id", "features").persist()
    model = LDA(k=topics, maxIter=iterations, optimizer="online", seed=SAMPLE_SEED).fit(docs)
    mix = model.transform(docs).select("id", vector_to_array("topicDistribution").alias("vector"))
    seed_doc = p.seed.join(p.vocabulary, "token_id").select(F.explode(F.array_repeat("token", F.col("n").cast("int"))).alias("t"))
    seed_tokens = seed_doc.agg(F.collect_list("t").alias("tokens")).withColumn("id", F.lit("_query"))
    seed_mix = model.transform(cv.transform(seed_tokens)).select(vector_to_array("topicDistribution").alias("v")).first()
    query = list(seed_mix["v"]) if seed_mix else [0.0] * topics
    scores = RV.cosine_scores(mix, query)
    return RV.top_similar(scores, p.tables["reviews"], k)


# --- topic labels and classifier ------------------------------------------------------


def _annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(spark, tables_dir)["review_annotations"]


def labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.labelled_reviews(_annotations(spark, tables_dir))


def topic_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_indicators(_annotations(spark, tables_dir))


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.binarize_labels(TP.labelled_reviews(_annotations(spark, tables_dir)))


def topic_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_label_profile(TP.topic_indicators(_annotations(spark, tables_dir)))


def _words(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    labelled = TP.labelled_reviews(_annotations(spark, tables_dir)).persist()
    return TP.ngram_words(labelled, TP.english_stop_words()), labelled.count()


def ngram_counts(spark: SparkSession, tables_dir: str, settings: TP.NgramSettings = TP.NgramSettings()) -> DataFrame:
    words, docs = _words(spark, tables_dir)
    return TP.ngram_counts(words, settings, docs)


def tfidf(spark: SparkSession, tables_dir: str, settings: TP.TfidfSettings = TP.TfidfSettings()) -> DataFrame:
    words, docs = _words(spark, tables_dir)
    return TP.tfidf(TP.ngram_counts(words, TP.NgramSettings(), docs), docs, settings)


def topic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold topic predictions: one tree per topic, 5 folds by a hash of the review id."""
    labelled = TP.labelled_reviews(_annotations(spark, tables_dir)).persist()
    docs = labelled.count()
    topics = TP.topic_names(labelled)
    words = TP.ngram_words(labelled, TP.english_stop_words())
    values = TP.tfidf(TP.ngram_counts(words, TP.NgramSettings(), docs), docs)
    features, _ = TP.feature_vectors(values, labelled.select("id"))
    targets = TP.binarize_labels(labelled, topics)
    return TP.cross_predict(features.persist(), targets, topics)


def review_topic_tagging(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every review with the topics that annotated reviews teach.

    The fitted model is kept under ``model_dir`` (default: a new folder of this run);
    ``PipelineModel.load`` and ``tag_reviews`` tag later reviews with it.
    """
    model_dir = model_dir or run_folder(spark, "topic_tagger")
    TT.fit_topic_tagger(TP.labelled_reviews(_annotations(spark, tables_dir))).write().overwrite().save(model_dir)
    return TT.tag_reviews(TableSet(spark, tables_dir)["reviews"], PipelineModel.load(model_dir))


def topic_grid_search(spark: SparkSession, annotations: DataFrame, tables_dir: str) -> DataFrame:
    """Scores of every grid setting over ``annotations``; models and rules are kept for ``topic_grid_models``."""
    return TG.run_grid_search(annotations, _search_folder(spark, tables_dir))


def _search_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the search over a folder's annotations is kept: another one once they change."""
    return f"{workspace(spark)}/topic_grid_search/{TableSet(spark, tables_dir).state(['review_annotations'])}"


def topic_grid_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nodes of the best setting's trees, to read a model's rules; searches first if no search is kept."""
    folder = _search_folder(spark, tables_dir)
    rules = StageStore(spark, folder).read("rules")
    if rules is None:
        TG.run_grid_search(_annotations(spark, tables_dir), folder)
        rules = spark.read.parquet(f"{folder}/rules")
    return rules.select("topic", "node", "ngram", "threshold", "reviews", "positives", "prediction")
