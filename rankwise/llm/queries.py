"""One runnable job per operator: each reads whole tables from a folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankwise.llm import (
    decontamination,
    fill_in_middle,
    lexical_search,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    source_mix,
    suffix_arrays,
    suffix_automata,
    url_rules,
)
from rankwise.llm import near_duplicates as near_duplicate_search


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats 100-byte strings that started earlier in the corpus."""
    return suffix_arrays.repeated_byte_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats 13-word passages of documents with smaller ids."""
    return suffix_automata.repeated_passage_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from positive-unlabelled learning on the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, labels))


def document_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are mostly content, with the counts behind the base rules."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return quality_rules.judge_quality(docs, quality_rules.fit_line_field(docs, labels))


URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the crawl may use each page, by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return source_mix.source_mix_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicate_search.near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def leaked_benchmarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, as they are or with other numbers, names or units."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return decontamination.benchmark_leaks(docs, benchmark)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return licenses.license_notices(docs, licenses.fit_license_model(docs))


def middle_tasks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of both texts."""
    return fill_in_middle.fill_in_middle_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1,024 tokens."""
    return packing.packing_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return lexical_search.rank_documents(docs, benchmark)
