"""Turn raw documents into a training corpus: filter, remove duplicates and leaks, mix the sources.

Each stage takes the documents that the one before kept, is stored as Parquet and read
again, so that a failure or a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import decontamination, near_duplicates, quality_rules, source_mix, suffix_automata
from rankwise.sources.sinks import run_folder, write_table


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with enough words that are mostly content; labels teach what content looks like."""
    field = quality_rules.fit_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.keep_content(docs, field)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = near_duplicates.near_duplicate_groups(docs).where("doc_id != group").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; documents of which nothing is left go."""
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    cut = suffix_automata.remove_repeated_passages(docs.select("doc_id", "text", others.alias("others")), carry=["others"])
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.where("n_removed < n_words or n_words = 0").select(*[own.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions, also re-parameterised ones."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the final mix and ``copies``, how often it holds each; that replaces a column of the same name."""
    columns = [c for c in docs.columns if c != "copies"]
    return source_mix.mix_sources(docs, carry=columns).where("copies > 0").select("carried.*", "copies")


STAGES = [
    ("quality_rules", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
