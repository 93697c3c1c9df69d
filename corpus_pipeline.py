"""Corpus preparation pipeline: keep good documents, drop copies and benchmark
leaks, and mix the sources.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on the
documents its predecessor kept and returns a DataFrame; ``sf_dir`` holds the
tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relink.llm import copies, decontaminate, mixture, near_copies, passage_quality
from relink.session import fresh_work_dir

LEAST_QUALITY = 0.5


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, accepts."""
    weights = passage_quality.fitted_to(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = passage_quality.score_quality(docs, "text", weights, "_quality")
    return scored.where(scored["_quality"] >= LEAST_QUALITY).drop("_quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return copies.drop_copies(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs, "doc_id", "text", shingle=4, most_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.drop_leaks(docs, "doc_id", "text", items, "item_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture, with each copy's shard and position."""
    return mixture.mix(docs, "doc_id", "text", "source")


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
