"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the shared work folder and reads it again, so a stage
never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import decontaminate, language, quality, queries, simhash
from changelake.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, or far from every known language.

    If no document names its language, there is nothing to compare with, and all stay."""
    model = language.fit(docs)
    return docs.where(~language.detector(model)("text")["rejected"]) if model.languages else docs


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents scored below the quality threshold."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.scorer(model)("text") >= 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows without an id go."""
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    hits = decontaminate.with_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), "__benchmark_hits")
    return hits.where(~decontaminate.contaminated(F.col("__benchmark_hits"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return queries.pack(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
