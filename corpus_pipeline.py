"""Builds a training corpus from the documents table in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents, so a stage
that fails is repeated alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import decontaminate, mixing, packing, quality, simhash
from cartlens.llm.jobs import documents, vocabulary_file
from cartlens.sources.tables import shared_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes failed lines out and drops documents that are too short, repetitive or mostly failed lines."""
    kept = quality.quality_filter(docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the corpus into training sequences of token ids."""
    return packing.pack(docs, vocabulary_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table, storing each result in the shared folder."""
    folder, docs = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}", documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
