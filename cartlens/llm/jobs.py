"""Runnable corpus jobs: each takes a session and the folder holding ``documents.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    certified_packing,
    decontaminate,
    language,
    line_dedup,
    manifest,
    mixing,
    packing,
    personal,
    quality,
    sharding,
    simhash,
    vector_codes,
)
from cartlens.llm.storage import stored


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def line_first_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the keep-or-reject verdict of every document."""
    judged = quality.judge_documents(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edited words."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = decontaminate.find_leaks(documents(spark, data_dir), items)
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "distance", "end_word")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix(documents(spark, data_dir))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack(documents(spark, data_dir), vocabulary or vocabulary_file())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest measure accuracy."""
    docs = documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.fit(docs.filter(~held_out))
    found = language.identify(docs, model).withColumnRenamed("id", "doc_id")
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", (F.col("lang") != F.col("nearest")).alias("rejected")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: strict matches counted by kind, and all spans."""
    found = personal.find_personal_data(documents(spark, data_dir))
    counts = [F.size(F.array_remove(F.col("base.kind"), n)) for n in range(len(personal.KINDS))]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(personal.KINDS, counts)]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(personal.described(F.col("base")), 256).alias("base_sha256"),
        personal.described(F.concat("base", "added")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    found = sharding.assign_shards(documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), "shard", "depth", F.col("bytes").alias("n_bytes"), "shard_bytes")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that nearly equal an earlier line of the corpus."""
    found = line_dedup.repeated_lines(documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.col("lines").alias("n_lines"), F.size("removed").alias("n_removed"), "removed")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every vector with its error, the error of its label and the digest of the codebooks."""
    coded, book = vector_codes.compress(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    found = vector_codes.with_label_error(stored(coded))
    return found.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(vector_codes.codebook_digest(book)).alias("codebooks_sha256"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf and proof of every document, and whether it verifies; one document in seven is checked with a wrong length, which must fail."""
    docs = documents(spark, data_dir)
    leaf = lambda n_chars: manifest.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = stored(docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(changed, leaf(F.col("n_chars") + 1)).alias("tampered")))
    proven = manifest.manifest(leaves)
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    root = manifest.folded(F.coalesce("tampered", "leaf"), F.col("proof"))
    found = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def fewest_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every document's pieces in as few sequences as possible, with a checksum of their token ids."""
    pieces = certified_packing.token_pieces(documents(spark, data_dir), vocabulary or vocabulary_file("word_bpe_49k.json"))
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").withColumnRenamed("id", "doc_id")
    return certified_packing.pack_pieces(summed)
