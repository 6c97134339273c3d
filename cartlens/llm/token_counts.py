"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds documents that came in, went away or got a new count.
It is reduced to one signed row per source, language and tokenizer version
before it is stored, so a hot source is one small row of each task.  Totals are
the sums of all committed batches.

A batch counts once however often it is delivered: its rows are written to a
folder of their own, and only then is that folder named in the list of
commits.  What an interrupted write left behind is in no commit and never read,
and if two writers commit the same batch, one of the two folders counts.

NULL sources, languages and versions are groups of their own.  NULL counts are 0.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.tokens import Tokenizer

KEYS = ["source", "lang", "tokenizer"]
CHANGES = "kind string, source string, lang string, tokenizer string, tokens long, old_tokens long"
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the number of tokens of each whole text, in place of the text."""
    ranks, rest = Path(vocabulary).read_bytes(), [c for c in docs.columns if c not in (text, "tokens")]
    narrow = docs.select(*rest, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks)
        for batch in batches:
            counts = [len(tokenizer.encode(t.as_py())) // tokenizer.dtype.itemsize for t in batch.column(len(rest))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], [*rest, "tokens"])

    return narrow.mapInArrow(run, narrow.drop(text).withColumn("tokens", F.lit(0).cast("long")).schema)


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sums changes into one row per key: ``insert`` adds, ``delete`` takes away, ``revise`` adds the difference."""
    new, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    tokens = F.when(F.col("kind") == "insert", new).when(F.col("kind") == "delete", -new).when(F.col("kind") == "revise", new - old)
    documents = F.when(F.col("kind") == "insert", 1).when(F.col("kind") == "delete", -1).otherwise(0)
    known = changes.filter(F.col("kind").isin("insert", "delete", "revise"))
    return known.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))


class TokenLedger:
    """Committed batches of signed totals under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def create(self) -> TokenLedger:
        """Starts an empty ledger; fails when the folder holds one."""
        self.spark.createDataFrame([], _DELTAS).write.parquet(f"{self.path}/deltas/attempt=none")
        self.spark.createDataFrame([], "batch string, attempt string").write.parquet(f"{self.path}/commits")
        return self

    def commits(self) -> DataFrame:
        """(batch, attempt): the folder that counts for each batch."""
        stored = self.spark.read.schema("batch string, attempt string").parquet(f"{self.path}/commits")
        return stored.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds a batch of changes; False when it has been committed before."""
        if not self.commits().filter(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        signed_totals(changes).write.parquet(f"{self.path}/deltas/attempt={attempt}")
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version; groups without either are left out."""
        deltas = self.spark.read.schema(_DELTAS + ", attempt string").parquet(f"{self.path}/deltas")
        counted = deltas.join(self.commits().select("attempt"), "attempt", "left_semi")
        summed = counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.filter("documents <> 0 OR tokens <> 0")
