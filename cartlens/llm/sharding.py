"""Cuts a corpus into shards of bounded size by extendible hashing, in DataFrame functions only.

Documents hash to 64 bits, and a shard is the set of documents whose hashes
start with the same bits.  The directory starts with one shard of no bits; only
a shard over the byte limit is split, on its next bit, until each one fits.
Adding documents later therefore splits the shards that outgrow the limit and
leaves the others as they are.

Sizes are summed per prefix first, so the directory is found on those sums and
a hot source is spread like any other.  The hash covers id and text: only rows
equal in both can't be parted, and such rows, or a single text over the limit,
make a shard that exceeds it.  NULL texts have no bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.sources.tables import checkpointed

LIMIT_BYTES = 32 << 20
SPARE_BITS = 6


def _prefix(value: Column, bits: int, of: int = 64) -> Column:
    """The first ``bits`` bits of a value of ``of`` bits."""
    return F.shiftrightunsigned(value, of - bits) if bits else F.lit(0).cast("long")


def _split(sized: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """(leaf, depth, prefix, shard_bytes): the shard of every prefix of ``bits`` bits below those split at ``known`` bits."""
    leaves = checkpointed(sized.groupBy(_prefix(F.col("hash"), bits).alias("leaf")).agg(F.sum("bytes").alias("bytes")))
    levels = [F.struct(F.lit(depth).alias("depth"), _prefix(F.col("leaf"), depth, bits).alias("prefix")) for depth in range(known, bits + 1)]
    paths = leaves.select("leaf", "bytes", F.inline(F.array(*levels)))
    sums = paths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    parent = F.sum("shard_bytes").over(Window.partitionBy("depth", F.shiftrightunsigned("prefix", 1)))
    split_above = (F.col("depth") == known) | (F.col("parent_bytes") > limit)
    fits = (F.col("shard_bytes") <= limit) | (F.col("depth") == bits)
    shards = sums.withColumn("parent_bytes", parent).filter(split_above & fits).drop("parent_bytes")
    return paths.select("leaf", "depth", "prefix").join(shards, ["depth", "prefix"])


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text: str = "text", limit: int = LIMIT_BYTES) -> DataFrame:
    """(id, hash, bytes, shard, depth, shard_bytes) of every document.

    ``shard`` is the bit prefix as text, ``depth`` bits long; it is empty when
    all documents fit one shard.
    """
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    rest = checkpointed(docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("hash"), size.alias("bytes")))
    total = rest.agg(F.sum("bytes")).first()[0] or 0
    known, bits, done = 0, min(63, max(1, math.ceil(math.log2(max(1, total / limit))) + SPARE_BITS)), None
    while True:
        directory = _split(rest, known, bits, limit)
        placed = rest.withColumn("leaf", _prefix(F.col("hash"), bits)).join(directory, "leaf").drop("leaf")
        placed = checkpointed(placed)
        over = (F.col("shard_bytes") > limit) & (F.col("depth") == bits)
        ready = placed if bits == 63 else placed.filter(~over)
        done = ready if done is None else done.union(ready)
        rest = placed.filter(over).select("id", "hash", "bytes")
        if bits == 63 or rest.isEmpty():
            break
        known, bits = bits, min(63, bits + 16)
    name = F.when(F.col("depth") > 0, F.substring(F.lpad(F.bin("prefix"), 63, "0"), -F.col("depth"), F.col("depth"))).otherwise("")
    return done.select("id", "hash", "bytes", name.alias("shard"), "depth", "shard_bytes")


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text: str = "text", limit: int = LIMIT_BYTES) -> str:
    """Writes ``docs`` as Parquet under ``path``, one folder and one file per shard.

    Returns the name of the column that the folders stand for: ``shard``, with
    underscores added where ``docs`` has such a column of its own.
    """
    name = "shard"
    while name in map(str.lower, docs.columns):
        name += "_"
    shards = assign_shards(docs, id_col, text, limit).select(F.col("hash").alias("__hash"), F.concat(F.lit("b"), "shard").alias(name)).distinct()
    placed = docs.withColumn("__hash", F.xxhash64(id_col, text)).join(shards, "__hash").drop("__hash")
    placed.repartition(name).write.partitionBy(name).parquet(path)
    return name
