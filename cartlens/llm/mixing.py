"""Mixes sources to target weights by pivotal rounding.

A source's target over its size is the number of copies that each of its
documents should get on average.  The whole part is given to all; the fraction
left is a probability that has to become 0 or 1.  Two documents at a time are
paired: words are moved at random from one's probability to the other's until one of
them is integral, and the other goes on to the next pair.  Expected copies stay
as they were, and so does the source's word total, up to its last document.

Pairing runs as a reduction tree: documents are dealt to blocks of about
``BLOCK`` within their source, every block leaves at most one document open, and
the open ones of all blocks are dealt again until a source has one block.  The
random numbers are hashes of the documents' ids, so reruns agree however the
rows are partitioned.  Only the last document of a source can take it off its
target.  Where that is by more than ``TOLERANCE``, as a few long documents in a small
source may do, the source is drawn again, and the nearest of ``TRIES`` draws stays:
there the target comes first, and documents' chances are kept only roughly.

Rows that share id and source count as one document.  NULL texts have no words
and NULL is a source of its own.  A document without words is rounded by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartlens.llm.text import words
from cartlens.sources.tables import checkpointed

MAX_COPIES = 3
BLOCK = 1024
TOLERANCE = 0.02
TRIES = 32
WEIGHTS = (5, 2, 1)


def cyclic_weights(sources: list[str | None], weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """Deals ``weights`` in turn to the sources in code point order, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def word_targets(sizes: dict[str | None, int], weights: dict[str | None, float], max_copies: float = MAX_COPIES) -> dict[str | None, float]:
    """Shares all words by weight; what exceeds ``max_copies`` times a source's size is shared anew among the others."""
    total, full = float(sum(sizes.values())), set()
    while True:
        open_weight = sum(weights[s] for s in sizes if s not in full)
        rest = total - sum(max_copies * sizes[s] for s in full)
        targets = {s: max_copies * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > max_copies * sizes[s]}
        if not over:
            return targets
        full |= over


def _uniform(keys: np.ndarray, level: int) -> np.ndarray:
    """Numbers in [0, 1) made from hashed ids, other ones at each level."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def pivot(chances: list[float], sizes: list[int], draws: list[float], last: bool) -> list[float]:
    """Rounds ``chances`` to 0 or 1 by moving words between neighbours; one stays open unless ``last``."""
    out, held = list(chances), None
    for i, size in enumerate(sizes):
        if out[i] <= 0 or out[i] >= 1:
            continue
        if size == 0:
            out[i] = float(draws[i] < out[i])
            continue
        if held is None:
            held = i
            continue
        a, b, weight = out[held], out[i], sizes[held]
        gain = min((1 - a) * weight, b * size)
        loss = min(a * weight, (1 - b) * size)
        moved = gain if draws[i] * (gain + loss) < loss else -loss
        a, b = a + moved / weight, b - moved / size
        a, b = (float(round(x)) if abs(x - round(x)) < 1e-9 else x for x in (a, b))
        out[held], out[i] = a, b
        held = held if 0 < a < 1 else i if 0 < b < 1 else None
    if last and held is not None:
        out[held] = float(draws[held] < out[held])
    return out


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """(id, source, size, source_size, target, copies) of every document.

    ``weights`` has a weight for each source; by default 5, 2 and 1 are dealt in
    turn.  One row per source, as the configuration has them, reaches the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size"))
    sized = checkpointed(rows.groupBy("id", "source").agg(F.sum("size").alias("size")))
    totals = {r["source"]: (r["words"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    sizes = {s: w for s, (w, _) in totals.items()}
    targets = word_targets(sizes, weights or cyclic_weights(list(sizes)))
    blocks = {s: -(-n // BLOCK) for s, (_, n) in totals.items()}
    kinds = StructType([sized.schema["source"], StructField("target", DoubleType()), StructField("source_size", DoubleType()), StructField("blocks", DoubleType())])
    plan = spark.createDataFrame([(s, float(targets[s]), float(sizes[s]), float(blocks[s])) for s in sizes], kinds)

    ratio = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0.0)), F.lit(0.0))
    planned = sized.join(F.broadcast(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    state = planned.select(
        "id", "source", "size", F.col("source_size").cast("long"), "target",
        F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"), F.xxhash64("id", "source").alias("key"), "blocks",
    )
    done, level = [], 0
    while True:
        last = max(blocks.values(), default=1) <= 1
        state = checkpointed(_round_blocks(state, level, last))
        if last:
            done.append(state)
            break
        done.append(state.filter("chance IN (0, 1)"))
        state = state.filter("chance NOT IN (0, 1)").withColumn("blocks", F.ceil(F.col("blocks") / BLOCK).cast("double"))
        blocks = {s: -(-n // BLOCK) for s, n in blocks.items()}
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def _round_blocks(state: DataFrame, level: int, last: bool) -> DataFrame:
    """One level of the tree: pivots every block of every source, larger documents first."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "key"], ascending=[False, True], kind="stable")
        alone = last or block["blocks"].iloc[0] <= 1
        chances, sizes, keys = block["chance"].tolist(), block["size"].tolist(), block["key"].to_numpy()
        expected, allowed, nearest = np.dot(chances, sizes), TOLERANCE * block["target"].iloc[0], np.inf
        for turn in range(TRIES):
            rounded = pivot(chances, sizes, _uniform(keys, level + 64 * turn).tolist(), alone)
            miss = abs(np.dot(rounded, sizes) - expected)
            if miss < nearest:
                nearest, block["chance"] = miss, rounded
            if miss <= allowed:
                break
        return block.drop(columns="block")

    block = F.pmod(F.xxhash64("key", F.lit(level)), F.greatest(F.col("blocks"), F.lit(1.0)).cast("long"))
    return state.withColumn("block", block).groupBy("source", "block").applyInPandas(run, state.schema)


def mixed_documents(docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with each document as many times as the mix takes it."""
    taken = mix(docs, weights, id_col, source, text).filter("copies > 0")
    taken = taken.select(F.col("id").alias("__id"), F.col("source").alias("__source"), F.col("copies").alias("__copies"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & F.col(source).eqNullSafe(F.col("__source"))
    return docs.join(taken, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)
