"""Near-duplicate documents by SimHash and one-wildcard segment signatures.

A fingerprint has 64 bits; two documents are linked when theirs differ in two
bits or fewer.  The fingerprint is cut into two segments of 32 bits.  Of two
linked fingerprints one segment then differs in at most one bit, so they share
that segment as it is or with one bit left open.  Each distinct fingerprint is
indexed under its 2 x 33 such signatures; an equality join finds the
candidates and the bit count of the difference verifies them.

Only distinct fingerprints are joined: copies of a text meet in one row
however many there are.  Documents without words have fingerprint 0 and are
linked like any others.  Documents whose id is NULL take part, but an id that is
NULL never names a component unless no other is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.text import document_key
from cartlens.sources.tables import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_CHUNK = 1 << 16
_WEIGHTS = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text over its lower-cased word shingles; 0 without words.

    A bit is set when it is set in over half of the shingles' hashes, repeated
    shingles counting each time.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= shingle_words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start : start + _CHUNK]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(_WEIGHTS[2 * counts > len(hashes)].sum())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) of every document, ``fp`` being the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary")).mapInArrow(run, f"id {kind}, fp long")


def _signatures(fp: Column) -> Column:
    """Signatures of a fingerprint, each holding a number in its upper and a segment's other bits in its lower half.

    The number is the open bit's place, or 64 and 65 for the two segments as they are.
    """
    made = []
    for first in (0, 32):
        segment = F.shiftrightunsigned(fp, first).bitwiseAND(F.lit(0xFFFFFFFF))
        made.append(segment + F.lit((64 + first // 32) << 32))
        made += [segment.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit))) + F.lit((first + bit) << 32) for bit in range(32)]
    return F.array(*made)


def near_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints ``fp`` that differ in ``max_bits`` (2 at most) or fewer."""
    if not 0 <= max_bits <= 2:
        raise ValueError("two segments with one open bit find differences of up to two bits")
    index = distinct.select("fp", F.explode(_signatures(F.col("fp"))).alias("signature"))
    left, right = index.select("signature", F.col("fp").alias("a")), index.select("signature", F.col("fp").alias("b"))
    number, difference = F.shiftright("signature", 32), F.col("a").bitwiseXOR(F.col("b"))
    # A pair that agrees on the open bit meets under the closed segment already.
    new = (number >= 64) | (F.call_function("shiftright", difference, number.cast("int")).bitwiseAND(F.lit(1)) == 1)
    return left.join(right, "signature").filter((F.col("a") < F.col("b")) & (F.bit_count(difference) <= max_bits) & new).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fp, component_id) of every document; ``component_id`` is the smallest id that its links reach."""
    marked = checkpointed(fingerprints(docs, id_col, text, shingle_words))
    distinct = checkpointed(marked.groupBy("fp").agg(F.min("id").alias("first_id")))
    labels = connected_components(near_pairs(distinct, max_bits))
    named = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    groups = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.select("fp", "label").join(groups, "label").select("fp", "component_id"), "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id, or one without an id if none has any.

    Documents that share an id but not their text are told apart by the text.
    """
    keyed = docs.withColumn("__key", document_key(id_col, text))
    found = checkpointed(near_duplicates(keyed, "__key", text))
    later = found.filter("id <> component_id").select(F.col("id").alias("__key")).distinct()
    kept = keyed.join(later, "__key", "left_anti")
    if not found.groupBy("id").count().filter("count > 1").isEmpty():
        kept = kept.dropDuplicates(["__key"])
    return kept.select(*docs.columns)
