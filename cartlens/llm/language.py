"""Language identification by nearest centroid.

A text is a vector of its letter n-grams (one to three letters, hashed into
``BUCKETS``), weighted by TF-IDF and normalised.  Each language has up to
``CENTROIDS`` centroids, found by clustering its training texts, since one
language may hold several styles.  A text gets the language of the centroid with
the highest cosine, and is rejected as ``und`` when it is farther from that
centroid than nearly all training texts are.

Training uses at most about ``SAMPLE`` different labelled texts per language, picked
by the hash of their text, copies counting once; prediction reads nothing but the text.  NULL texts and texts
without a letter are ``und`` with score 0, as is everything when there are no
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.tables import checkpointed

BUCKETS = 8192
CENTROIDS = 4
SAMPLE = 500
UNKNOWN = "und"
_PART = 1 << 20
# No script has letters from here on.
_LETTERS_END = 0x34000


class GramCounter:
    """Counts hashed letter n-grams of whole texts, a bounded part at a time."""

    def __init__(self) -> None:
        self.letter = np.fromiter((chr(c).isalpha() for c in range(_LETTERS_END)), bool, _LETTERS_END)

    def count(self, text: str) -> np.ndarray:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for start in range(0, len(text), _PART):
            codes = np.frombuffer(text[start : start + _PART].lower().encode("utf-32-le", "replace"), dtype="<u4")
            letter = self.letter[np.minimum(codes, len(self.letter) - 1)]
            if not letter.any():
                continue
            codes = np.where(letter, codes, 32).astype(np.uint64)
            codes = np.concatenate(([32], codes[letter | np.concatenate(([True], letter[:-1]))], [32])).astype(np.uint64)
            gram = np.zeros(len(codes), dtype=np.uint64)
            for size in (1, 2, 3):
                gram = gram[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :] + np.uint64(1)
                mixed = (gram ^ (gram >> np.uint64(15))) * np.uint64(0x9E3779B97F4A7C15)
                total += np.bincount((mixed >> np.uint64(51)).astype(np.int64), minlength=BUCKETS)
        return total


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * idf
    return (vector / max(float(np.linalg.norm(vector)), 1e-12)).astype(np.float32)


def cluster(vectors: np.ndarray, most: int = CENTROIDS, turns: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: (centroids, each one's lowest usual cosine)."""
    chosen = [vectors.mean(axis=0)]
    chosen = [vectors[np.argmax(vectors @ chosen[0])]]
    while len(chosen) < min(most, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(turns):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    lowest = [0.5 * np.quantile(cosines[nearest == k, k], 0.01) if (nearest == k).any() else 0.0 for k in range(len(centroids))]
    return centroids.astype(np.float32), np.array(lowest)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    lowest: np.ndarray
    idf: np.ndarray


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learns centroids from ``labelled``; rows without a label or a letter are left out."""
    usable = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.withColumn("draw", F.xxhash64("text") / float(1 << 64) + 0.5)
    # One row per language: the label set.
    shares = {r["lang"]: min(1.0, sample / r["texts"]) for r in usable.groupBy("lang").agg(F.count_distinct("draw").alias("texts")).collect()}
    if not shares:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), np.ones(BUCKETS))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = GramCounter()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts = [grams.count(t.as_py()) for t in part.column(1)]
                places = [np.flatnonzero(c).astype(np.int32) for c in counts]
                values = [c[p] for c, p in zip(counts, places)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.int64()))],
                    ["lang", "draw", "places", "counts"],
                )

    chosen = usable.filter(F.col("draw") < share).groupBy("lang", "draw").agg(F.first("text").alias("text")).select("lang", "text", "draw")
    counted = checkpointed(chosen.mapInArrow(vectors, "lang string, draw double, places array<int>, counts array<long>"))
    seen = {r["place"]: r["count"] for r in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect()}
    documents = counted.count()
    idf = np.log((1 + documents) / (1 + np.array([seen.get(i, 0) for i in range(BUCKETS)]))) + 0.1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("draw", kind="stable")
        matrix = np.zeros((len(rows), BUCKETS), dtype=np.float32)
        for i, (places, counts) in enumerate(zip(rows["places"], rows["counts"])):
            full = np.zeros(BUCKETS)
            full[places] = counts
            matrix[i] = _weighted(full, idf)
        found, lowest = cluster(matrix)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(found), "lowest": lowest})

    learned = counted.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, lowest double")
    learned = sorted(learned.collect(), key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel([r["lang"] for r in learned], np.array([r["centroid"] for r in learned], np.float32), np.array([r["lowest"] for r in learned]), idf)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang, nearest, score) of every document: ``lang`` is ``und`` where the ``nearest`` language is too far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = GramCounter()
        for batch in batches:
            langs, nearest, scores = [], [], []
            for value in batch.column(1):
                counts = grams.count(value.as_py() or "")
                cosines = model.centroids @ _weighted(counts, model.idf) if counts.any() else np.zeros(0)
                if not len(cosines):
                    langs.append(UNKNOWN), nearest.append(UNKNOWN), scores.append(0.0)
                    continue
                best = int(cosines.argmax())
                nearest.append(model.languages[best])
                langs.append(model.languages[best] if cosines[best] >= model.lowest[best] else UNKNOWN)
                scores.append(float(np.clip(cosines[best], 0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(nearest, pa.string()), pa.array(scores, pa.float64())], ["id", "lang", "nearest", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text)).mapInArrow(run, f"id {kind}, lang string, nearest string, score double")
