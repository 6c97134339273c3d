"""Manifests against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cartlens.llm import manifest

SCHEMA = "doc_id long, lang string, text string, leaf string, place string, node string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root of ``nodes``, and for each the digests before and after its path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            pair = nodes[place & ~1 : (place & ~1) + 2]
            path.append(("".join(pair[: place & 1]), "".join(pair[(place & 1) + 1 :])))
        nodes, places = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [p // 2 for p in places]
    return nodes[0], paths


def plainly(rows):
    groups = {}
    for key, lang, text in rows:
        groups.setdefault((lang is not None, (lang or "").encode()), []).append((key is not None, key or 0, digest(field(key), field(text))))
    trees = [(tree([leaf for *_, leaf in sorted(groups[name])]), sorted(groups[name])) for name in sorted(groups)]
    root, above = tree([subroot for (subroot, _), _ in trees])
    return sorted(
        (leaf, subroot, root, path + upper) for ((subroot, paths), leaves), upper in zip(trees, above) for (*_, leaf), path in zip(leaves, paths)
    )


def proven(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    return manifest.manifest(docs.withColumn("leaf", manifest.leaf(F.col("doc_id"), F.col("text"))))


ODD = [
    *((i, "de", f"text {i}") for i in range(37)),
    *((i, "fr", "ñ" * i) for i in range(8)),
    (3, "fr", "again"), (3, "fr", "again"), (None, "fr", "no id"), (None, None, None), (50, "", ""), (51, "é", "x" * 100000),
]


@pytest.mark.parametrize("rows, levels", [(ODD, 2), (ODD, 10), ([r for r in ODD if r[1] == "de"], 3), (ODD[:1], 10)])
def test_roots_and_proofs_equal_plain_trees(spark, monkeypatch, rows, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    found = proven(spark, rows).withColumn("made", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found) == plainly(rows)
    assert all(r.made == r.root and r.place == "x" for r in found)


def test_a_changed_document_does_not_verify(spark):
    found = proven(spark, ODD).withColumn("made", manifest.folded(manifest.leaf(F.col("doc_id"), F.lit("changed")), F.col("proof")))
    assert found.filter("made = root").count() == 0


def test_empty_dataset(spark):
    assert proven(spark, []).collect() == []
