"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math
import random

import numpy as np

from cartlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, id string"


def plainly(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = [(r[0] is None, r[0] or 0, [math.floor(256 * x) for x in r[1]], r[2]) for r in kept]
    vectors.sort(key=lambda v: v[:3])
    codes, errors, numbers = [""] * len(vectors), [0] * len(vectors), []
    for part in range(parts):
        pieces = [v[2][part * len(v[2]) // parts : (part + 1) * len(v[2]) // parts] for v in vectors]
        book = pieces[:entries]
        for turn in range(rounds + 1):
            gaps = [[sum((x - y) ** 2 for x, y in zip(piece, entry)) for entry in book] for piece in pieces]
            nearest = [g.index(min(g)) for g in gaps]
            if turn < rounds:
                groups = [[p for p, n in zip(pieces, nearest) if n == k] for k in range(len(book))]
                book = [[sum(c) // len(g) for c in zip(*g)] if g else entry for g, entry in zip(groups, book)]
        codes = [c + f"{n:02x}" for c, n in zip(codes, nearest)]
        errors = [e + min(g) for e, g in zip(errors, gaps)]
        numbers += [str(x) for entry in book for x in entry]
    labels = {}
    for vector, error in zip(vectors, errors):
        labels[vector[3]] = labels.get(vector[3], 0) + error
    rows = [(None if v[0] else v[1], v[3], c, e, labels[v[3]]) for v, c, e in zip(vectors, codes, errors)]
    return sorted(rows, key=str), hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compressed(spark, rows, **settings):
    vectors = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    coded, book = vector_codes.compress(vectors.repartition(3), **settings)
    found = vector_codes.with_label_error(coded).select("id", "label", "code", "error", "label_error").collect()
    return sorted(map(tuple, found), key=str), vector_codes.codebook_digest(book, settings["parts"])


def test_codes_equal_the_plain_version_on_odd_rows(spark):
    draw = random.Random(2)
    rows = [(i // 2 if i < 20 else i, [round(draw.gauss(0, 0.2), 2) for _ in range(8)], draw.choice([1, 2, None])) for i in range(150)]
    odd = [None, [], [0.1] * 7, [0.1, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [-40.5] * 8]
    rows += [rows[5], rows[5], (None, rows[7][1], 1), *((900 + i, vector, 1) for i, vector in enumerate(odd))]
    settings = dict(parts=4, entries=12, rounds=2)
    expected = plainly([r for r in rows if r[1] is None or len(r[1]) == 8], **settings)
    assert compressed(spark, rows, **settings) == expected


def test_fewer_vectors_than_entries_and_none(spark):
    settings = dict(parts=4, entries=12, rounds=2)
    few = [(1, [0.5] * 8, 3), (2, [-0.5] * 8, None)]
    assert compressed(spark, few, **settings) == plainly(few, **settings)
    assert compressed(spark, [(1, None, 1)], **settings)[0] == []


def test_distances_beyond_32_bits_are_exact():
    values, entries = np.array([-(1 << 24), 5]), np.array([[1 << 24], [6]])
    nearest, distance = vector_codes.nearest_entries([values], np.array([[0, 1]]), entries)
    assert (nearest.tolist(), distance.tolist()) == ([1, 1], [((1 << 24) + 6) ** 2, 1])
