"""Certified packing: exact round trips, valid bounds, and as few sequences as the bound allows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlens.llm import certified_packing as packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_whole_texts_do(vocabulary):
    draw, encoder, whole = random.Random(1), packing.WordEncoder(open(vocabulary).read()), Tokenizer.from_file(vocabulary)
    signs = [" ", " ", "\n", "\t", "\x1c", " ", "a", "B", "é", "é", "́", "Σ", "İ", "1", "'s", "'", "<|endoftext|>", "<|", "|>", "😀", "中", "!", "_", "\r\n", "\x00", "#"]
    texts = [None, *("".join(draw.choices(signs, k=draw.randrange(14))) for _ in range(3000))]
    for part in (texts, [t for t in texts if t and "<|" not in t], texts[:1], texts[7:8]):
        ids, bounds = encoder.encode(pa.array(part, pa.string()))
        assert len(bounds) == len(part) + 1
        for text, start, end in zip(part, bounds, bounds[1:]):
            assert ids[start:end].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packed_tokens_give_the_texts_back(spark, vocabulary):
    texts = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "no id"), (4, "word " * 700), (5, "a" * 5000), *((i, "some words " * (i % 30)) for i in range(6, 150))]
    docs = spark.createDataFrame([(*t, "x", "x") for t in texts], "doc_id long, text string, length string, key string").repartition(3)
    pieces = packing.token_pieces(docs, vocabulary, length=64)
    packed = packing.pack_pieces(pieces, 64, block=20)
    whole, found = Tokenizer.from_file(vocabulary), {}
    for row in packed.collect():
        found.setdefault((row.id, row.start), []).append(np.frombuffer(row.ids, "<u4").tolist())
        assert row.piece == row.start // 64 and row.length == len(row.ids) // 4 <= 64
    for key, text in texts:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(ids[at : at + 64] in found[key, at] for at in range(0, len(ids), 64))
    rows = packing.sequences(packed).collect()
    assert all(sum(r.lengths) == len(r.ids) // 4 <= 64 for r in rows)
    lengths = [r.length for r in pieces.collect()]
    assert sum(map(len, (r.lengths for r in rows))) == len(lengths)
    bound = packing.fewest_sequences(np.bincount(lengths, minlength=65))
    assert bound <= len(rows) <= 1.1 * bound
    assert packing.sequences(packing.pack_pieces(pieces, 64)).count() <= bound + 1


def test_no_texts(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.token_pieces(docs, vocabulary)).collect() == []


def fewest(sizes, capacity):
    """The true minimum, by trying every sequence for every piece."""
    best = len(sizes)

    def place(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= rest[0] and rooms[i] not in rooms[:i]:
                place(rest[1:], [*rooms[:i], rooms[i] - rest[0], *rooms[i + 1 :]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(sizes, reverse=True), [])
    return best


def test_bound_never_exceeds_the_true_minimum():
    draw, tight = random.Random(3), 0
    for _ in range(300):
        capacity = draw.choice([7, 10, 16, 21])
        sizes = [draw.randrange(1, capacity + 1) for _ in range(draw.randrange(0, 9))]
        bound, true = packing.fewest_sequences(np.bincount(sizes, minlength=capacity + 1)), fewest(sizes, capacity)
        assert bound <= true
        tight += bound == true
    assert tight > 280


def test_pieces_over_half_a_sequence_are_certified():
    assert packing.fewest_sequences(np.bincount([6] * 9 + [3] * 2, minlength=11)) == 9


def test_blocks_short_of_one_kind_exchange_documents(spark):
    """Only a long and a short piece fill a sequence, but blocks of 60 get more of one kind."""
    lengths = [60, 40] * 400
    packed = packing.pack_pieces(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc int, length long"), 100, block=60)
    assert packed.select("sequence_id").distinct().count() <= 408
