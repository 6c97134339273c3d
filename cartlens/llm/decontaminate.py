"""Finds benchmark items in documents, allowing for edits.

An item of n words may differ from a document's passage by up to a fifth of
its words (inserted, left out or replaced).  The item is cut into one piece
more than that budget, so at least one piece of any such passage is untouched.
Exact hits of the pieces give the candidates, and the bit-parallel edit
distance of Myers, counted in words, verifies each one.

Words are compared in lower case and without marks.  The benchmark is searched
in blocks of a fixed size, each against all documents in one pass, so what
travels to the tasks stays bounded.  Items of fewer than ``min_words`` words are
no evidence of a leak and match nothing; NULL texts and items have no words.
Repeated rows are all reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.storage import stored
from cartlens.llm.text import document_key

EDIT_SHARE = 0.2
MIN_WORDS = 5
BLOCK_BYTES = 16 << 20
_WORD = re.compile(r"\w+")
_BATCH_WORDS = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def edit_distance(masks: dict[int, int], length: int, passage: Iterable[int]) -> tuple[int, int]:
    """(distance, end): the least edits between a pattern and any part of ``passage``, and where that part ends.

    ``masks`` has the places of each word in the pattern of ``length`` words as
    bits.  One step of a few integer operations moves a whole column of the
    distance table on.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score, best = full, 0, length, (length, 0)
    for end, word in enumerate(passage, 1):
        equal = masks.get(word, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = full & (up << 1), full & (down << 1)
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if score < best[0]:
            best = score, end
    return best


class ItemIndex:
    """Pieces of a block of benchmark items, searched in whole batches of documents."""

    def __init__(self, items: list[tuple[object, str]], edit_share: float = EDIT_SHARE, min_words: int = MIN_WORDS):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for key, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            if len(ids) < min_words:
                continue
            budget = int(edit_share * len(ids))
            masks: dict[int, int] = defaultdict(int)
            for place, word in enumerate(ids):
                masks[word] |= 1 << place
            cuts = np.linspace(0, len(ids), budget + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                value = int(self._hashes(np.array(ids[start:end], dtype=np.uint64), end - start)[0])
                pieces[end - start][value].append((len(self.items), start))
            self.items.append((key, len(ids), budget, dict(masks)))
        self.pieces = {size: (np.array(sorted(found), dtype=np.uint64), dict(found)) for size, found in pieces.items()}

    @staticmethod
    def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
        """Rolling 64-bit hash of every run of ``size`` words."""
        count = len(ids) - size + 1
        total = np.zeros(max(count, 0), dtype=np.uint64)
        for k in range(size):
            total = total * _BASE + ids[k : k + len(total)]
        return total ^ (total >> np.uint64(29))

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, object, int, int]]:
        """(document's place in ``texts``, item, edits, word at which the passage ends) of every leak, once per item and document."""
        get, places, parts, ends = self.vocabulary.get, [], [], []
        for text in texts:
            found = split_words(text)
            parts.append(np.fromiter(map(get, found, repeat(0)), np.uint64, len(found)))
            ends.append(len(found) + 1)
        # A word that no item has parts the documents.
        ids = np.concatenate([x for part in parts for x in (part, np.zeros(1, np.uint64))]) if parts else np.zeros(0, np.uint64)
        ends = np.cumsum(ends)
        candidates = set()
        for size, (keys, found) in self.pieces.items():
            hashes = self._hashes(ids, size)
            at = np.searchsorted(keys, hashes)
            places = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == hashes)
            for place, value, document in zip(places.tolist(), hashes[places].tolist(), np.searchsorted(ends, places, side="right").tolist()):
                candidates.update((document, item, place - offset) for item, offset in found[value])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for document, item, start in sorted(candidates):
            _, length, budget, masks = self.items[item]
            first = int(ends[document - 1]) if document else 0
            low, high = max(first, start - budget), min(int(ends[document]) - 1, start + length + budget)
            distance, end = edit_distance(masks, length, ids[low:high].tolist())
            if distance <= budget and (distance, low + end - first) < best.get((document, item), (length, 0)):
                best[document, item] = distance, low + end - first
        for (document, item), (distance, end) in best.items():
            yield document, self.items[item][0], distance, end


def _portions(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of bounded size together, with the place of each run's first."""
    start, size = 0, 0
    for place, text in enumerate(texts):
        size += len(text or "")
        if size > 4 * _BATCH_WORDS:
            yield start, texts[start : place + 1]
            start, size = place + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text: str = "text",
    edit_share: float = EDIT_SHARE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(id, item, distance, end_word) for each document and benchmark item found in it."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text).alias("text")).filter("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    kinds = f"id {docs.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}, distance int, end_word int"
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def search_block(number: int) -> DataFrame:
        block = [tuple(row) for row in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, edit_share, min_words)
            for batch in batches:
                found = [(start + hit[0], *hit[1:]) for start, part in _portions(batch.column(1).to_pylist()) for hit in index.search(part)]
                if found:
                    rows, keys, distances, ends = zip(*found)
                    ids = batch.column(0).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(keys, item_type), pa.array(distances, pa.int32()), pa.array(ends, pa.int32())],
                        ["id", "item", "distance", "end_word"],
                    )

        return narrow.mapInArrow(run, kinds)

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(benchmark.schema[item_col].dataType)
    # Each block's finds are stored before the next block is read, so the driver holds one at a time.
    return reduce(DataFrame.union, [stored(search_block(number)) for number in range(blocks)])


def drop_leaked(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found, whether or not they have an id of their own."""
    keyed = docs.withColumn("__key", document_key(id_col, text))
    leaked = find_leaks(keyed, benchmark, "__key", text=text).select(F.col("id").alias("__key")).distinct()
    return keyed.join(leaked, "__key", "left_anti").select(*docs.columns)
