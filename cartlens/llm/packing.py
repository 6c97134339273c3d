"""Packs token ids into training sequences of one length, without loss.

Each text is encoded, closed with an end token and cut into segments of at most
``length`` tokens.  Segments are packed best-fit-decreasing: the longest first,
each into the row with the least room that still holds it, found by descending a
segment tree over the rows' free capacities.

A task packs what it reads in runs of about ``PACK_TOKENS`` tokens, so nothing is
shuffled, memory is bounded, and a hot source or a very long text makes more
rows, not larger ones.  NULL and empty texts have no tokens and take no room;
repeated rows are packed each time.

Every row of the result is a training sequence:

* ``ids``: token ids, little-endian, ``length`` of them, filled up with the end token;
* ``cu_seqlens``: cumulative segment lengths from 0, as variable-length attention takes them;
* ``position_resets``: places in the row where positions start at 0 again, the filling's included;
* ``doc_ids`` and ``doc_offsets``: each segment's document, and its first token's place in that document.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tokens import Tokenizer

LENGTH = 4096
PACK_TOKENS = 1 << 22


class CapacityTree:
    """Rows by free capacity; finds the least capacity of at least a given size in logarithmic time."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (capacity, row) of the tightest row with room for ``size``, None without one."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.rows[capacity].pop()

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Places of ``sizes`` (1 to ``length``) grouped into rows whose sizes sum to ``length`` at most."""
    tree, rows = CapacityTree(length), []
    for place in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[place])
        if found is None:
            found = length, len(rows)
            rows.append([])
        capacity, row = found
        rows[row].append(place)
        if capacity > sizes[place]:
            tree.add(capacity - sizes[place], row)
    return rows


def _pack_run(segments: list[tuple[object, int, bytes]], length: int, end: bytes) -> Iterator[tuple]:
    width = len(end)
    for row in best_fit_decreasing([len(s[2]) // width for s in segments], length):
        chosen = [segments[i] for i in row]
        ids = b"".join(s[2] for s in chosen)
        bounds = np.cumsum([0, *(len(s[2]) // width for s in chosen)]).tolist()
        resets = bounds if bounds[-1] < length else bounds[:-1]
        yield ids + end * (length - bounds[-1]), bounds, resets, [s[0] for s in chosen], [s[1] for s in chosen]


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Packed sequences of all ``docs``, encoded with the rank file at ``vocabulary``; the end token is the first free id."""
    ranks = Path(vocabulary).read_bytes()
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks)
        width, end = tokenizer.dtype.itemsize, np.array([tokenizer.encoding.n_vocab], tokenizer.dtype).tobytes()
        held: list[tuple[object, int, bytes]] = []
        size, kind = 0, pa.int64()

        def packed() -> Iterator[pa.RecordBatch]:
            rows = list(_pack_run(held, length, end))
            types = [pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(kind), pa.list_(pa.int32())]
            for start in range(0, len(rows), 512):
                columns = zip(*rows[start : start + 512])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            kind = batch.column(0).type
            for key, value in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(value.as_py())
                if not ids:
                    continue
                ids += end
                for start in range(0, len(ids), length * width):
                    held.append((key.as_py(), start // width, ids[start : start + length * width]))
                size += len(ids) // width
                if size >= PACK_TOKENS:
                    yield from packed()
                    held, size = [], 0
        if held:
            yield from packed()

    schema = f"ids binary, cu_seqlens array<int>, position_resets array<int>, doc_ids array<{id_type}>, doc_offsets array<int>"
    return docs.select(F.col(id_col), F.col(text)).mapInArrow(run, schema)
