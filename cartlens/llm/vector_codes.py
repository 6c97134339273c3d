"""Compresses vectors to short codes by product quantisation on integers.

Each component x becomes the integer floor(256 x).  A vector is cut into
``PARTS`` consecutive parts, and every part is replaced by the number of the
nearest entry in a codebook of its own.  Codebooks start as the parts of the
vectors with the smallest ids and move to the mean of their parts ``ROUNDS`` times.

Vectors are kept in blocks, each component as a dictionary of the different
integers in the block and a code into it for each vector.  The squared differences
of every dictionary value to all entries are tabulated once, so the distances
of a part are rows of these tables, gathered by code and added up.

Vectors that are NULL, empty or hold a NULL or non-finite component are left
out, and so are those of another length than most.  Components beyond
``LIMIT`` count as that.  Repeated rows are coded each time, and rows without an id
come after all others.  Only codebooks and their sums, of fixed size, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.storage import stored

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LIMIT = 1 << 16
_BLOCK = 4096


def _whole_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, integers) of the usable vectors in ``column``, those of one length together."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        found = values[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(found).all(axis=1)
        yield rows[usable], np.floor(np.clip(found[usable], -LIMIT, LIMIT) * SCALE).astype(np.int64)


def vector_blocks(vectors: DataFrame, id_col: str, vector: str, label: str) -> DataFrame:
    """Blocks of dictionary-coded vectors: (size, ids, labels, values, widths, codes).

    ``values`` holds the dictionaries of all components one after the other,
    ``widths`` the number of values in each, and ``codes`` 16-bit codes by component.
    """
    kinds = [vectors.schema[c].dataType.simpleString() for c in (id_col, label)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, integers in _whole_vectors(batch.column(2)):
                for start in range(0, len(rows), _BLOCK):
                    chosen = pa.array(rows[start : start + _BLOCK])
                    found = [np.unique(c, return_inverse=True) for c in integers[start : start + _BLOCK].T]
                    codes = np.array([codes for _, codes in found], dtype=np.uint16).tobytes()
                    columns = [[len(found)], [batch.column(0).take(chosen)], [batch.column(1).take(chosen)]]
                    columns += [[np.concatenate([v for v, _ in found])], [[len(v) for v, _ in found]], [codes]]
                    types = [pa.int32(), pa.list_(batch.column(0).type), pa.list_(batch.column(1).type), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["size", "ids", "labels", "values", "widths", "codes"])

    schema = f"size int, ids array<{kinds[0]}>, labels array<{kinds[1]}>, values array<long>, widths array<int>, codes binary"
    return vectors.select(id_col, label, vector).mapInArrow(run, schema)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, list[np.ndarray], np.ndarray]]:
    """(ids, labels, dictionaries, codes) of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            _, ids, labels, values, widths, codes = (column[i] for column in batch.columns)
            cuts = np.cumsum(widths.values.to_numpy())[:-1]
            yield ids.values, labels.values, np.split(values.values.to_numpy(), cuts), np.frombuffer(codes.as_py(), np.uint16).reshape(len(widths), -1)


def part_bounds(size: int, parts: int) -> list[tuple[int, int]]:
    """First and last component, end exclusive, of each part."""
    cuts = np.linspace(0, size, parts + 1).astype(int).tolist()
    return list(zip(cuts, cuts[1:]))


def nearest_entries(dictionaries: list[np.ndarray], codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of the nearest of ``entries`` for each vector's part; ties go to the lower number."""
    total = np.zeros((codes.shape[1], len(entries)), dtype=np.int64)
    tables = [(values[:, None] - entries[:, k]) ** 2 for k, values in enumerate(dictionaries)]
    if sum(int(t.max()) for t in tables) < 1 << 31:
        total, tables = total.astype(np.int32), [t.astype(np.int32) for t in tables]
    for table, code in zip(tables, codes):
        total += table[code]
    nearest = total.argmin(axis=1)
    return nearest, np.take_along_axis(total, nearest[:, None], axis=1)[:, 0].astype(np.int64)


def _first_vectors(blocks: DataFrame, entries: int) -> np.ndarray:
    """The integers of the ``entries`` vectors with the smallest ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, dictionaries, codes in _opened(batches):
            rank = pc.rank(ids, null_placement="at_end", tiebreaker="min").to_numpy()
            close = np.flatnonzero(rank <= entries)
            vectors = np.array([values[code[close]] for values, code in zip(dictionaries, codes)])
            first = np.lexsort((*vectors[::-1], rank[close]))[:entries]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(close[first])), pa.array(list(vectors.T[first]), pa.list_(pa.int64()))], ["id", "vector"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    found = blocks.mapInArrow(run, f"id {kind}, vector array<long>").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries)
    return np.array([row["vector"] for row in found.collect()], dtype=np.int64)


def _moved(blocks: DataFrame, book: np.ndarray, parts: int) -> np.ndarray:
    """``book`` with every entry moved to the rounded-down mean of the parts nearest to it; unused entries stay."""
    entries, size = book.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((size, entries), dtype=np.int64), np.zeros((size, entries), dtype=np.int64)
        for _, _, dictionaries, codes in _opened(batches):
            for start, end in part_bounds(size, parts):
                nearest, _ = nearest_entries(dictionaries[start:end], codes[start:end], book[:, start:end])
                for k in range(start, end):
                    # Sums of a block stay far below 2**53, where floating point is exact.
                    sums[k] += np.bincount(nearest, dictionaries[k][codes[k]], entries).astype(np.int64)
                    counts[k] += np.bincount(nearest, minlength=entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(counts.ravel()[used])], ["slot", "total", "n"])

    found = blocks.mapInArrow(run, "slot long, total long, n long").groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = book.T.copy()
    for row in found.collect():
        moved[divmod(row["slot"], entries)] = row["total"] // row["n"]
    return moved.T


def fit_codebooks(blocks: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """One row per entry number, holding the entries of all parts side by side."""
    book = _first_vectors(blocks, entries)
    for _ in range(rounds if len(book) else 0):
        book = _moved(blocks, book, parts)
    return book


def encode(blocks: DataFrame, book: np.ndarray, parts: int = PARTS) -> DataFrame:
    """(id, label, code, error) of every vector: two hex digits for each part, and the squared distance to what they stand for."""
    kinds = [blocks.schema[c].dataType.elementType.simpleString() for c in ("ids", "labels")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, dictionaries, codes in _opened(batches):
            found = [nearest_entries(dictionaries[a:b], codes[a:b], book[:, a:b]) for a, b in part_bounds(len(codes), parts)]
            digits, width = np.array([n for n, _ in found], dtype=np.uint8).T.tobytes().hex(), 2 * parts
            names = [digits[i : i + width] for i in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array(names), pa.array(sum(d for _, d in found))], ["id", "label", "code", "error"])

    return blocks.mapInArrow(run, f"id {kinds[0]}, label {kinds[1]}, code string, error long")


def codebook_digest(book: np.ndarray, parts: int = PARTS) -> str:
    """SHA-256 of all entries' integers by part, entry and place, comma-joined."""
    numbers = [book[:, a:b].ravel() for a, b in part_bounds(book.shape[-1], parts)] if len(book) else []
    return hashlib.sha256(",".join(str(x) for part in numbers for x in part.tolist()).encode()).hexdigest()


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors`` as (id, label, code, error), and their codebooks; ``entries`` is 256 at most."""
    if not 1 <= entries <= 256:
        raise ValueError("a code of two hex digits tells 1 to 256 entries apart")
    blocks = stored(vector_blocks(vectors, id_col, vector, label))
    usual = blocks.groupBy("size").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    blocks = blocks.filter(F.col("size") == (usual["size"] if usual else 0))
    book = fit_codebooks(blocks, parts, entries, rounds)
    return encode(blocks, book, parts), book


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all vectors with the same label summed, NULLs being one label; NULL beyond a long."""
    sums = stored(coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
