"""Removes lines that are nearly equal to an earlier line of the corpus.

Two lines match when the Jaccard similarity of their word sets is ``THRESHOLD`` or
more.  Every line with an earlier match is found, by an exact set-similarity join:

* the words of a line are ordered by rarity, so its first words are its rarest;
* two matching lines share a word among the first few of each (prefix filter);
* their sizes are close (length filter), and enough words follow the shared one
  in both (positional filter);
* the parity of each word set, in about as many bits as it has words, bounds how many words two lines can share;
* the pairs left are verified on their whole word sets, until a line has a match.

Equal lines meet in one row before the join, so a line that is everywhere costs
as much as any other.  Rarity comes from counts over all texts in a table of
fixed size; words that share a count are told apart by their hash, which makes
the order total whatever the table's size.  For verification only lines in a
candidate pair are read again; a bitmap of fixed size picks them, and what it lets
through by chance falls out in the join.

An earlier line is one in a document with a smaller id, or higher up in the same
document; whether that line is itself removed makes no difference.  Lines
without a word match nothing and stay, as does a NULL text.  Documents without
an id come before all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cartlens.llm.storage import stored
from cartlens.sources.tables import checkpointed

THRESHOLD = 0.8
SEED = 42
COUNT_BITS = 18
WORD_BITS = 44
FILTER_BITS = 24
# Parities have at most this many numbers of 64 bits.
WIDEST = 16
# A line with more than LARGE lines to compare meets near copies first, and TRIES candidates
# are verified for each of its words before all are; any numbers give the same result.
LARGE = 2048
TRIES = 16
WORDS_PER_TASK = 2_000_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_KEEP = 1 << 18
_PORTION = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_CHARACTERS = np.array([0 if bytes([c]).isspace() else xxhash.xxh64_intdigest(bytes([c]), SEED) for c in range(256)], dtype=np.uint64)


def _powers(size: int, known: dict[int, tuple[np.ndarray, np.ndarray]] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``_FACTOR`` and of its inverse modulo 2**64, from 0 on; ``known`` keeps them for the next call."""
    if size not in known:
        up, down = (np.full(size, f, dtype=np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
        up[0] = down[0] = 1
        known[size] = np.cumprod(up), np.cumprod(down)
    return known[size]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of every word of ``text``: the line it is in, from 0, and a 64-bit polynomial hash of its bytes."""
    chars = np.frombuffer(text, dtype=np.uint8)
    space = (chars == 32) | (chars - np.uint8(9) < 5)
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return starts, starts.astype(np.uint64)
    up, down = _powers(1 << len(text).bit_length())
    hashes = np.add.reduceat(_CHARACTERS[chars] * up[: len(chars)], starts) * down[starts]
    for shift in (32, 29):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(_FACTOR)
    return np.cumsum(chars == 10)[starts], hashes ^ (hashes >> np.uint64(32))


def word_counts(texts: DataFrame) -> np.ndarray:
    """The number of words in each hash bucket, over all ``texts`` (text as binary)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for _, lines in _portions((0, text) for text in _texts(batches)):
            _, hashes = word_hashes(b"\n".join(lines))
            counts += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "words"])

    summed = texts.mapInArrow(run, "bucket int, words long").groupBy("bucket").agg(F.sum("words").alias("words")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[summed["bucket"]] = summed["words"]
    return counts


def word_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each hash bucket by the number of words in it."""
    ranks = np.empty(len(counts), dtype=np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (text.as_py() or b"" for batch in batches for text in batch.column("text"))


def _distinct_lines(batches: Iterator[pa.RecordBatch], wanted: bytes) -> Iterator[tuple[int, bytes]]:
    """(hash, line) of the lines in the bitmap ``wanted`` that this task has not met lately."""
    seen, low = set(), (1 << FILTER_BITS) - 1
    for text in _texts(batches):
        for line in text.split(b"\n"):
            key = xxhash.xxh64_intdigest(line, SEED)
            if key in seen or not wanted[(key & low) >> 3] >> (key & 7) & 1:
                continue
            if len(seen) >= _KEEP:
                seen.clear()
            seen.add(key)
            yield key, line


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, object, int], bytes]]:
    """((hash, document, place), line) of the lines that this task has not met lately in an earlier place."""
    seen = {}
    for batch in batches:
        for document, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                key, at = xxhash.xxh64_intdigest(line, SEED), (document is not None, document, place)
                if key in seen and seen[key] <= at:
                    continue
                if len(seen) >= _KEEP:
                    seen.clear()
                seen[key] = at
                yield (key, document, place), line


def _portions(lines: Iterator[tuple[object, bytes]]) -> Iterator[tuple[list, list[bytes]]]:
    """The keys and the lines of ``lines``, about a megabyte at a time."""
    keys, found, size = [], [], 0
    for key, line in lines:
        keys.append(key)
        found.append(line)
        size += len(line) + 1
        if size >= _PORTION or len(found) >= _KEEP:
            yield keys, found
            keys, found, size = [], [], 0
    if found:
        yield keys, found


def _sorted_sets(lines: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, sizes): the distinct words of each line as numbers, rarest first, one line after the other, and their number by line.

    A word's number is the rank of its count, then the rest of its hash.
    """
    of, hashes = word_hashes(b"\n".join(lines))
    rest = WORD_BITS - COUNT_BITS
    numbers = ranks[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] << rest | (hashes & np.uint64((1 << rest) - 1)).astype(np.int64)
    both = np.sort(of << WORD_BITS | numbers)
    both = both[np.flatnonzero(np.diff(both, prepend=-1))]
    return both & ((1 << WORD_BITS) - 1), np.bincount(both >> WORD_BITS, minlength=len(lines))


def _needed(size: Column, share: float) -> Column:
    """``share`` of a set's size, rounded up."""
    return F.ceil(size * share - 1e-9)


def _parities(words: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For each set, which bits an odd number of its ``words`` hash to: about as many bits as it has words, 64 at least."""
    widths = np.minimum(1 << np.ceil(np.log2(np.maximum(sizes / 64, 1))).astype(np.int64), WIDEST)
    ends = np.concatenate(([0], np.cumsum(8 * widths)))
    bits = np.repeat(8 * ends[:-1], sizes) + (words & np.repeat(64 * widths - 1, sizes))
    parity = np.zeros(ends[-1], dtype=np.uint8)
    np.bitwise_xor.at(parity, bits >> 3, np.left_shift(1, bits & 7).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(parity)])


def _chosen(keys: np.ndarray, bitmap: bytes) -> np.ndarray:
    """Which of ``keys`` are in ``bitmap``."""
    low = keys & ((1 << FILTER_BITS) - 1)
    return np.frombuffer(bitmap, dtype=np.uint8)[low >> 3] >> (low & 7) & 1 == 1


def _prefixes(texts: DataFrame, ranks: np.ndarray, threshold: float, only: bytes | None = None) -> DataFrame:
    """(word, line, size, place, at, parity, id): the rarest words of each line, as many as the threshold asks for.

    ``place`` is the word's among the line's, ``id`` and ``at`` are the line's
    document and its place there.  ``only`` is a bitmap of the words to keep.
    """
    kind = texts.schema["id"].dataType
    id_type, names = to_arrow_type(kind), ["word", "line", "size", "place", "at", "parity", "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for firsts, lines in _portions(_first_lines(batches)):
            words, sizes = _sorted_sets(lines, ranks)
            worded = np.flatnonzero(sizes)
            if not len(worded):
                continue
            keys, documents, places = zip(*(firsts[i] for i in worded.tolist()))
            keys, sizes = np.array(keys, dtype=np.uint64).view(np.int64), sizes[worded]
            place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(place <= np.repeat(sizes - np.ceil(threshold * sizes - 1e-9), sizes))
            if only is not None:
                kept = kept[_chosen(words[kept], only)]
            of = np.repeat(np.arange(len(keys)), sizes)[kept]
            columns = [words[kept], keys[of], sizes[of].astype(np.int32), place[kept].astype(np.int32), np.array(places, dtype=np.int32)[of]]
            rest = [values.take(pa.array(of)) for values in (_parities(words, sizes), pa.array(documents, id_type))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *rest], names)

    return texts.mapInArrow(run, f"word long, line long, size int, place int, at int, parity binary, id {kind.simpleString()}")


class _Lines:
    """The lines of some words, each once for a word, in order of word and size."""

    def __init__(self, rows: pa.Table, threshold: float):
        word, line, size, place, at = (rows[name].to_numpy() for name in ("word", "line", "size", "place", "at"))
        document = pc.rank(rows["id"].combine_chunks(), null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
        turn = np.empty(len(word), dtype=np.int64)
        turn[np.lexsort((line, document << 32 | at))] = np.arange(len(word))
        key = self._key(word, size)
        order = np.lexsort((turn, line, key))
        order = order[np.flatnonzero((np.diff(key[order], prepend=-1) != 0) | (np.diff(line[order], prepend=0) != 0))]
        self.word, self.line, self.size, self.turn = word[order], line[order], size[order].astype(np.int64), turn[order]
        self.left = self.size - place[order]
        parity = rows["parity"].combine_chunks()
        ends = np.frombuffer(parity.buffers()[1], dtype=np.int32)[parity.offset : parity.offset + len(parity) + 1] // 8
        self.bits = np.frombuffer(parity.buffers()[2], dtype=np.uint64, count=ends[-1])
        self.start, self.width = ends[:-1][order], np.diff(ends)[order]
        self.parity = self._folded(np.arange(len(order)), 1)[:, 0]
        self.share = threshold / (1 + threshold)
        # The lines of the same word whose size is close enough are next to each other.
        key = key[order]
        self.low = np.searchsorted(key, self._key(self.word, np.ceil(self.size * threshold - 1e-9).astype(np.int64)))
        self.high = np.searchsorted(key, self._key(self.word, np.floor(self.size / threshold + 1e-9).astype(np.int64)), side="right")
        # No line of close size may differ in more parity bits than this.
        self.loose = np.floor(self.size * (1 + 1 / threshold) * (1 - 2 * self.share) + 1e-9).astype(np.int64)

    @staticmethod
    def _key(word: np.ndarray, size: np.ndarray) -> np.ndarray:
        bits = 63 - WORD_BITS
        return word << bits | np.minimum(size, (1 << bits) - 1)

    def _folded(self, of: np.ndarray, width: int) -> np.ndarray:
        """The parities of the lines ``of`` as ``width`` numbers of 64 bits."""
        found, widths = np.empty((len(of), width), dtype=np.uint64), self.width[of]
        for wide in np.unique(widths).tolist():
            some = np.flatnonzero(widths == wide)
            bits = self.bits[self.start[of[some]][:, None] + np.arange(wide)]
            found[some] = np.bitwise_xor.reduce(bits.reshape(len(some), wide // width, width), axis=1)
        return found

    def matching(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(a, b, gap, most) of the pairs of lines that may match: their differing parity bits, and how many there may be."""
        both = self.size[a] + self.size[b]
        needed = np.ceil(both * self.share - 1e-9).astype(np.int64)
        # Each differing parity bit stands for a word that only one of the lines has.
        most, gap = both - 2 * needed, np.bitwise_count(self.parity[a] ^ self.parity[b]).astype(np.int64)
        fits = np.flatnonzero((gap <= most) & (np.minimum(self.left[a], self.left[b]) >= needed))
        a, b, gap, most = a[fits], b[fits], gap[fits], most[fits]
        widths = np.minimum(self.width[a], self.width[b])
        for width in np.unique(widths[widths > 1]).tolist():
            some = np.flatnonzero(widths == width)
            gap[some] = np.bitwise_count(self._folded(a[some], width) ^ self._folded(b[some], width)).sum(axis=1)
        fits = np.flatnonzero(gap <= most)
        return a[fits], b[fits], gap[fits], most[fits]

    def near_copies(self, large: int) -> tuple[np.ndarray, np.ndarray]:
        """(a, b) for lines a with more than ``large`` lines to compare: an earlier line b that is almost surely a match.

        Near copies agree in most parity bits, so each line meets the earliest
        one with the same word that has the same quarter of them.
        """
        many = np.flatnonzero(self.high - self.low > large)
        found = []
        for shift in range(0, 64, 16):
            quarter = (self.parity[many] >> np.uint64(shift) & np.uint64(0xFFFF)).astype(np.int64)
            order = np.lexsort((self.turn[many], quarter, self.word[many]))
            new = (np.diff(self.word[many][order], prepend=-1) != 0) | (np.diff(quarter[order], prepend=-1) != 0)
            earliest = many[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
            later = np.flatnonzero(~new)
            a, b, gap, most = self.matching(many[order][later], earliest[later])
            sure = gap <= np.maximum(most // 2, np.minimum(most, 2))
            found.append((a[sure], b[sure]))
            many = np.setdiff1d(many, a[sure], assume_unique=True)
        return tuple(np.concatenate(side) for side in zip(*found))

    def earlier(self, of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(a, b, gap, most), as from ``matching``, of all earlier lines b that may match the lines a in ``of``, about a million comparisons at a time."""
        counts = (self.high - self.low)[of]
        for some in np.split(np.arange(len(of)), np.flatnonzero(np.diff(np.cumsum(counts) // _PORTION)) + 1):
            rows, count = of[some], counts[some]
            b = np.arange(count.sum()) + np.repeat(self.low[rows] - np.cumsum(count) + count, count)
            close = np.bitwise_count(np.repeat(self.parity[rows], count) ^ self.parity[b]) <= np.repeat(self.loose[rows], count)
            close = np.flatnonzero(close & (self.turn[b] < np.repeat(self.turn[rows], count)))
            yield self.matching(np.repeat(rows, count)[close], b[close])


def candidates(prefixes: DataFrame, threshold: float, tasks: int, large: int = LARGE, tries: int = TRIES, only: bytes | None = None) -> DataFrame:
    """(line, other, more): earlier lines that may match a line, and the words by which there may be more of them.

    For each of a line's rare words these are the closest lines, at most ``tries``.
    With ``only``, a bitmap of lines, they are all, for these lines alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        lines = _Lines(pa.Table.from_batches(batches), threshold)
        if only is None:
            a, b = lines.near_copies(large)
            yield batch(lines, a, b, np.ones(len(a), dtype=bool))
            rest = np.setdiff1d(np.arange(len(lines.line)), a)
        else:
            rest = np.flatnonzero(_chosen(lines.line, only))
        for a, b, gap, most in lines.earlier(rest):
            more = np.zeros(len(a), dtype=bool)
            if only is None:
                order = np.lexsort((lines.turn[b], gap, a))
                a, b = a[order], b[order]
                closest = np.flatnonzero(np.diff(a, prepend=-1))
                count = np.diff(closest, append=len(a))
                # A close pair is almost surely a match; where there is none, more pairs are tried at once.
                tried = np.where(gap[order][closest] <= most[order][closest] // 2, 1, tries)
                kept = np.arange(len(a)) - np.repeat(closest, count) < np.repeat(tried, count)
                a, b, more = a[kept], b[kept], np.repeat(count > tried, count)[kept]
            yield batch(lines, a, b, more)

    def batch(lines: _Lines, a: np.ndarray, b: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(lines.line[a]), pa.array(lines.line[b]), pa.array(lines.word[a], mask=~more)]
        return pa.RecordBatch.from_arrays(columns, ["line", "other", "word"])

    found = prefixes.repartition(tasks, "word").mapInArrow(run, "line long, other long, word long")
    return found.groupBy("line", "other").agg(F.collect_set("word").alias("more"))


def _word_sets(texts: DataFrame, ranks: np.ndarray, wanted: bytes) -> DataFrame:
    """(line, words) of the distinct lines whose hash is in the bitmap ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, lines in _portions(_distinct_lines(batches, wanted)):
            words, sizes = _sorted_sets(lines, ranks)
            sets = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(words))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, dtype=np.uint64).view(np.int64)), sets], ["line", "words"])

    return texts.mapInArrow(run, "line long, words array<long>").repartition("line").distinct()


def _bitmap(keys: DataFrame) -> bytes:
    """A bitmap of ``1 << FILTER_BITS`` bits with the low bits of each ``line`` set."""
    place = F.col("line").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = bytearray(1 << (FILTER_BITS - 3))
    for row in parts.collect():
        start = (row["part"] - 1) * 4096
        bits[start : start + len(row["bits"])] = row["bits"]
    return bytes(bits)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` checkpointed; Spark then deletes the shuffle files behind it, which outweigh the input."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        # A query takes the setting when it is made, so it is made anew.
        return checkpointed(df.select("*"))
    finally:
        conf.set(FREE_SHUFFLES, before)


def verified(pairs: DataFrame, texts: DataFrame, ranks: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (line, other) whose word sets have a Jaccard similarity of ``threshold`` or more."""
    wanted = _bitmap(pairs.select(F.explode(F.array("line", "other")).alias("line")))
    sets = _word_sets(texts, ranks, wanted)
    both = pairs.join(sets, "line").join(sets.toDF("other", "other_words"), "other")
    shared = F.size(F.array_intersect("words", "other_words"))
    return both.filter(shared >= _needed(F.size("words") + F.size("other_words"), threshold / (1 + threshold))).select("line", "other")


def lines_with_earlier_match(texts: DataFrame, threshold: float = THRESHOLD, large: int = LARGE, tries: int = TRIES) -> DataFrame:
    """Each ``line`` of ``texts`` (id, text) that matches another line whose first place is earlier.

    One match settles a line, so the closest lines are tried first.  Only lines
    that match none of these, yet have more candidates, meet all of them.
    """
    counts = word_counts(texts)
    ranks = word_ranks(counts)
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(counts.sum()) // WORDS_PER_TASK)
    prefixes = _prefixes(texts, ranks, threshold)
    pairs = _stored(candidates(prefixes, threshold, tasks, large, tries))
    settled = stored(verified(pairs.select("line", "other"), texts, ranks, threshold).select("line").distinct())
    left = stored(pairs.select("line", F.explode("more").alias("word")).join(settled, "line", "left_anti"))
    if left.isEmpty():
        return settled
    prefixes = _prefixes(texts, ranks, threshold, _bitmap(left.select(F.col("word").alias("line"))))
    rest = _stored(candidates(prefixes, threshold, tasks, only=_bitmap(left)).join(settled, "line", "left_anti"))
    return settled.union(verified(rest.select("line", "other"), texts, ranks, threshold).select("line").distinct())


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(id, text_hash, lines, removed) of every document: its number of lines, and the places from 0 of those that match an earlier one."""
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash")).alias("document"), F.split(F.col(text), "\n").alias("lines"))
    split = keyed.select("document", F.posexplode("lines").alias("place", "line"))
    worded = split.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    lines = _stored(worded.select(F.xxhash64("line").alias("line"), F.struct("document.id", "place", "document.text_hash").alias("at")))
    matched = lines_with_earlier_match(docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary").alias("text")), threshold)
    counts = lines.groupBy("line").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    # A line in one place without a match has nothing to remove.
    known = stored(counts.join(matched.withColumn("matched", F.lit(True)), "line", "left").filter("matched OR n > 1").drop("n"))
    later = lines.join(known, "line").filter(F.col("matched") | (F.col("at") > F.col("first")))
    removed = later.groupBy(F.struct("at.id", "at.text_hash").alias("of")).agg(F.sort_array(F.collect_set("at.place")).alias("removed"))
    found = keyed.select("document", F.coalesce(F.size("lines"), F.lit(0)).alias("lines")).join(removed, F.col("document").eqNullSafe(F.col("of")), "left")
    return found.select("document.*", "lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the lines that match an earlier one."""
    found = repeated_lines(docs, id_col, text, threshold).filter(F.size("removed") > 0)
    removed = found.select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("removed").alias("__removed")).distinct()
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, place: ~F.coalesce(F.array_contains("__removed", place), F.lit(False)))
    joined = docs.join(removed, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__hash")), "left")
    return joined.withColumn(text, F.when(F.col(text).isNotNull(), F.array_join(kept, "\n"))).select(*docs.columns)
