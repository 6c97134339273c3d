"""Packs token pieces into as few sequences as possible, and tells when fewer can't be had.

Texts are encoded, closed with an end token and cut into pieces of at most
``length`` tokens; only longer texts are cut.  Whole pieces fill a sequence each.
The others are dealt to blocks of about ``BLOCK`` pieces, and every block is packed
best-fit-decreasing: the longest piece first, each into the tightest sequence
with room for it.

Dual-feasible functions round lengths in such a way that no sequence's rounded
lengths exceed its capacity, so their sum is a lower bound on the number of
sequences.  The function that gives the highest bound for all pieces together
judges every block: one that needs no more sequences than its own sum asks for is
certified and keeps them, all but the emptiest.  A block over its bound gives up
all its sequences with gaps.  What was given up is dealt anew, so that blocks
exchange documents, and packed again, until one block is left.  Once a round no
longer settles a tenth of its pieces, every block only gives up its emptiest
sequence, which makes the rest shrink from round to round.

Only lengths travel, so a very long text or a hot source makes more pieces, not
larger blocks.  NULL and empty texts have the end token alone.  Repeated rows
are packed each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm.packing import best_fit_decreasing
from cartlens.llm.storage import stored

LENGTH = 2048
END = 0
BLOCK = 1 << 15
_PORTION = 1 << 24
_RUN = 64
# A letter or digit, and a mark that starts a token after it.  An apostrophe may belong to the letters behind it, a bar to a special token.
_MARK = r"([0-9A-Za-zß-öø-ÿ])([!-&(-/:-@\[-`{}~])"


class WordEncoder:
    """Token ids of texts by a vocabulary whose tokens never cross white space.

    The different words of many texts are encoded together, parted by NUL, which
    has a token of its own, and their ids are then gathered in the texts' order.
    The vocabulary ignores case and never joins a letter with a mark after it, so
    words are lowered and cut there first, which leaves fewer different ones.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        (self.mark,) = self._ids("\0")

    def _ids(self, text: str) -> np.ndarray:
        # The fast form doesn't track where tokens stand in the text.
        (made,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(made.ids, dtype="<u4")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of all ``words`` in a row, and where each one's start and end."""
        marked = {i: self._ids(word) for i, word in enumerate(words) if "\0" in word}
        plain = ["" if i in marked else word for i, word in enumerate(words)]
        # Runs of some hundred words are encoded faster than one long text.
        runs = [self._ids(" \0 ".join(plain[at : at + _RUN]) + " \0") for at in range(0, len(plain), _RUN)]
        ids = np.concatenate(runs)[:-1] if runs else np.zeros(0, "<u4")
        cuts = np.flatnonzero(ids == self.mark)
        sizes = np.diff(cuts, prepend=-1, append=len(ids)) - 1
        ids = np.delete(ids, cuts)
        for i, found in marked.items():
            at = int(sizes[:i].sum())
            ids, sizes[i] = np.concatenate((ids[:at], found, ids[at:])), len(found)
        return ids, np.concatenate(([0], np.cumsum(sizes)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of all ``texts`` in a row, and where each one's start and end; NULL has none."""
        plain = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if not pc.any(pc.match_substring(plain, "<|")).as_py():
            # Special tokens do tell cases apart.
            plain = pc.ascii_lower(plain)
        split = pc.split_pattern(pc.replace_substring_regex(plain, _MARK, r"\1 \2"), " ")
        coded = split.flatten().dictionary_encode()
        ids, bounds = self._encode_words(coded.dictionary.to_pylist())
        words = coded.indices.to_numpy()
        starts, sizes = bounds[words], np.diff(bounds)[words]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        taken = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
        return ids[taken], ends[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))]


def _portions(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of bounded size together, with the place of each run's first."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // _PORTION
    starts = np.flatnonzero(np.diff(reached, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts.slice(start, end - start)


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text", length: int = LENGTH, end: int = END) -> DataFrame:
    """(id, piece, start, length, ids) of all ``docs``: their tokens by the vocabulary file at ``vocabulary``, in pieces of ``length`` at most."""
    rules, closing = Path(vocabulary).read_text(), np.array([end], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(rules)
        for batch in batches:
            for first, texts in _portions(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                flat, rows = ids.tobytes(), []
                for place, (start, stop) in enumerate(zip(bounds.tolist(), bounds[1:].tolist()), first):
                    own = flat[4 * start : 4 * stop] + closing
                    rows += [(place, at // length, at, own[4 * at : 4 * (at + length)]) for at in range(0, len(own) // 4, length)]
                places, pieces, starts, made = zip(*rows)
                columns = [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in made], pa.int64()), pa.array(made, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), *columns], ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary")


def dual_functions(capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """(rounded, full): rounded lengths of 0 to ``capacity`` tokens, of which no sequence holds more than ``full``."""
    sizes = np.arange(capacity + 1)
    for k in range(capacity // 2 + 1):
        # Pieces under k tokens count as nothing, and those that leave room for nothing else as a whole sequence.
        yield np.where(sizes > capacity - k, capacity, np.where(sizes < k, 0, sizes)), capacity
    for k in range(1, 33):
        # Lengths rounded down to a k-th of the capacity, unless they are an exact (k + 1)-th.
        scaled = (k + 1) * sizes
        yield np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity), k * capacity


def tightest_function(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The dual-feasible function with the highest bound for ``counts[n]`` pieces of n tokens each; the last n is the capacity."""
    return max(dual_functions(len(counts) - 1), key=lambda f: int(counts @ f[0]) / f[1])


def fewest_sequences(counts: np.ndarray, function: tuple[np.ndarray, int] | None = None) -> int:
    """A lower bound on the sequences that hold the pieces, by ``function`` or by the tightest one."""
    rounded, full = function or tightest_function(counts)
    return -(-int(counts @ rounded) // full)


def pack_block(block: pd.DataFrame, length: int, last: bool, function: tuple[np.ndarray, int] | None) -> pd.DataFrame:
    """Adds each piece's sequence and offset; a piece given up has sequence -1.

    Without a ``function``, and in the ``last`` block, a block over its bound keeps what it has.
    """
    block = block.sort_values(["length", "key"], ascending=[False, True], kind="stable", ignore_index=True)
    sizes, keys = block["length"].to_numpy(), block["key"].to_numpy()
    rows = best_fit_decreasing(sizes.tolist(), length)
    gaps = [length - int(sizes[row].sum()) for row in rows]
    given = set()
    if not last and function and len(rows) > fewest_sequences(np.bincount(sizes, minlength=length + 1), function):
        given = {i for i, gap in enumerate(gaps) if gap}
    elif not last and max(gaps):
        given = {gaps.index(max(gaps))}
    sequence, offset = np.full(len(block), -1), np.zeros(len(block), dtype=np.int64)
    for i, row in enumerate(rows):
        if i not in given:
            # A piece is in one sequence only, so its key can name it.
            sequence[row], offset[row] = keys[row[0]], np.cumsum(sizes[row]) - sizes[row]
    return pd.DataFrame({"key": keys, "length": sizes, "sequence_id": sequence, "offset": offset})


def _block_packer(length: int, last: bool, function: tuple[np.ndarray, int] | None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda block: pack_block(block, length, last, function)


def pack_pieces(pieces: DataFrame, length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """``pieces`` with sequence_id and offset, their place in a sequence of ``length`` tokens at most; their column ``length`` has their tokens."""
    keyed = stored(pieces.withColumn("__key", F.monotonically_increasing_id()))
    narrow = keyed.select(F.col("__key").alias("key"), F.col("length").cast("long").alias("length"))
    done = [narrow.filter(F.col("length") == length).select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    rest, turn, before, exchange = narrow.filter(F.col("length") < length), 0, None, True
    while True:
        counts = np.zeros(length + 1, dtype=np.int64)
        for row in rest.groupBy("length").count().collect():
            counts[row["length"]] = row["count"]
        left = int(counts.sum())
        blocks, exchange = max(1, -(-left // block)), exchange and (before is None or 10 * left < 9 * before)
        dealt = rest.groupBy(F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(blocks)))
        packer = _block_packer(length, blocks == 1, tightest_function(counts) if exchange else None)
        packed = stored(dealt.applyInPandas(packer, "key long, length long, sequence_id long, offset long"))
        done.append(packed.filter("sequence_id >= 0").select("key", "sequence_id", "offset"))
        if blocks == 1:
            break
        rest, turn, before = packed.filter("sequence_id < 0").select("key", "length"), turn + 1, left
    placed = reduce(DataFrame.union, done).withColumnRenamed("key", "__key")
    return keyed.join(placed, "__key").drop("__key")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, lengths): the token ids of each sequence and the lengths of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return joined.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda made, part: F.concat(made, part["ids"])).alias("ids"), F.col("parts.length").alias("lengths"))
