"""Removal of passages that documents share, found by recompression.

Every word has a name (its hash).  Round by round, neighbouring symbols are replaced by a new
one whose name follows from theirs, so equal stretches of text are cut and named alike in every
task without any exchange.  Only symbols at the edges of a stretch can depend on what stands
around it.

Finding: three rounds join pairs.  Whether a cut between symbols remains is then settled by the
four words on either side, and any 20 words hold such a cut.  Of those that a window holds, the
one with the smallest name is its landmark.  Landmarks that occur once in the corpus rule out
all windows they stand for.

Verifying: for the other windows, each round first joins runs of one symbol, then pairs.  What
the window alone can't settle at its two edges is set apart before it is joined, until nothing
is left.  The few symbols set apart spell the window, and are the same wherever it occurs.
Every occurrence but the first is removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from cartlens.llm.arrow_text import Pieces, split_words, text_slices

WINDOW_WORDS = 20
ROUNDS = 3
REACH = 1 << ROUNDS - 1  # words on either side of a cut that settle it
CUTS = WINDOW_WORDS - 2 * REACH + 1  # places in a window where a cut is settled by the window
_NONE = np.uint64(2**64 - 1)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _ODD[3]
    x = (x ^ x >> np.uint64(32)) * _ODD[3]
    return x ^ x >> np.uint64(32)


def _joins_left(symbols: np.ndarray, k: int) -> np.ndarray:
    """Whether each symbol can only be the second of a pair in round ``k``; the others are first ones."""
    return _mixed(symbols ^ _ODD[k % 4]) >> np.uint64(63) == 1


def _pair_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mixed(first * _ODD[1] + second * _ODD[2])


def _run_names(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(lengths == 1, symbols, _mixed(symbols * _ODD[3] + lengths.astype(np.uint64) * _ODD[0]))


def _over(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values; entry i begins at i."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


class Marked(NamedTuple):
    """Texts as word names with their landmarks."""

    words: Pieces
    names: np.ndarray
    starts: np.ndarray  # of all windows of 20 words of one text
    least: np.ndarray  # the name of each window's landmark
    places: np.ndarray  # of the landmarks
    cuts: np.ndarray  # the name of the cut before each word, if one is there


def mark(texts: pa.Array) -> Marked:
    words = split_words(texts)
    own = np.fromiter(map(xxh3_64_intdigest, words.values.to_pylist()), np.uint64, len(words.values))
    names, n = own[words.codes], len(words.codes)
    sizes = np.diff(words.splits)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(n) + WINDOW_WORDS <= np.repeat(words.splits[1:], sizes))
    cuts = np.full(n + 1, _NONE)
    if not len(starts):
        return Marked(words, names, starts, names[:0], starts, cuts)
    symbols, at = names, np.arange(n)
    for k in range(ROUNDS):
        right = _joins_left(symbols, k)
        joined = np.flatnonzero(~right[:-1] & right[1:] & (text[at[:-1]] == text[at[1:]]))
        symbols = symbols.copy()
        symbols[joined] = _pair_names(symbols[joined], symbols[joined + 1])
        stays = np.ones(len(at), bool)
        stays[joined + 1] = False
        symbols, at = symbols[stays], at[stays]
    at = at[(at >= REACH) & (at + REACH <= n)]
    around = np.zeros(len(at), np.uint64)
    for j in range(-REACH, REACH):
        around = around * _ODD[0] + names[at + j]
    cuts[at] = np.minimum(_mixed(around), _NONE - np.uint64(1))
    least = _over(cuts, CUTS, np.minimum)[starts + REACH]
    # A cut is a landmark if it is the least in some window, so if the greatest of these is its own.
    best = np.zeros(n + CUTS, np.uint64)
    best[starts + REACH + CUTS - 1] = least
    places = np.flatnonzero((_over(best, CUTS, np.maximum)[:n] == cuts[:n]) & (cuts[:n] < _NONE))
    return Marked(words, names, starts, least, places, cuts)


def _placed(lists: pa.Array, firsts: np.ndarray) -> np.ndarray:
    """Positions given per text, as positions in all texts."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(firsts, counts)


def _doubtful(marked: Marked, lone: pa.Array) -> np.ndarray:
    """Starts of the windows whose landmark also occurs elsewhere."""
    shared = np.full(len(marked.cuts), _NONE)
    shared[marked.places] = marked.cuts[marked.places]
    shared[_placed(lone, marked.words.splits[:-1])] = _NONE
    if not len(marked.starts):
        return marked.starts
    return marked.starts[_over(shared, CUTS, np.minimum)[marked.starts + REACH] == marked.least]


class _Spelled:
    """Two hashes per window of the symbols set apart so far, each with its side."""

    def __init__(self, windows: int):
        self.a, self.b = np.zeros((2, windows), np.uint64)

    def add(self, windows: np.ndarray, symbols: np.ndarray, side: int) -> None:
        symbols = symbols ^ _ODD[side]
        self.a[windows] = self.a[windows] * _ODD[1] + symbols
        self.b[windows] = self.b[windows] * _ODD[2] + (symbols ^ symbols >> np.uint64(29))


def spell(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the symbols that spell each window of 20 words.

    Texts may lie end to end in ``names``: no window depends on a symbol that reaches beyond it.
    """
    spelled = _Spelled(len(starts))
    symbols, live, low, high = names, np.arange(len(starts)), starts, starts + WINDOW_WORDS
    k = 0
    while len(live):
        # Runs.  The first and the last may go on outside, so their part in the window is set apart.
        heads = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        ends = np.append(heads[1:], len(symbols))
        run = np.repeat(np.arange(len(heads)), ends - heads)
        first, last = run[low], run[high - 1]
        spelled.add(live, _run_names(symbols[low], np.minimum(ends[first], high) - low), 0)
        more = first < last
        live, low, high, first, last = live[more], low[more], high[more], first[more], last[more]
        spelled.add(live, _run_names(symbols[high - 1], high - heads[last]), 3)
        symbols, low, high = _run_names(symbols[heads], ends - heads), first + 1, last
        more = low < high
        live, low, high = live[more], low[more], high[more]
        # Pairs.  A second one at the start or a first one at the end may have its partner outside.
        second = _joins_left(symbols, k)
        outer = second[low]
        spelled.add(live[outer], symbols[low[outer]], 0)
        low = low + outer
        more = low < high
        live, low, high = live[more], low[more], high[more]
        outer = ~second[high - 1]
        spelled.add(live[outer], symbols[high[outer] - 1], 3)
        high = high - outer
        more = low < high
        live, low, high = live[more], low[more], high[more]
        joined = np.flatnonzero(~second[:-1] & second[1:])
        stays = np.ones(len(symbols), bool)
        stays[joined + 1] = False
        symbols = symbols.copy()
        symbols[joined] = _pair_names(symbols[joined], symbols[joined + 1])
        place = np.cumsum(stays) - 1
        symbols, low, high = symbols[stays], place[low], place[high - 1] + 1
        k += 1
    return spelled.a, spelled.b


def _landmarks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        marked = mark(batch.column("text"))
        row = np.searchsorted(marked.words.splits, marked.places, side="right") - 1
        at = (marked.places - marked.words.splits[row]).astype(np.int32)
        columns = [pa.array(marked.cuts[marked.places].view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(at)]
        yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "at"])


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        batch = batch.filter(batch.column("doc_id").is_valid())
        marked = mark(batch.column("text"))
        starts = _doubtful(marked, batch.column("lone"))
        print_a, print_b = spell(marked.names, starts)
        row = np.searchsorted(marked.words.splits, starts, side="right") - 1
        # A window that its own text repeats is sent once, where it starts first.
        order = np.lexsort((print_b, print_a, row))
        again = (np.diff(row[order]) == 0) & (np.diff(print_a[order]) == 0) & (np.diff(print_b[order]) == 0)
        sent = np.sort(np.delete(order, np.flatnonzero(again) + 1))
        row, print_a, print_b = row[sent], print_a[sent], print_b[sent]
        at = (starts[sent] - marked.words.splits[row]).astype(np.int32)
        prints = [pa.array(_mixed(print_a).view(np.int64)), pa.array((_mixed(print_b) >> np.uint64(33)).astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*prints, batch.column("doc_id").take(pa.array(row)), pa.array(at)], ["a", "b", "doc_id", "at"])


def _remains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        marked = mark(batch.column("text"))
        splits = marked.words.splits
        repeats = np.zeros(len(marked.names) + 1, np.int64)
        repeats[_doubtful(marked, batch.column("lone"))] = 1
        repeats[_placed(batch.column("firsts"), splits[:-1])] = 0
        named = np.repeat(batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False), np.diff(splits))
        total = np.concatenate([[0], np.cumsum(repeats[:-1])])
        gone = named & (total[1:] > total[np.maximum(np.arange(len(named)) - WINDOW_WORDS + 1, 0)])
        kept = np.concatenate([[0], np.cumsum(~gone)])[splits]
        words = marked.words.values.take(pa.array(marked.words.codes[~gone]))
        lists = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words)
        texts = pc.binary_join(lists, b" ").cast(pa.string())
        counts = [pa.array(np.diff(splits)), pa.array(np.diff(splits) - np.diff(kept))]
        rest = [batch.column(c) for c in batch.schema.names if c not in ("text", "lone", "firsts")]
        yield pa.RecordBatch.from_arrays([*rest, batch.column("text"), texts, *counts], [*(c for c in batch.schema.names if c not in ("text", "lone", "firsts")), "text", "kept_text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) inside 20 words that also start earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same one; overlapping
    occurrences count.  Returns ``doc_id``, ``text``, ``kept_text`` (the kept words joined by
    one space), ``n_words`` and ``n_removed``.  ``doc_id`` is expected to be unique; texts
    without one are left whole and don't count as an earlier place.  A null or empty text has
    no words.  Other columns are left out; join on ``doc_id`` for them.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    named = docs.filter("doc_id is not null")
    landmarks = named.mapInArrow(_landmarks, f"name long, doc_id {kind}, at int")
    # What occurs once, or first, has one place.  It goes back to its own document, so that no
    # join brings all occurrences of a common passage together.
    lone = landmarks.groupBy("name").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at"))
    lone = lone.filter("n = 1").groupBy("doc_id").agg(F.collect_list("at").alias("lone"))
    ready = docs.join(lone.hint("shuffle_hash"), "doc_id", "left")
    # Texts without a doc_id are left out by the task: a filter here would shuffle all texts twice.
    windows = ready.mapInArrow(_windows, f"a long, b int, doc_id {kind}, at int")
    firsts = windows.groupBy("a", "b").agg(F.min_by("at", "doc_id").alias("at"), F.min("doc_id").alias("doc_id"))
    firsts = firsts.groupBy("doc_id").agg(F.collect_list("at").alias("firsts"))
    schema = T.StructType([*docs.schema.fields, T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return ready.join(firsts.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_remains, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents.

    Columns: doc_id, n_words, n_removed, kept_sha256 (SHA-256 of the kept text).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
