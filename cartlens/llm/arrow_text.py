"""Splitting whole Arrow text columns into words or tokenizer chunks without a Python loop per word.

A column's texts lie end to end in one byte buffer, so white space, word starts and word ends
are found for all texts at once with NumPy.  The pieces are then dictionary-encoded by Arrow
(an exact comparison, not a hash), which lets callers do costly work once per distinct piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text that is handled at once.  Memory per task is some 20 times this, or 20 times the
# longest single text if that is longer.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Kinds of bytes: ASCII letters, other visible ASCII, bytes of wider characters, and white space.
_LETTER, _SIGN, _WIDE, _CONTROL, _BLANK, _BREAK = range(6)
_KIND = np.full(256, _CONTROL, np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[0x80:] = _WIDE
_KIND[0x09:0x0E] = _BREAK
_KIND[0x20] = _BLANK


class Pieces(NamedTuple):
    """Pieces of a text column: ``values[codes[splits[i]:splits[i + 1]]]`` are those of row i."""

    codes: np.ndarray
    values: pa.BinaryArray
    splits: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes; no row is ever cut."""
    for batch in batches:
        ends = byte_offsets(batch.column(batch.schema.get_field_index(column)))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
    # Arrow keeps what was freed, and Spark keeps its Python workers: over many tasks that adds up.
    pa.default_memory_pool().release_unused()


def byte_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, lower_ascii: bool = False) -> Pieces:
    """Words of every text: the longest runs of anything but ASCII white space."""
    data, at = byte_offsets(texts)
    if lower_ascii:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = at[:-1] < at[1:]
    heads, tails = at[:-1][filled], at[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes, values = _distinct(data[inside], np.concatenate([[0], np.cumsum(ends - starts)]))
    return Pieces(codes, values, np.searchsorted(starts, at))


def split_chunks(texts: pa.Array) -> Pieces:
    """Cut every text into chunks that a byte-level BPE model can encode one by one.

    A cut falls only where the model's split pattern always ends a match, whatever stands
    around: before white space that follows a visible character, after an ASCII letter that
    no letter follows, and after a single line break or tab between visible characters.  Where
    a character's last bytes could be those of non-ASCII white space no cut is made.
    """
    data, at = byte_offsets(texts)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        kind = _KIND[data]
        left, right, cuts = kind[:-1], kind[1:], cut[1:-1]
        np.logical_and(left < _CONTROL, right >= _BLANK, out=cuts)
        unsure = np.flatnonzero(cuts & (left == _WIDE))
        before = data[np.maximum(unsure - 1, 0)]
        cuts[unsure[(before == 0xC2) | (before == 0x80) | (before == 0x81) | (before == 0x9A)]] = False
        cuts |= (left == _LETTER) & (right == _SIGN)
        cut[at] = True
        breaks = np.flatnonzero((left == _BREAK) & ((right <= _SIGN) | (data[1:] == 0xC3)))
        cuts[breaks[cut[breaks]]] = True
    cut[at] = True
    edges = np.flatnonzero(cut)
    if len(data) == 0:
        return Pieces(np.zeros(0, np.int64), pa.array([], pa.binary()), np.zeros(len(at), np.int64))
    codes, values = _distinct(data, edges)
    return Pieces(codes, values, np.searchsorted(edges, at))


def _distinct(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    encoded = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def ragged_take(lengths: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Positions of ``codes``' lists, end to end, in a flat array of lists (start and length per list)."""
    n = lengths[codes]
    shift = np.repeat(starts[codes] - (np.cumsum(n) - n), n)
    return np.arange(len(shift)) + shift
