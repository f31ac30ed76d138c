"""Arrays over the UTF-8 bytes of many texts at once.

Arrow hands a column of texts to Python as one buffer of bytes with offsets.
The helpers here view that buffer as numpy arrays, so that splitting into
words and hashing cost a few passes over the bytes instead of a Python call
for each word. All memory is bounded by the slice size or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; null reads as empty text."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), starts


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of at most ``limit`` bytes of text, or one row.

    Yields the slice, its bytes and its offsets, the first being 0.
    """
    for batch in batches:
        data, offsets = utf8_column(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word ``[^\\x20\\x09-\\x0D]+``, and words before each text."""
    black = ~WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = cut[:-1].copy(), cut[1:].copy()
    first[1:] |= ~black[:-1]
    last[:-1] |= ~black[1:]
    starts = np.flatnonzero(black & first)
    return starts, np.flatnonzero(black & last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        both = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hash`` takes any span."""
    power, _ = _powers(1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span; equal spans hash alike wherever they lie."""
    _, inverse = _powers(1 << max(16, int(len(sums) - 1).bit_length()))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Deal sorted batches out anew, as tables that never cut a group of equal keys.

    Each table ends with the group that holds its ``rows``-th row. Memory is
    bounded by that, a batch and the largest group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(count, bool)
        for key in keys:
            column = table.column(key)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        starts = np.flatnonzero(new)
        at = 0
        while (next_ := np.searchsorted(starts, at + rows)) < len(starts):
            yield table.slice(at, starts[next_] - at)
            at = int(starts[next_])
        held = table.slice(at).to_batches()
        count -= at
    if count:
        yield pa.Table.from_batches(held).combine_chunks()
