"""Whole texts as UTF-8 bytes: blocks of bounded size, word spans and sequence hashes.

Arrow batches are read without copying texts into Python strings. Every helper
works on a few megabytes at a time, so memory does not depend on batch size;
one text longer than that is a block of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
# Space and the characters from tab to carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


def _give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on from job to job and would keep the most they ever used."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive texts; a null text is an empty one. Offsets start at 0."""
    column = column.cast(pa.binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    _give_back_memory()


def text_bytes(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The texts of a block, one bytes object each."""
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def count_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many set flags each text has; flags are per byte, or per word with word offsets."""
    running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return running[offsets[1:]] - running[offsets[:-1]]


def runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of set flags in one text, and the run offsets of each text."""
    edge = np.zeros(len(flags) + 1, dtype=bool)
    edge[offsets] = True
    before = np.append(False, flags)
    after = np.append(flags, False)
    starts = np.flatnonzero(flags & (edge[:-1] | ~before[:-1]))
    ends = np.flatnonzero(flags & (edge[1:] | ~after[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of words (runs of bytes that are not separators), and the word offsets of each text."""
    return runs(~separator[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word; x is overwritten."""
    x ^= x >> np.uint64(32)
    x *= _MULTIPLIER
    x ^= x >> np.uint64(29)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + _MULTIPLIER)
    live, at = np.arange(len(starts)), starts
    while len(live):
        piece = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        hashes[live] = mix((hashes[live] ^ piece) * _MULTIPLIER)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes


def run_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of width consecutive codes."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    n = len(codes) - width + 1
    whole, done, part, size = None, 0, codes.astype(np.uint64), 1
    while True:
        if width & size:
            here = part[done : done + n]
            whole = here.copy() if whole is None else mix(whole * _MULTIPLIER + here)
            done += size
        if 2 * size > width:
            return whole
        part = mix(part[:-size] * _MULTIPLIER + part[size:])
        size *= 2


def byte_run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of width consecutive bytes, of which there must be at least eight; eight bytes a step."""
    n = len(data) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    eights = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    whole = eights[:n] * _MULTIPLIER
    for at in [*range(8, width - 8, 8), width - 8][: None if width > 8 else 0]:
        whole ^= whole >> np.uint64(32)
        whole += eights[at : at + n]
        whole *= _MULTIPLIER
    return mix(whole)


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Flags of the n positions that lie in a span of the given width from one of the starts."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, n), -1)
    return np.cumsum(steps[:-1]) > 0


def _cut(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept = []
    for data, first, last in zip(text.cast(pa.binary()).to_pylist(), starts.to_pylist(), ends.to_pylist()):
        if data is not None and first:
            data = b"".join(data[a:b] for a, b in zip([0, *last], [*first, len(data)]))
        kept.append(data)
    return pa.array(kept, pa.binary())


def cut_spans(text: Column, starts: Column, ends: Column) -> Column:
    """The UTF-8 bytes of a text (binary) without the byte spans, which are in order and do not overlap.

    Null stays null; null or empty span lists remove nothing.
    """
    return F.arrow_udf(_cut, "binary").asNondeterministic()(text, starts, ends)
