"""Byte-level views of text columns, shared by the corpus operators.

Arrow hands each task its text as one buffer of UTF-8 bytes and a list of
offsets. Working on that buffer with numpy costs a few nanoseconds a byte and
never builds a Python string per document.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: What a task works on at once; only a single longer document exceeds it.
SLICE_BYTES = 1 << 20

#: White space between words: the space and the bytes from tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: ASCII letters in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_BASE = 0x9E3779B97F4A7C15


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each row in them, with the end last; null rows are empty."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[ends[0] : ends[-1]], ends - ends[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows with at most ``most`` bytes: first row, end row, their bytes, their offsets."""
    data, offsets = text_buffer(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def in_small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand no more than this many rows at once to Python in this session, as documents are long; a smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def release_memory() -> None:
    """Give back to the system what numpy and Arrow have freed. Python workers outlive a task and would keep it."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input reaches every bit of the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1) modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_codes(separators: np.ndarray, lower: bool = True) -> np.ndarray:
    """A code for each byte value: zero for those that separate words."""
    return np.where(separators, 0, (LOWER if lower else np.arange(256)).astype(np.uint64) + 1).astype(np.uint64)


_CODE = word_codes(IS_SPACE)


def find_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = _CODE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, a 64-bit hash of its codes, and where each row's words begin in these lists.

    Words are maximal runs of bytes whose code is not zero; they never cross from
    one row into the next. The last array has one entry per row and the number of
    words last.
    """
    space = codes[data] == 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (edge[:-1] | np.append(True, space[:-1])))
    ends = np.flatnonzero(~space & (edge[1:] | np.append(space[1:], True))) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64), bounds
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    valued = codes[data[starts[0] :]] * powers(_BASE, int(lengths.max()))[place]
    return starts, ends, mix64(np.add.reduceat(valued, starts - starts[0])), bounds


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, ASCII letters lower-cased, and where each row's words begin in that list."""
    return find_words(data, offsets)[2:]
