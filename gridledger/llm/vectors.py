"""Vectorised text handling for Arrow batches: words, their hashes and ragged gathers.

Documents of a batch lie end to end in one byte buffer, so whole batches are split and
hashed by numpy without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text that are worked on at once; only a longer single document exceeds it.
CHUNK_BYTES = 1 << 18
#: Documents per Arrow batch, so that a batch of long texts still fits a worker's memory.
BATCH_ROWS = 500
#: Documents that the Parquet reader decodes at once.
READ_ROWS = 256

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Anything but a space and the controls 0x09 to 0x0D.
NOT_BLANK = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch and per Parquet read to BATCH_ROWS and READ_ROWS; lower settings stay.

    The readers' defaults of some thousand rows make batches of long texts that crowd a worker's memory.
    """
    for name, rows in (("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS), ("spark.sql.parquet.columnarReaderBatchSize", READ_ROWS)):
        if not 0 < int(spark.conf.get(name)) <= rows:
            spark.conf.set(name, rows)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets of its rows) for runs of rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_string() if pa.types.is_string(column.type) else column.type)
    if pa.types.is_binary(column.type):
        column = column.cast(pa.large_binary())
    rows = len(column)
    if not rows:
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    at = 0
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(count: int, seed: int) -> np.ndarray:
    """The first `count` 64-bit keys of a fixed pseudo-random sequence."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_places = keys(1 << 10, 1)


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of the words (runs of `is_word` bytes), and each document's first word's index."""
    inside = is_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of `codes`: a sum of codes times a key for their place in the span."""
    global _places
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    longest = int((stops - starts).max())
    if longest > len(_places):
        _places = keys(1 << longest.bit_length(), 1)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + CHUNK_BYTES, "right")))
        lengths = stops[at:to] - starts[at:to]
        if (starts[at + 1 : to] == stops[at : to - 1]).all():
            inner, firsts = codes[starts[at] : stops[to - 1]], starts[at:to] - starts[at]
            place = np.arange(len(inner)) - np.repeat(firsts, lengths)
        else:
            firsts = np.cumsum(lengths) - lengths
            place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
            inner = codes[place + np.repeat(starts[at:to], lengths)]
        out[at:to] = np.add.reduceat((inner.astype(np.uint64) + np.uint64(1)) * _places[place], firsts)
        at = to
    return mix(out)


def gather(values: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the runs values[first : first + length], one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(int(ends[-1])) + np.repeat(firsts - (ends - lengths), lengths)]
