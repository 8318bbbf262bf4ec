"""Numpy views of Arrow text columns, so that tasks work on whole slices of documents at once.

A word is a run of bytes other than space and the control characters 9 to 13. All of
those are single bytes in UTF-8, so words are found in the raw bytes of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[32, *range(9, 14)]] = False
_BYTE_CODE = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
_positions = np.random.default_rng(2).integers(0, 2**64, 4096, np.uint64) | np.uint64(1)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The `documents` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def carried(names: Iterable[str]) -> Column:
    """The named columns as one struct `row`, in which no name, dotted ones included, gets in the way of others."""
    return F.struct(F.lit(0).alias(" "), *(F.col(f"`{name}`") for name in names)).alias("row")


def unpacked(names: Iterable[str]) -> list[Column]:
    """The columns that `carried` packed."""
    return [F.col("row")[name].alias(name) for name in names]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts (nulls are empty)."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = pc.fill_null(column, b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, bytes and offsets in slices of about `limit` bytes; a longer text is a slice of its own."""
    for batch in batches:
        data, offsets = text_buffers(batch.column(column))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin), data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
            begin = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each document's first word (one more at the end)."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = _WORD_BYTE[data]
    joined = np.zeros(len(data) + 1, bool)  # byte i - 1 and byte i belong to one word
    np.logical_and(inside[1:], inside[:-1], out=joined[1:-1])
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span (spans ascend and don't overlap)."""
    global _positions
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    while len(_positions) < lengths.max():
        more = np.random.default_rng(len(_positions)).integers(0, 2**64, len(_positions), np.uint64)
        _positions = np.concatenate([_positions, more | np.uint64(1)])
    within = np.arange(firsts[-1] + lengths[-1]) - np.repeat(firsts, lengths)
    picked = data[within + np.repeat(starts, lengths)]
    return mix(np.add.reduceat(_BYTE_CODE[picked] * _positions[within], firsts))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """Every byte as a fixed random 64-bit value."""
    return _BYTE_CODE[data]


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values, built from windows of doubling width."""
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, size, part = np.zeros(count, np.uint64), 0, 1, values
    while True:
        if width & size:
            total += part[done : done + count] * np.uint64(pow(BASE, done, 2**64))
            done += size
        if done == width:
            return total
        part = part[:-size] + part[size:] * np.uint64(pow(BASE, size, 2**64))
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices starts[0], starts[0] + 1, ... of every span, one span after the other."""
    firsts = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - firsts, lengths)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over one buffer of bytes."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def whole_keys(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by `key` into tables of about `rows` rows that split no key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        count += len(batch)
        if count < rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut == 0 and (len(held) == 1 or held[-2].column(key)[-1].as_py() == keys[0]):
            continue  # all of it is one key, which may go on
        yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
        held = [batch.slice(cut)]
        count = len(held[0])
    if count:
        yield pa.Table.from_batches(held)
