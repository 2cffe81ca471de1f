"""Texts of an Arrow column as NumPy byte arrays, for operators that work on whole blocks of documents.

Rows reach Python in Arrow batches and are handled in blocks of about
``BLOCK_BYTES`` of text, so a task's memory follows the block and its longest
text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
}

ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_HASHER = np.random.default_rng(20240501)
_BYTE_KEYS = _HASHER.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


class Texts:
    """The bytes of several texts in one array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Texts of a string column without NULLs."""
        column = column.cast(pa.large_string())
        n = len(column)
        if n == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(raw[ends[0] : ends[-1]], ends - ends[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, separator: np.ndarray, lower: bool = True) -> Words:
        """Runs of bytes that are not in ``separator``; a word never crosses two texts."""
        data = LOWER[self.data] if lower else self.data
        if not len(data):
            none = np.zeros(0, np.int64)
            return Words(none, none.astype(np.uint64), np.zeros(len(self) + 1, np.int64))
        inside = ~separator[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return Words(first, range_hashes(data, first, last), np.searchsorted(first, self.offsets))


class Words:
    """Start and 64-bit hash of each word; those of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, starts: np.ndarray, hashes: np.ndarray, offsets: np.ndarray):
        self.starts, self.hashes, self.offsets = starts, hashes, offsets

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size > 8 * BLOCK_BYTES:
            return known[:n]  # of one very long text: not worth keeping
        _powers[base] = known
    return known[:n]


def range_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``data[first:last]`` for each pair of positions."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[last] - sums[first]) * _power(_INVERSE, len(data))[first])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hash(word: str) -> int:
    """The hash that ``Texts.words`` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    block = Texts(data, np.array([0, len(data)]))
    return int(block.words(np.zeros(256, bool), lower=False).hashes[0])


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets, 0 for an empty range."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes of text each, at least one row."""
    ends = np.cumsum(np.diff(Texts.of(column).offsets))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def map_texts(
    docs: DataFrame,
    compute: Callable[[Texts], dict],
    columns: dict[str, str],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Id and ``columns`` (name to SQL type) for each row, computed block by block; NULL text counts as empty."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kinds = [ARROW_TYPES[t] for t in columns.values()]

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start, stop in blocks(texts):
                out = compute(Texts.of(texts.slice(start, stop - start)))
                arrays = [pa.array(out[c], type=k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([ids.slice(start, stop - start), *arrays], ["id", *columns])

    schema = ", ".join([f"id {source.schema['id'].dataType.simpleString()}", *[f"`{c}` {t}" for c, t in columns.items()]])
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
