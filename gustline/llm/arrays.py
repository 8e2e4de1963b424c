"""Utilities for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[object]

# Small enough that arrays using eight bytes per byte of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_ROW_BYTES = 32

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20

# The multiplier must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns in the field order of `ddl`."""
    schema = arrow_schema(ddl)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield record_batch(columns, schema)
        # Python workers are reused across tasks and would otherwise retain freed memory while idle.
        release_memory()

    return rows.mapInArrow(process_partition, ddl)


def release_memory() -> None:
    """Return memory freed by Arrow, NumPy and Python to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Document batches otherwise grow to tens of megabytes. Their off-heap buffers are too large for
    the JVM's pool, and the process retains the memory long after they are freed. Only jobs and
    the pipeline call this; operators never modify the caller's session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_chunks(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most `size` bytes of `column`. An oversized row gets its own chunk."""
    for batch in _coalesce_batches(batches, size):
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths.astype(np.int64) + _ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def _coalesce_batches(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches as long as the result is at most `size` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > size:
            yield _flush_batches(buffer)
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield _flush_batches(buffer)


def _flush_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and clear the buffer to avoid keeping two copies."""
    combined = buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
    buffer.clear()
    return combined


def to_byte_strings(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of the string boundaries."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or `len(keys)` if it is missing."""
    if not len(keys):
        return np.zeros(len(targets), np.int64)
    indices = np.searchsorted(keys, targets)
    return np.where(keys.take(indices, mode="clip") == targets, indices, len(keys))


class RollingHash:
    """Polynomial rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, values: np.ndarray) -> None:
        size = len(values)
        if size >= len(self._powers):
            capacity = max(size, CHUNK_BYTES) + 1
            self._powers = np.cumprod(np.full(capacity, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
            self._inverses *= np.uint64(_HASH_BASE)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self._powers[:size] * values, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Hash each sliding window of `width` values. Only the high bits are well mixed."""
        differences = self._sums[width:] - self._sums[:-width]
        return differences * self._inverses[: len(differences)]
