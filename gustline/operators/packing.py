"""Repartition by one column, shuffling compressed columnar data instead of rows.

A reading takes about four times as many bytes in a Spark shuffle as in Parquet. Rows that are
repartitioned only to be written are shuffled as small in-memory Parquet files. Rows that Spark
processes further are dictionary-encoded for the shuffle and decoded with native expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructType

from gustline.operators.sizing import get_bytes_setting, task_rows

# Approximate minimum size of a stored reading, so row count estimates err on the high side.
ROW_BYTES = 5
# Byte limit for a sorted run. Wide rows reach it before the per-task row limit.
_RUN_BYTES = 32 << 20
# Maximum number of rows that signed 16-bit dictionary codes can index.
_CODED_ROWS = 1 << 15
_RUNS_PER_TASK = 3
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def is_large(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate exceeds the target size of one task.

    Smaller inputs do not justify the overhead of a Python worker.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes > task_rows(rows.sparkSession) * ROW_BYTES


def configure_packed_partition_size(spark: SparkSession) -> None:
    """Cap the advisory partition size so `repartition_packed` splits large keys across tasks.

    Intended for a session dedicated to one stream. Spark sizes tasks by bytes, and would otherwise
    give one task ten million packed readings to write while other cores sit idle.
    """
    target_bytes = _RUNS_PER_TASK * task_rows(spark) * ROW_BYTES
    spark.conf.set(
        _TASK_BYTES_SETTING,
        min(target_bytes, get_bytes_setting(spark, _TASK_BYTES_SETTING)),
    )


def repartition_packed(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Repartition each `key` into as few tasks as its size allows, in runs sorted by `order`.

    Runs are bounded in size, so a task does not spill regardless of how many rows it receives.
    """
    sort_runs = _make_run_sorter(rows.sparkSession, key, order)

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        for run in sort_runs(batches):
            key_values, counts = run[key].value_counts().flatten()
            payloads, offset = [], 0
            for count in counts.to_pylist():
                sink = pa.BufferOutputStream()
                key_rows = run.slice(offset, count)
                pq.write_table(
                    key_rows, sink, compression="zstd", write_statistics=False
                )
                payloads.append(sink.getvalue().to_pybytes())
                offset += count
            yield pa.record_batch(
                {key: key_values, "_pack": pa.array(payloads, pa.binary())}
            )

    def read_payloads(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        for batch in batches:
            for payload in batch["_pack"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    def unpack(batches: Iterator) -> Iterator:
        for run in sort_runs(read_payloads(batches)):
            yield from run.to_batches(max_chunksize=1 << 15)

    packed_df = rows.mapInArrow(
        pack, StructType([rows.schema[key]]).add("_pack", "binary")
    )
    rebalanced_df = packed_df.hint("rebalance", key).sortWithinPartitions(key)
    return rebalanced_df.mapInArrow(unpack, rows.schema)


def repartition_dictionary_encoded(
    rows: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Apply `rows.repartitionById(num_partitions, key)` with a dictionary-encoded shuffle.

    `key` becomes the last column. Spark still tracks the output partitioning, so downstream
    operations whose keys include `key` need no further shuffle.
    """
    sort_runs = _make_run_sorter(rows.sparkSession, key)
    max_rows = _CODED_ROWS
    fields = [field for field in rows.schema if field.name != key]
    schema = StructType([rows.schema[key]])
    for index, field in enumerate(fields):
        schema.add(f"_values_{index}", ArrayType(field.dataType))
        schema.add(f"_codes_{index}", ArrayType(ShortType()))
    column_names = schema.names

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def encode_column(column) -> Iterator:
            if pa.types.is_nested(column.type) or pa.types.is_null(column.type):
                values = column
                codes = pa.array(range(len(column)))
            else:
                encoded = column.dictionary_encode()
                values = encoded.dictionary
                codes = encoded.indices
            for array in (values, codes.cast(pa.int16())):
                yield pa.ListArray.from_arrays([0, len(array)], array)

        for run in sort_runs(batches):
            keys, counts = run[key].value_counts().flatten()
            columns, end = run.drop_columns(key).columns, 0
            for index, count in enumerate(counts.to_pylist()):
                start, end = end, end + count
                for offset in range(start, end, max_rows):
                    slices = (
                        column[offset : min(offset + max_rows, end)]
                        for column in columns
                    )
                    arrays = [
                        array
                        for column in slices
                        for array in encode_column(column.combine_chunks())
                    ]
                    yield pa.record_batch(
                        [keys[index : index + 1], *arrays], column_names
                    )

    def decode_column(index: int) -> Column:
        return F.transform(
            f"_codes_{index}", lambda code: F.get(f"_values_{index}", code)
        )

    encoded_df = rows.mapInArrow(encode, schema).repartitionById(num_partitions, key)
    decoded_df = encoded_df.select(
        F.inline(F.arrays_zip(*map(decode_column, range(len(fields))))), key
    )
    return decoded_df.toDF(*(field.name for field in fields), key)


def _make_run_sorter(
    spark: SparkSession, *order: str
) -> Callable[[Iterator], Iterator]:
    """Return a function that buffers a task's batches into sorted Arrow tables of bounded size."""
    max_rows, max_bytes = task_rows(spark), _RUN_BYTES

    # Nested functions are pickled by value, so executors do not need this library installed.
    def sort_runs(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def to_sorted_table(buffered: list):
            return pa.Table.from_batches(buffered).sort_by(
                [(name, "ascending") for name in order]
            )

        buffered, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            buffered.append(batch)
            num_rows = num_rows + batch.num_rows
            num_bytes = num_bytes + batch.nbytes
            if num_rows >= max_rows or num_bytes >= max_bytes:
                yield to_sorted_table(buffered)
                buffered, num_rows, num_bytes = [], 0, 0
        if num_rows:
            yield to_sorted_table(buffered)

    return sort_runs
