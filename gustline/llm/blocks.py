"""Block-wise lookup of every token in a corpus against a table that is too large to broadcast.

Exploding to one row per token would multiply the data size, and the most frequent token would skew
the join. Instead, documents are hash-partitioned into blocks of bounded size. Each block emits one
lookup request per distinct key, the caller joins the requests to its table, and the results are
cogrouped with the original block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gustline.llm.arrays import (
    Batches,
    Columns,
    arrow_schema,
    iter_chunks,
    map_batches,
    record_batch,
    release_memory,
)
from gustline.llm.tables import deal, count_text_bytes

BLOCK_BYTES = 40 << 20
_MIN_BLOCK_BYTES = 1 << 20
_PACK_CHUNK_BYTES = 8 << 20
_UNPACK_CHUNK_BYTES = 3 << 20
_REQUESTS_PER_BATCH = 1 << 16
_COMPRESSION_LEVEL = 5


class CompressedBlocks:
    """Rows with a `text` column, partitioned into compressed blocks of about `block_bytes` of text.

    Block assignment depends only on a row's values, so it is deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        total_bytes = count_text_bytes(rows)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        min_blocks = min(parallelism, math.ceil(total_bytes / _MIN_BLOCK_BYTES))
        self.count = max(math.ceil(total_bytes / block_bytes), min_blocks, 1)
        self._schema = to_arrow_schema(rows.schema)
        keyed_df = rows.withColumn(
            "block", F.pmod(F.xxhash64(*rows.columns), F.lit(self.count))
        )
        self._packs = deal(
            map_batches(keyed_df, _pack, "block int, pack binary"), "block", self.count
        )

    def ask(
        self, extract_keys: Callable[[Batches], pa.Array], key_ddl: str
    ) -> DataFrame:
        """Return a lookup request (`block` and key) for each key `extract_keys` finds per block."""
        ddl = f"block int, {key_ddl}"
        input_schema = self._schema
        output_schema = arrow_schema(ddl)

        def build_requests(packs: pa.Table) -> pa.Table:
            keys = extract_keys(_unpack(packs, input_schema))
            block_ids = np.full(len(keys), packs["block"][0].as_py())
            table = pa.Table.from_batches(
                [record_batch([block_ids, keys], output_schema)]
            )
            release_memory()
            return pa.Table.from_batches(
                table.to_batches(_REQUESTS_PER_BATCH), output_schema
            )

        return self._packs.groupBy("block").applyInArrow(build_requests, ddl)

    def answer(
        self,
        lookup_df: DataFrame,
        function: Callable[[Batches, pa.Table], Iterable[Columns]],
        ddl: str,
    ) -> DataFrame:
        """Cogroup the blocks with the results in `lookup_df` and apply `function` to each block."""
        input_schema = self._schema
        schema = arrow_schema(ddl)

        def process_block(packs: pa.Table, lookup_table: pa.Table) -> pa.Table:
            results = function(_unpack(packs, input_schema), lookup_table)
            return pa.Table.from_batches(
                [record_batch(cols, schema) for cols in results], schema
            )

        value_cols = [name for name in lookup_df.columns if name != "block"]
        keyed_df = deal(
            lookup_df.select(F.col("block").alias("asker"), *value_cols),
            "asker",
            self.count,
        )
        return (
            self._packs.groupBy("block")
            .cogroup(keyed_df.groupBy("asker"))
            .applyInArrow(process_block, ddl)
        )


def _pack(batches: Batches) -> Iterator[Columns]:
    compressor = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
    for chunk in iter_chunks(batches, size=_PACK_CHUNK_BYTES):
        block_ids = chunk["block"].to_numpy()
        order = np.argsort(block_ids, kind="stable")
        unique_ids, starts = np.unique(block_ids[order], return_index=True)
        rows = chunk.drop_columns("block")
        groups = np.split(order, starts[1:])
        yield unique_ids, [
            compressor.compress(rows.take(group).serialize()) for group in groups
        ]


def _unpack(packs: pa.Table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    buffer, buffered_bytes = [], 0
    for pack in packs["pack"]:
        data = pa.py_buffer(decompressor.decompress(pack.as_py()))
        buffer.append(pa.ipc.read_record_batch(data, schema))
        buffered_bytes += data.size
        if buffered_bytes >= _UNPACK_CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
            # The worker would otherwise retain the memory freed while processing this batch.
            release_memory()
    if buffer:
        yield pa.concat_batches(buffer)
