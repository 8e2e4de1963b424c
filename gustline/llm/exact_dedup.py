"""Exact deduplication with an extendible-hash index (Fagin et al., 1979) in a shared folder.

Tasks append pages of entries, each holding a text, its hash key, and its ids within one batch. A
directory maps key prefixes to buckets and doubles when an overfull bucket needs another bit. Each
bucket is a key range processed by a single task, which chains entries with equal keys and compares
their bytes, so a hash collision never merges distinct texts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    Batches,
    Columns,
    to_byte_strings,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
)
from gustline.llm.tables import deal, select_texts_with_id
from gustline.sources.folders import resolve_work_folder

BUCKET_BYTES = 16 << 20
# Cap the directory at 2**22 slots. Tasks stream their entries, so oversized buckets still work.
MAX_DEPTH = 22
KEY_BITS = 63

_COMBINE_CHUNK_BYTES = 16 << 20
_ENTRY_OVERHEAD = 64
_ENTRY_SCHEMA = (
    "key long, text binary, size long, first_id long, copies long, doc_ids array<long>"
)
_GROUP_SCHEMA = (
    "entry string, keep_id long, group_size long, leads boolean, text_sha256 string"
)


def normalise_whitespace(text: bytes) -> bytes:
    """Replace each run of ASCII whitespace with a single space."""
    return b" ".join((b"." + text + b".").split())[1:-1]


class HashDirectory:
    """Extendible-hash directory. Slot `i` holds the local depth of the bucket for key prefix `i`."""

    def __init__(self, local_depths: list[int] | None = None):
        self.local_depths = np.array(local_depths or [0], np.int8)

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def split_overfull(self, prefix_bytes: np.ndarray, capacity: int) -> None:
        """Split buckets until each fits `capacity`, given the bytes per fixed-length key prefix.

        A bucket whose data all falls under one prefix, such as duplicates of one text, is not split.
        """
        prefix_bits = len(prefix_bytes).bit_length() - 1
        cum_bytes = lengths_to_offsets(prefix_bytes)
        cum_nonempty = lengths_to_offsets(prefix_bytes > 0)
        while True:
            unused_bits = prefix_bits - self.local_depths.astype(np.int64)
            low = (
                np.arange(len(unused_bits))
                << (prefix_bits - self.depth)
                >> unused_bits
                << unused_bits
            )
            high = low + (1 << unused_bits)
            split_mask = (cum_bytes[high] - cum_bytes[low] > capacity) & (
                cum_nonempty[high] - cum_nonempty[low] > 1
            )
            if not split_mask.any():
                return
            if (self.local_depths[split_mask] == self.depth).any():
                self.local_depths, split_mask = self.local_depths.repeat(
                    2
                ), split_mask.repeat(2)
            self.local_depths += split_mask

    def numbers(self) -> np.ndarray:
        """Return the bucket id of each slot. Buckets are numbered from 0 in key order."""
        bucket_widths = 1 << self.depth - self.local_depths.astype(np.int64)
        return np.cumsum(np.arange(len(bucket_widths)) % bucket_widths == 0) - 1

    def bucket(self, key: Column) -> Column:
        """Return the bucket id for `key`, using the directory encoded as a single binary literal."""
        slot = F.shiftright(key, KEY_BITS - self.depth).cast("int")
        lookup_table = F.lit(self.numbers().astype(">u4").tobytes())
        return F.conv(
            F.hex(F.substring(lookup_table, 4 * slot + 1, F.lit(4))), 16, 10
        ).cast("int")


class TextIndex:
    """Deduplication index stored in `folder` or a new scratch folder. Supports one writer at a time.

    Lowering `key_bits` shortens the keys, which increases collisions without affecting results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self._spark = spark
        self._folder = resolve_work_folder(spark, folder)
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits

    def directory(self) -> HashDirectory:
        versions = self._folder.numbered("directory")
        if not versions:
            return HashDirectory()
        return HashDirectory(json.loads(self._stored(versions[-1]))["local_depths"])

    def add(self, docs: DataFrame) -> TextIndex:
        """Append documents. They become visible once the next directory version is committed."""
        version = len(self._folder.numbered("directory"))
        page_id = len(self._folder.numbered("pages"))
        key_bits = self._key_bits
        entries = map_batches(
            select_texts_with_id(docs),
            lambda b: _combine_duplicates(b, key_bits),
            _ENTRY_SCHEMA,
        )
        entries_with_id = entries.withColumn("serial", F.monotonically_increasing_id())
        # Small row groups bound reader memory, regardless of text length.
        entries_with_id.write.option(
            "parquet.block.size", _COMBINE_CHUNK_BYTES
        ).parquet(str(self._folder / f"pages={page_id}"), compression="zstd")
        pages = [*self._pages(), page_id]
        directory = self.directory()
        directory.split_overfull(
            self._loads(pages, directory.depth), self._bucket_bytes
        )
        manifest = {"pages": pages, "local_depths": directory.local_depths.tolist()}
        (self._folder / f"directory={version}").pin(json.dumps(manifest))
        return self

    def groups(self) -> DataFrame:
        """Return one row per indexed document, as described in `find_exact_duplicates`."""
        entries = self._entries(self._pages())
        directory = self.directory()
        bucketed_df = entries.select(
            directory.bucket(F.col("key")).alias("bucket"),
            *("key", "text", "entry", "first_id", "copies"),
        )
        partitioned_df = deal(
            bucketed_df, "bucket", int(directory.numbers()[-1]) + 1
        ).sortWithinPartitions("key")
        entry_groups = map_batches(partitioned_df, _assign_groups, _GROUP_SCHEMA)
        members = entries.select("entry", "doc_ids").join(entry_groups, "entry")
        return members.select(
            "*", F.posexplode("doc_ids").alias("place", "doc_id")
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("leads") & (F.col("place") == 0)).alias("kept"),
            "text_sha256",
        )

    def _stored(self, version: int) -> str:
        return (self._folder / f"directory={version}").read_text()

    def _pages(self) -> list[int]:
        versions = self._folder.numbered("directory")
        return json.loads(self._stored(versions[-1]))["pages"] if versions else []

    def _entries(self, pages: list[int]) -> DataFrame:
        ddl = f"{_ENTRY_SCHEMA}, serial long, pages long"
        reader = self._spark.read.schema(ddl).option("basePath", str(self._folder))
        paths = [str(self._folder / f"pages={page_id}") for page_id in pages]
        df = reader.parquet(*paths) if paths else self._spark.createDataFrame([], ddl)
        return df.withColumn("entry", F.concat_ws("/", "pages", "serial"))

    def _loads(self, pages: list[int], min_depth: int) -> np.ndarray:
        """Sum bytes per key prefix, using a few more bits than uniform buckets would need."""
        entries = self._entries(pages)
        total_bytes = entries.agg(F.sum("size")).first()[0] or 0
        depth = min(
            max((total_bytes // self._bucket_bytes).bit_length() + 3, min_depth),
            MAX_DEPTH,
        )
        prefix = F.shiftright("key", KEY_BITS - depth).alias("prefix")
        histogram = entries.groupBy(prefix).agg(F.sum("size").alias("size")).toArrow()
        prefix_bytes = np.zeros(1 << depth, np.int64)
        prefix_bytes[histogram["prefix"].to_numpy()] = histogram["size"].to_numpy()
        return prefix_bytes


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation.

    Each row has its `doc_id`, the group's smallest id as `keep_id`, the `group_size`, a `kept` flag
    that is true for one row per group, and the `text_sha256` of the normalised text. Null and empty
    texts form one group, repeated rows count as duplicates, and rows with a null id are dropped.
    Duplicates are pre-aggregated within each batch to limit skew from very common texts.
    """
    return TextIndex(docs.sparkSession).add(docs).groups()


def _combine_duplicates(batches: Batches, key_bits: int) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, size=_COMBINE_CHUNK_BYTES):
        ids_by_text: dict[bytes, list[int]] = {}
        for subchunk in iter_chunks([chunk]):
            for doc_id, text in zip(
                subchunk["doc_id"].to_pylist(), to_byte_strings(subchunk["text"])
            ):
                ids_by_text.setdefault(normalise_whitespace(text), []).append(doc_id)
        id_groups = [sorted(group) for group in ids_by_text.values()]
        keys = [xxhash.xxh3_64_intdigest(text) >> 64 - key_bits for text in ids_by_text]
        yield (
            [key << KEY_BITS - key_bits for key in keys],
            list(ids_by_text),
            [len(text) + _ENTRY_OVERHEAD for text in ids_by_text],
            [group[0] for group in id_groups],
            [len(group) for group in id_groups],
            id_groups,
        )


@dataclass(slots=True)
class _ChainEntry:
    """One distinct text in a key's collision chain."""

    text: bytes
    leader: tuple[int, str]
    size: int = 0
    entries: list[str] = field(default_factory=list)


def _iter_collision_chains(batches: Batches) -> Iterator[list[_ChainEntry]]:
    """Yield the distinct texts for each key. The input must be sorted by key."""
    chain: list[_ChainEntry] = []
    current_key = None
    for chunk in iter_chunks(batches):
        columns = ("key", "text", "entry", "first_id", "copies")
        for key, text, entry_id, first_id, doc_count in zip(
            *(chunk[c].to_pylist() for c in columns)
        ):
            if key != current_key:
                yield chain
                chain, current_key = [], key
            node = next((node for node in chain if node.text == text), None)
            if node is None:
                chain.append(node := _ChainEntry(text, (first_id, entry_id)))
            node.leader = min(node.leader, (first_id, entry_id))
            node.size += doc_count
            node.entries.append(entry_id)
    yield chain


def _assign_groups(batches: Batches) -> Iterator[Columns]:
    rows = []
    for chain in _iter_collision_chains(batches):
        for node in chain:
            digest = hashlib.sha256(node.text).hexdigest()
            keep_id, keep_entry_id = node.leader
            for entry_id in node.entries:
                rows.append(
                    (entry_id, keep_id, node.size, entry_id == keep_entry_id, digest)
                )
                if len(rows) == 10_000:
                    yield list(zip(*rows))
                    rows = []
    if rows:
        yield list(zip(*rows))
