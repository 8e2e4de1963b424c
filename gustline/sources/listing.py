"""List data files recursively, with bounded concurrency and without opening any of them."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Container, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gustline.sources.folders import FileEntry, SharedPath

_MAX_CONCURRENT_LISTINGS = 16
_FILE_LIST_SCHEMA = pa.schema(
    {"_source_file": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)


def walk(
    root: SharedPath, excluded: Container[str] = ()
) -> Iterator[tuple[str, list[FileEntry]]]:
    """Yield `(folder, files)` for each directory with data files, skipping `excluded` subtrees.

    All paths are relative to `root`.
    """
    if not root.exists():
        raise FileNotFoundError(f"{root} does not exist")
    pending = [""]
    while folders := [folder for folder in pending if folder not in excluded]:
        pending = []
        for folder, entries in zip(folders, list_folders(root, folders)):
            pending += [entry.name for entry in entries if entry.size is None]
            if files := [entry for entry in entries if entry.size is not None]:
                yield folder, files


def list_folders(root: SharedPath, folders: Sequence[str]) -> Iterator[list[FileEntry]]:
    """Yield the `visible_entries` of each directory, or an empty list if it no longer exists."""

    def list_entries(folder: str) -> list[FileEntry]:
        return visible_entries(root, folder) if (root / folder).exists() else []

    with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
        for start in range(0, len(folders), _MAX_CONCURRENT_LISTINGS):
            yield from pool.map(
                list_entries, folders[start : start + _MAX_CONCURRENT_LISTINGS]
            )


def visible_entries(root: SharedPath, folder: str) -> list[FileEntry]:
    """List a directory under `root`, excluding the temporary and marker files Spark ignores."""
    prefix = f"{folder}/" if folder else ""
    visible = (
        entry for entry in (root / folder).entries() if not _is_hidden(entry.name)
    )
    return [entry._replace(name=prefix + entry.name) for entry in visible]


def compute_listing_digest(files: Iterable[FileEntry]) -> str:
    """Return a hash of the listing that changes when a file is added, removed or rewritten."""
    return hashlib.blake2b(json.dumps(list(files)).encode(), digest_size=16).hexdigest()


def files_to_df(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Build a DataFrame with each file's `_source_file`, `size` and `modified` time."""
    return spark.createDataFrame(
        pa.table([*zip(*files)] or [[]] * len(_FILE_LIST_SCHEMA), _FILE_LIST_SCHEMA)
    )


def escape_glob_paths(root: SharedPath, names: Iterable[str]) -> list[str]:
    """Return full paths with glob characters escaped, so Spark's readers treat them literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{root}/{name}") for name in names]


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")
