"""Executor-side file operations: listing, copying, hashing and decoding.

Copies and checksums are streamed, so they work for files of any size. PyArrow provides the file
systems (local, S3, GCS, HDFS) and reads credentials from the executor's environment.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = (
    "stem string, location string, is_file boolean, modified bigint, size bigint"
)
PARQUET_MIME_TYPE = "application/vnd.apache.parquet"

_CHUNK_BYTES = 8 << 20
_LISTING_BATCH_SIZE = 10_000
_RENAME_CAPABLE_FILESYSTEMS = ("local", "hdfs")

Batches = Iterator[pa.RecordBatch]


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + path.lstrip("/")
    scheme = "s3" if scheme == "s3a" else scheme
    return pafs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


@contextmanager
def create_file(
    uri: str, metadata: dict[str, str] | None = None
) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even if two task attempts race.

    On object stores, the `metadata` entries that PyArrow supports are set on the object.
    """
    fs, path = locate(uri)
    if fs.type_name not in _RENAME_CAPABLE_FILESYSTEMS:
        with fs.open_output_stream(path, compression=None, metadata=metadata) as stream:
            yield stream
        return
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.tmp"
    fs.create_dir(parent_dir)
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def copy_parquet_files(batches: Batches) -> Batches:
    """Copy each `source` to its `target`, adding `sha256`, `size_bytes` and `row_count` columns.

    Objects are given the Parquet content type. Plain file systems have no object metadata, so the
    content type and checksum are also written to hidden sidecar files, the latter in
    `sha256sum --check` format.
    """
    for batch in batches:
        for index, row in enumerate(batch.to_pylist()):
            fs, path = locate(row["source"])
            target_dir, _, name = row["target"].rpartition("/")
            with (
                fs.open_input_file(path) as source,
                create_file(
                    row["target"], {"Content-Type": PARQUET_MIME_TYPE}
                ) as target,
            ):
                sha256, size = _compute_checksum(source, copy_to=target), source.size()
                row_count = pq.read_metadata(source).num_rows
            for suffix, text in (
                ("sha256", f"{sha256}  {name}"),
                ("content-type", PARQUET_MIME_TYPE),
            ):
                with create_file(f"{target_dir}/_{name}.{suffix}") as sidecar:
                    sidecar.write(f"{text}\n".encode())
            output_batch = batch.slice(index, 1).drop_columns("source")
            for column, value in {
                "sha256": sha256,
                "size_bytes": size,
                "row_count": row_count,
            }.items():
                output_batch = output_batch.append_column(column, [value])
            yield output_batch


def list_folders(batches: Batches) -> Batches:
    """Recursively list entries for each URI prefix in `stem`, such as `folder/` or `folder/name`.

    Output follows `LISTING_SCHEMA`. As in Parquet readers, hidden names (starting with a dot or an
    underscore) are skipped.
    """
    for batch in batches:
        for uri_prefix in batch["stem"].to_pylist():
            base_uri, _, name_prefix = uri_prefix.rpartition("/")
            fs, base_path = locate(base_uri)
            pending_dirs = [(base_path, name_prefix)]
            while pending_dirs:
                path, name_prefix = pending_dirs.pop()
                file_infos = fs.get_file_info(
                    pafs.FileSelector(path, allow_not_found=True)
                )
                matches = (
                    e
                    for e in file_infos
                    if e.base_name.startswith(name_prefix) and is_visible(e)
                )
                for entries in batched(matches, _LISTING_BATCH_SIZE):
                    pending_dirs += [(e.path, "") for e in entries if not e.is_file]
                    yield pa.record_batch(
                        {
                            "stem": [uri_prefix] * len(entries),
                            "location": [
                                base_uri + e.path[len(base_path) :] for e in entries
                            ],
                            "is_file": [e.is_file for e in entries],
                            "modified": [(e.mtime_ns or 0) // 1000 for e in entries],
                            "size": [e.size or 0 for e in entries],
                        }
                    )


def fingerprint_files(batches: Batches) -> Batches:
    """Yield the size, four magic bytes and SHA-256 for each `location`, skipping unreadable files."""
    for batch in batches:
        for row in batch.to_pylist():
            try:
                fs, path = locate(row.pop("location"))
                with fs.open_input_file(path) as source:
                    row["actual_size"] = source.size()
                    row["magic"] = source.read(4)
                    row["actual_sha256"] = _compute_checksum(source)
            except OSError:
                continue
            yield pa.RecordBatch.from_pylist([row])


def decode_parquet(batches: Batches, columns: pa.Schema) -> Batches:
    """Decode each Parquet `content` value, prepending its `key_prefix`. Missing columns are null."""
    for batch in batches:
        for prefix, content in zip(batch["key_prefix"], batch["content"], strict=True):
            parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            available_columns = [
                name
                for name in columns.names
                if name in parquet_file.schema_arrow.names
            ]
            for file_batch in parquet_file.iter_batches(
                columns=available_columns, use_threads=False
            ):
                arrays = [
                    (
                        file_batch[field.name].cast(field.type)
                        if field.name in available_columns
                        else pa.nulls(file_batch.num_rows, field.type)
                    )
                    for field in columns
                ]
                prefixes = pa.repeat(prefix, file_batch.num_rows)
                yield pa.record_batch(
                    [prefixes, *arrays], names=["key_prefix", *columns.names]
                )


def is_visible(entry: pafs.FileInfo) -> bool:
    """Return False for names starting with a dot or an underscore, which Spark also ignores."""
    return not entry.base_name.startswith(("_", "."))


def _compute_checksum(
    source: pa.NativeFile, copy_to: pa.NativeFile | None = None
) -> str:
    digest = hashlib.sha256()
    source.seek(0)
    while chunk := source.read(_CHUNK_BYTES):
        digest.update(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return digest.hexdigest()
