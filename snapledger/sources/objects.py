"""Distributed listing, reading and writing of whole files in a landing folder, addressed by object key.

Spark's writers choose their own file names, and its binary source skips empty files and can't select files by a join.
Tasks therefore access the files through Arrow's file systems (local or mounted folders, HDFS, S3, GCS and Azure).
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    forall,
    lit,
    octet_length,
    regexp_replace,
    split,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from snapledger.functions.folders import DATE_PARTITION_COLUMNS
from snapledger.sources.folder import Folder

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 16 << 20
_FILES_PER_TASK = 500


def is_valid_object_key(key: Column) -> Column:
    """Check whether the key is a valid CSV file path on both file systems and object stores.

    Each path segment is limited to 255 bytes and the key to 1024. NUL and folder names ending in '.csv' are invalid.
    """
    segments_within_limit = forall(
        split(key, "/"), lambda segment: octet_length(segment) <= 255
    )
    return (
        segments_within_limit & (octet_length(key) <= 1024) & ~key.rlike(r"\x00|\.csv/")
    )


def put_objects(files: DataFrame, root: str) -> DataFrame:
    """Write each `body` byte for byte to its `object_key` and return the input without `body`.

    Writes are lazy and run when the result is evaluated. Each file atomically replaces any existing file at its key,
    so task retries are safe. Keys must be unique.
    """
    filesystem, base_path = _resolve_filesystem(files.sparkSession, root)

    def write_files(batches: Batches) -> Batches:
        for batch in batches:
            paths = batch["_path"].to_pylist()
            for folder in {path.rpartition("/")[0] for path in paths}:
                filesystem.create_dir(folder)
            for path, body in zip(paths, batch["body"]):
                temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_py() or b"")
                filesystem.move(temp_path, path)
            yield batch.drop_columns(["body", "_path"])

    return files.withColumn("_path", _object_path(base_path)).mapInArrow(
        write_files, files.drop("body").schema
    )


def get_objects(keys: DataFrame, key_count: int, root: str) -> DataFrame:
    """Add the `body` stored at each `object_key` to `keys`. `key_count` is the approximate number of keys."""
    filesystem, base_path = _resolve_filesystem(keys.sparkSession, root)

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["_path"].to_pylist(), 1):
                with filesystem.open_input_stream(path, compression=None) as stream:
                    bodies.append(stream.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                    rows = batch.slice(
                        files_read - len(bodies), len(bodies)
                    ).drop_columns("_path")
                    yield rows.append_column("body", pa.array(bodies, pa.binary()))
                    bodies, buffered_bytes = [], 0

    # Repartition explicitly: keys are tiny compared to their files, so Spark would use too few partitions.
    num_partitions = max(
        keys.sparkSession.sparkContext.defaultParallelism, key_count // _FILES_PER_TASK
    )
    repartitioned = keys.repartition(
        min(num_partitions, max(key_count, 1)), "object_key"
    )
    schema = StructType([*keys.schema, StructField("body", BinaryType())])
    return repartitioned.withColumn("_path", _object_path(base_path)).mapInArrow(
        read_files, schema
    )


def list_objects(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """List files in the date partitions under `prefix`: version_id (from mtime and size), object_key and landed_at."""
    filesystem, base_path = _resolve_filesystem(spark, root)
    folders = [f"{base_path}/{prefix}"]
    for partition_column in DATE_PARTITION_COLUMNS:
        listings = (
            filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
            for folder in folders
        )
        folders = [
            entry.path
            for listing in listings
            for entry in listing
            if not entry.is_file and entry.base_name.startswith(f"{partition_column}=")
        ]

    def list_files(batches: Batches) -> Batches:
        for batch in batches:
            for index in batch["id"].to_pylist():
                files = [
                    entry
                    for entry in filesystem.get_file_info(
                        fs.FileSelector(folders[index])
                    )
                    if entry.is_file
                ]
                yield pa.record_batch(
                    {
                        "version_id": pa.array(
                            [f"{file.mtime_ns}-{file.size}" for file in files],
                            pa.string(),
                        ),
                        "object_key": pa.array(
                            [file.path.removeprefix(f"{base_path}/") for file in files],
                            pa.string(),
                        ),
                        "landed_at": pa.array(
                            [file.mtime_ns // 1000 for file in files],
                            pa.timestamp("us"),
                        ),
                    }
                )

    return spark.range(len(folders)).mapInArrow(
        list_files, "version_id string, object_key string, landed_at timestamp_ntz"
    )


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve the Spark path `root` to an Arrow file system and base path."""
    scheme, _, path = Folder(spark, root).uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _object_path(base_path: str) -> Column:
    """Build a key's storage path. Keys are untrusted, so escape '', '.' and '..' segments to prevent path traversal."""
    return concat(
        lit(f"{base_path}/"),
        regexp_replace("object_key", r"(?<![^/])(\.{0,2})(?![^/])", "%$1"),
    )
