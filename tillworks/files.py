"""Helpers for directories and small JSON metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.session import default_setting, get_checkpoint_dir

# Config key for the number of paths above which Spark lists files with a distributed job.
LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return the output directory: `chosen` if given, otherwise a unique path under the checkpoint directory.

    The path is fully qualified because the catalog and DataFrame writers resolve relative paths differently.
    """
    fs, hadoop_path = _get_fs_and_path(
        spark,
        str(chosen or f"{get_checkpoint_dir(spark)}/tillworks/{uuid.uuid4().hex}"),
    )
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> Iterator[str]:
    """The paths of the folders directly inside `path`; none if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return (
        f"{path}/{entry.getPath().getName()}"
        for entry in entries
        if entry.isDirectory()
    )


def find_matching_globs(
    spark: SparkSession, parent: str, patterns: Iterable[str]
) -> list[str]:
    """Return the glob patterns with a match under `parent` as full paths, without listing unrelated paths."""
    fs, _ = _get_fs_and_path(spark, parent)
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    paths = (f"{parent}/{pattern}" for pattern in patterns)
    return [path for path in paths if fs.globStatus(to_hadoop_path(path))]


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema from any number of directories on the same file system.

    Parallel partition discovery helps when each listing is a network call. On a locally mounted file
    system the job overhead far exceeds the listing time, so the threshold is raised there.
    """
    is_local_fs = (
        bool(paths)
        and _get_fs_and_path(spark, paths[0])[0].getUri().getScheme() == "file"
    )
    with (
        default_setting(spark, LISTING_THRESHOLD, 10_000)
        if is_local_fs
        else nullcontext()
    ):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def add_parquet_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the Parquet files of a completed write into the matching partitions of `target`, keeping existing files.

    Spark generates unique file names for each write. If interrupted, call again to move the remaining files.
    """
    fs, source_path = _get_fs_and_path(spark, source)
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(to_hadoop_path(target))
    for entry in fs.listStatus(source_path):
        name = entry.getPath().getName()
        if "=" in name:
            add_parquet_files(spark, f"{source}/{name}", f"{target}/{name}")
        elif name.endswith(".parquet") and not fs.rename(
            entry.getPath(), to_hadoop_path(f"{target}/{name}")
        ):
            raise OSError(f"can't move {source}/{name} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small metadata dict as a JSON file."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read metadata written by `write_note`. Return None if the file is missing or was truncated by a crash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()


def read_latest_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the latest metadata committed by `publish_note`, including its `revision`, or {} if there is none."""
    versions = (read_metadata(spark, f"{path}.{slot}") for slot in (0, 1))
    return max(filter(None, versions), key=lambda note: note["revision"], default={})


def publish_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Replace metadata atomically. Writes alternate between two files, so a crash can't corrupt the last revision."""
    revision = read_latest_metadata(spark, path).get("revision", 0) + 1
    write_note(spark, f"{path}.{revision % 2}", note | {"revision": revision})


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory under `parent`. It is deleted if the block succeeds and kept on error."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
