"""Write-once directories on any Hadoop-compatible file system.

A directory is committed only once its completion marker exists, so partial writes are never read. Nothing is
renamed, overwritten or deleted, which also makes this safe on object stores.
"""

import json
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"
_METADATA_FILE = "_NOTES.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_folder(
    spark: SparkSession,
    parent: str,
    prefix: str,
    write_fn: Callable[[str], dict | None],
) -> str:
    """Write and commit a new directory under ``parent`` whose name starts with ``prefix``, and return its path.

    ``write_fn`` writes the contents. Any metadata it returns is saved in the directory.
    """
    path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
    if metadata := write_fn(path):
        fs, metadata_path = _resolve_hadoop_path(spark, f"{path}/{_METADATA_FILE}")
        with closing(fs.create(metadata_path)) as stream:
            stream.write(json.dumps(metadata).encode())
    fs, marker_path = _resolve_hadoop_path(spark, f"{path}/{_COMPLETION_MARKER}")
    fs.createNewFile(marker_path)
    return path


def folder_names(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of all entries in ``parent``, including uncommitted directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_folder`` finished writing this directory."""
    return path_exists(spark, f"{path}/{_COMPLETION_MARKER}")


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read the metadata saved by ``write_folder``, or return an empty dict if there is none."""
    fs, metadata_path = _resolve_hadoop_path(spark, f"{path}/{_METADATA_FILE}")
    if not fs.exists(metadata_path):
        return {}
    with closing(fs.open(metadata_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a path's total size and modification time as a string for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{size} bytes at {fs.getFileStatus(hadoop_path).getModificationTime()}"


def list_relative_paths(spark: SparkSession, path: str) -> list[str]:
    """List a directory's files and its subdirectories' entries as relative paths, in a fixed number of JVM calls."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses_to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    paths = statuses_to_paths(
        fs.listStatus(statuses_to_paths(fs.listStatus(hadoop_path)))
    )
    serialized_paths = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return f",{serialized_paths[1:-1]}".split(
        f",{fs.getFileStatus(hadoop_path).getPath()}"
    )[1:]
