"""Lightweight file operations on any Hadoop file system available to the Spark session.

Paths are Hadoop paths: an optional scheme and authority, then a path that is not percent-encoded.
This is the only module that calls into the JVM directly.
"""

import re
import uuid

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join `folder` and `parts` into a slash-separated path."""
    return "/".join([folder.rstrip("/"), *(part.strip("/") for part in parts)])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_hadoop_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop settings under `prefix`, with the prefix stripped from keys."""
    return dict(_get_hadoop_conf(spark).getPropsWithPrefix(prefix))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, in the form Spark uses for input files."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of an existing path, resolving mount points."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.resolvePath(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within a file system. `target` must not already exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(target)
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"cannot move {source} to {target}")


def remove_own_folder(spark: SparkSession, folder: str) -> int:
    """Delete a directory that the caller created in this run and return its size in bytes."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    n_bytes = filesystem.getContentSummary(hadoop_path).getLength()
    if not filesystem.delete(hadoop_path, True):
        raise OSError(f"cannot remove {folder}")
    return n_bytes


def glob_paths(
    spark: SparkSession, folder: str, pattern: str, last_n: int | None = None
) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`.

    If `last_n` is set, only the last `last_n` matches are fetched from the JVM.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    statuses = filesystem.globStatus(hadoop_path) or ()
    depth = pattern.count("/") + 1
    indices = range(len(statuses))[-(last_n or 0) :]
    paths = (statuses[index].getPath().toString() for index in indices)
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move_path(spark, temp_path, path)


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path
