"""File system operations that the DataFrame API does not provide."""

from __future__ import annotations

import posixpath
import re
from functools import cache

import pyarrow as pa
import pyarrow.fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark reports it for the files under it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths that the caller has just created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Idempotent: does nothing if the source is missing or the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(target)
    if fs.exists(source_path) and not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        try:
            if not fs.rename(source_path, target_path):
                raise OSError(f"cannot move {source} to {target}")
        except (OSError, Py4JJavaError):
            if not fs.exists(target_path):
                raise


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, relative to ``folder``. Brace groups must not contain slashes."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{literal_glob(folder)}/{pattern}"
    )
    matches = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Join the paths in the JVM: fetching one string takes one Py4J call, whereas an array takes two per element.
    joined_paths = (
        ""
        if matches is None
        else _get_java_class(spark, "scala.runtime.ScalaRunTime")
        .genericWrapArray(matches)
        .mkString("\0")
    )
    return sorted(
        posixpath.join(*path.split("/")[-pattern.count("/") - 1 :])
        for path in joined_paths.split("\0")
        if path
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file and any missing parent folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def for_tasks(spark: SparkSession, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return a serializable PyArrow file system and path for Python workers, which cannot use Hadoop's FileSystem.

    ViewFS mount points are resolved first. Raises ``ValueError`` if PyArrow does not support the file system.
    """
    scheme, authority, uri_path = re.fullmatch(
        r"([^:]+):(//[^/]*)?(.*)", _resolve_mount_path(spark, path), re.DOTALL
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), uri_path
    try:
        fs, root = pyarrow.fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
        )
    except (pa.ArrowException, OSError) as error:
        raise ValueError(f"tasks cannot reach {path}: {error}") from error
    return fs, root.rstrip("/") + uri_path


def _resolve_mount_path(spark: SparkSession, path: str) -> str:
    path = qualify_path(spark, path)
    if not path.startswith("viewfs:"):
        return path
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        return fs.resolvePath(hadoop_path).toString().rstrip("/")
    return f"{_resolve_mount_path(spark, posixpath.dirname(path))}/{posixpath.basename(path)}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    return _load_java_class(spark._jvm, name)


@cache
def _load_java_class(jvm, name: str):
    return getattr(jvm, name)
