"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can access."""

from collections.abc import Callable
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    first_path, second_path = (
        fs.makeQualified(path)
        for fs, path in (
            _resolve_hadoop_path(spark, first),
            _resolve_hadoop_path(spark, second),
        )
    )
    return first_path.equals(second_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def create_folder_with_cleanup(spark: SparkSession, path: str) -> Callable[[], bool]:
    """Create a folder and return a callback that deletes it. Fail if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"could not make a new folder at {path}")
    return partial(fs.delete, hadoop_path, True)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Fail if the path already exists."""
    create_folder_with_cleanup(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Fail if the destination already exists."""
    fs, target = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_resolve_hadoop_path(spark, path)[1], target):
        raise OSError(f"could not rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
        return None
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint for detecting rewrites: file count, total size and the first file's modification time.

    The folder's modification time is not used because object stores do not track one.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    files = fs.listFiles(hadoop_path, True)
    modified_at = files.next().getModificationTime() if files.hasNext() else 0
    return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
