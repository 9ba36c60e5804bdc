"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, which resolves the same way in any application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file. Fails if the file already exists."""
    write_bytes(spark, path, "\n".join(lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Return the lines of a small text file, or an empty list if it does not exist."""
    return read_bytes(spark, path).decode().splitlines() if exists(spark, path) else []


def create_app_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when Spark exits."""
    temp_dir = f"{parent.rstrip('/')}/ordermart-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory path under `parent` and delete it when the context exits."""
    temp_dir = f"{parent}/temporary-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
