"""Helpers for small sidecar files on any Hadoop file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, independent of the default file system and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with :func:`qualify_path`, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return qualify_path(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new UTF-8 file using :func:`create_file_atomically`."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, raising ``FileExistsError`` if it already exists."""
    with drafted(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a new file or folder, and rename it to ``path`` if the block succeeds."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], target_path
    ):
        raise FileExistsError(path)
