"""Helpers for running this package's array code in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

import marquee
from marquee.llm.arrays import blocks
from marquee.plans.workspace import new_scratch_path
from marquee.sources.files import create_file_atomically

_ARCHIVE_NAME = "marquee-workers.zip"
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors and limit the Arrow batch size.

    Spark's default batch size assumes narrow rows. With whole documents, the JVM and Python copies of a
    batch add up to hundreds of megabytes per task. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")
    if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(marquee.__file__).parent
    if not package_dir.is_dir():
        # The library was submitted as an archive, so the executors already have it.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark)}/{_ARCHIVE_NAME}"
    create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified ``path`` to a file system that workers can use and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def to_utf8_bytes(df: DataFrame, column: str) -> Column:
    """Cast a string or binary ``column`` to bytes. Nulls become empty, and invalid UTF-8 in strings becomes U+FFFD."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return F.coalesce(
        (F.make_valid_utf8(column) if is_string else F.col(column)).cast("binary"),
        F.lit(b""),
    )


def map_blocks(
    df: DataFrame, column: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a string or binary ``column`` in blocks of about one megabyte.

    ``func`` receives the values as returned by :func:`to_utf8_bytes`. It is broadcast, so its size must be
    bounded. Each worker reuses its copy, including any cached state, across tasks.
    """
    prepare_workers(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, blocks(batch))

    return apply_to_blocks(to_utf8_bytes(df, column))


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in names})
