"""Streaming I/O for web archive files in Spark tasks, on any file system that pyarrow supports.

Archives are represented as a DataFrame of paths, so their payloads are never shuffled.
"""

import gzip
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.llm.arrays import BLOCK_BYTES
from marquee.llm.workers import resolve_filesystem, prepare_workers

_GZIP_MAGIC = b"\x1f\x8b"
_ROW_OVERHEAD_BYTES = 512


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file in a directory or matching a glob, without reading file contents."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def map_archives(
    files_df: DataFrame, process_fn: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``process_fn`` over ``files_df`` with one task per file, passing columns as keyword arguments."""
    prepare_workers(files_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file_row in batch.to_pylist()
            for row in process_fn(**file_row)
        ):
            rows.append(row)
            n_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload") or b"")
            if n_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.repartition(max(1, files_df.count())).mapInArrow(
        process_partition, schema
    )


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a plain or gzip file as an uncompressed byte stream. Multi-member gzip is supported."""
    fs, fs_path = resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), BLOCK_BYTES
    ) as stream:
        yield gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream


@contextmanager
def create_archive(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and move it to ``path`` on success, so a failed task can be safely retried."""
    fs, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes or until EOF. Reads in chunks so a corrupt length does not preallocate a huge buffer."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BLOCK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
