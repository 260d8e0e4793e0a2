"""Readers for the input tables at ``<folder>/<name>.parquet``, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from marquee.schemas import TABLES
from marquee.session import set_default_compression_factor


def table_path(folder: str, name: str) -> str:
    """Return the path of a table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, configuring the planner to estimate its in-memory size."""
    set_default_compression_factor(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weekly documents, the input to most analyses."""
    return read_table(spark, folder, "week_docs")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # A plain path would have to be a folder; a glob also matches a single file.
    return stream_reader(spark, name, files_per_batch).parquet(
        f"{folder}/{{{name}.parquet}}"
    )


def stream_reader(
    spark: SparkSession, name: str, files_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader with the table's declared schema."""
    # By default, Spark would ignore files that arrive with a timestamp more than a week old.
    return spark.readStream.schema(TABLES[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return Parquet write options that enable Bloom filters on ``columns`` for row group skipping.

    The IDs in a weekly chart span the whole range, so min/max statistics cannot prune any row groups.
    Each filter is sized adaptively by the number of values it holds, from 2 kB to 1 MB.
    """
    sizing = {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.candidates.number": "10",
    }
    enabled = {f"parquet.bloom.filter.enabled#{name}": "true" for name in columns}
    return (
        sizing
        | enabled
        | {f"parquet.bloom.filter.candidates.number#{name}": "10" for name in columns}
    )
