"""Parquet folders registered as bucketed tables in the session catalog.

Tables with the same number of buckets can be joined on their bucket keys, and each can be grouped by
its key, without a shuffle. Each folder stores its own DDL and is registered when opened, so Spark's
in-memory catalog is sufficient and no metastore is needed.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.editions import new_edition, get_latest_snapshot
from marquee.sources.files import create_text, resolve_existing_path, read_text
from marquee.sources.tables import bloom_filter_options

_DEFINITION = "_definition.sql"


class BucketedTable:
    """The latest snapshot under a folder, bucketed and sorted by ``key``. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.partition_by = partition_by
        snapshot_path = get_latest_snapshot(spark, folder)
        self.name = snapshot_path and self._register(snapshot_path)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self.name is not None

    def read(self) -> DataFrame:
        """Read the table. Equality filters on the key benefit from bucket pruning."""
        return self.spark.table(self.name)

    def n_buckets(self) -> int:
        """Return the number of buckets that the table was written with."""
        table_metadata = dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        )
        return int(table_metadata["Num Buckets"])

    def replace(self, df: DataFrame, n_buckets: int) -> None:
        """Write ``df`` as a new snapshot that atomically replaces the previous one."""
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        options = ", ".join(
            f"'{name}' '{value}'"
            for name, value in bloom_filter_options(self.key).items()
        )
        ddl = (
            f"({df.schema.toNullable().toDDL()}) USING parquet OPTIONS ({options}) {partition_clause} "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {n_buckets} BUCKETS"
        )
        with new_edition(self.spark, self.folder) as snapshot_path:
            create_text(self.spark, f"{snapshot_path}/{_DEFINITION}", ddl)
            table_name = self._register(snapshot_path)
            self._insert(df, table_name, n_buckets)
        self.name = table_name

    def append(self, df: DataFrame) -> None:
        """Append rows using Spark's built-in committer. A job interrupted mid-commit may leave a partial write."""
        self._insert(df, self.name, self.n_buckets())

    def _insert(self, df: DataFrame, table_name: str, n_buckets: int) -> None:
        # Spark uses the same hash for partitioning and bucketing, so each task writes the files of one bucket.
        df.select(*self.spark.table(table_name).columns).repartition(
            n_buckets, self.key
        ).write.insertInto(table_name)
        # A micro-batch DataFrame belongs to a cloned session with its own file listing, so refresh this session's.
        self.spark.catalog.refreshTable(table_name)

    def _register(self, snapshot_path: str) -> str:
        location = resolve_existing_path(self.spark, snapshot_path)
        table_name = f"marquee_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        ddl = read_text(self.spark, f"{snapshot_path}/{_DEFINITION}")
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} {ddl} LOCATION '{escaped_location}'"
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(table_name)
        self.spark.catalog.refreshTable(table_name)
        return table_name
