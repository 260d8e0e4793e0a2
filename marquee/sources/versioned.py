"""Versioned Parquet tables that support atomic updates without a table format on the classpath."""

import uuid
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources import pointers
from marquee.sources.files import resolve_existing_path, list_names
from marquee.sources.tables import bloom_filter_options

# Values of the partition column; ``None`` selects the whole table.
Partitions = Collection[int] | None

COMPACT_EVERY = 100
MAX_PARTITIONS = 1_000_000


class VersionedTable:
    """A table that writes changes to new files and commits them atomically.

    ``data/commit=…/`` holds plain Parquet output, and the latest file in ``versions/`` lists
    the folders that make up the table. Creating that file is the commit: a job that fails
    earlier leaves the table unchanged. Files are never overwritten or deleted, so a DataFrame
    read before a commit remains readable after it.

    The first write sets the schema and the integer ``partition_by`` column. An instance sees
    the snapshot that was current when it was opened, plus its own commits. Only one writer
    at a time is supported; a writer with a stale snapshot fails on its next commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.sort_by = sort_by
        self.version = pointers.get_latest_version(spark, folder)
        self._state = {
            "partition_by": partition_by,
            "parts": [],
            "adopted": None,
            "superseded": [],
        }
        if self.version:
            self._state = pointers.read_pointer(spark, folder, self.version)
        self.partition_by = self._state["partition_by"]

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.version > 0

    def has_rows(self, partitions: Partitions = None) -> bool:
        """Return whether the current snapshot contains data written to the given partitions."""
        return bool(self._parts_in(partitions))

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        schema = StructType.fromJson(self._state["schema"])
        dfs = []
        if parts := self._parts_in(partitions):
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.folder}/data"
            )
            dfs.append(
                reader.parquet(*(f"{self.folder}/data/{part}" for part in parts))
            )
        if self._state["adopted"]:
            partition_col = F.col(self.partition_by)
            external_df = self.spark.read.schema(schema).parquet(self._state["adopted"])
            active_df = external_df.filter(
                ~partition_col.isin(self._state["superseded"])
            )
            dfs.append(
                active_df
                if partitions is None
                else active_df.filter(partition_col.isin(*partitions))
            )
        if not dfs:
            return self.spark.createDataFrame([], schema).limit(0)
        return reduce(DataFrame.union, (df.select(*schema.names) for df in dfs))

    def stacked_on(self, rows: DataFrame, partitions: Partitions = None) -> DataFrame:
        """Union ``rows`` with any existing rows in the given partitions."""
        return rows.unionByName(self.read(partitions)) if self.exists() else rows

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values in ``rows``. Raises above ``MAX_PARTITIONS``, as each is a folder."""
        partition_rows = (
            rows.select(self.partition_by).distinct().take(MAX_PARTITIONS + 1)
        )
        if len(partition_rows) > MAX_PARTITIONS:
            raise ValueError(
                f"the rows have over {MAX_PARTITIONS} different values of {self.partition_by}"
            )
        return [value for (value,) in partition_rows]

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.append(rows)

    def adopt(self, path: str, schema: StructType) -> None:
        """Create a partitioned table over the external Parquet data at ``path``, unless the table exists.

        The data is read in place and must not be modified. Partitions are written to the table's
        own folder as they are replaced.
        """
        if not self.exists():
            self._commit(
                schema=schema.jsonValue(),
                adopted=resolve_existing_path(self.spark, path),
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self._write(rows, keeping=self._state["parts"])

    def append_missing(
        self, rows: DataFrame, keys: Sequence[str], partitions: Partitions = None
    ) -> None:
        """Idempotently append the rows whose keys are not already in the given partitions.

        Streaming jobs call this for every micro-batch, so the resulting small folders are periodically compacted.
        """
        self.append(
            rows.join(self.read(partitions), list(keys), "left_anti")
            if self.exists()
            else rows
        )
        if self.version % COMPACT_EVERY == 0:
            self.replace(self.read(partitions), partitions)

    def replace(
        self, rows: DataFrame, partitions: Partitions = None, rebalance: bool = True
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        Disable ``rebalance`` to skip the shuffle when tasks are already well sized and each writes few partitions.
        """
        if partitions is None:
            self._write(rows, keeping=[], rebalance=rebalance, adopted=None)
        else:
            retained_parts = set(self._state["parts"]) - set(self._parts_in(partitions))
            superseded = sorted({*self._state["superseded"], *partitions})
            self._write(
                rows,
                keeping=sorted(retained_parts),
                rebalance=rebalance,
                superseded=superseded,
            )

    def unused_folders(self) -> list[str]:
        """List data folders that belong only to older versions or aborted jobs, for retention cleanup."""
        commits = list_names(self.spark, f"{self.folder}/data")
        all_parts = {part for commit in commits for part in self._parts_of(commit)}
        return sorted(
            f"{self.folder}/data/{part}"
            for part in all_parts - set(self._state["parts"])
        )

    def _write(
        self,
        rows: DataFrame,
        keeping: list[str],
        rebalance: bool = True,
        **state_updates,
    ) -> None:
        schema = self._state.get("schema") or rows.schema.toNullable().jsonValue()
        commit = f"commit=v{self.version + 1}-{uuid.uuid4().hex}"
        partition_cols = [self.partition_by] if self.partition_by else []
        output_df = rows.select(*StructType.fromJson(schema).names)
        if rebalance:
            # Rebalancing coalesces small partitions into fewer files and splits large ones across tasks.
            output_df = output_df.hint("rebalance", *partition_cols)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = output_df.write.options(
            **bloom_filter_options(*self.sort_by)
        ).partitionBy(*partition_cols)
        writer.parquet(f"{self.folder}/data/{commit}")
        self._commit(
            schema=schema, parts=keeping + self._parts_of(commit), **state_updates
        )

    def _commit(self, **state_updates) -> None:
        state = self._state | state_updates
        pointers.commit_pointer(self.spark, self.folder, self.version + 1, state)
        self.version += 1
        self._state = state

    def _parts_of(self, commit: str) -> list[str]:
        if not self.partition_by:
            return [commit]
        return [
            f"{commit}/{name}"
            for name in list_names(self.spark, f"{self.folder}/data/{commit}")
        ]

    def _parts_in(self, partitions: Partitions) -> list[str]:
        if partitions is None:
            return self._state["parts"]
        suffixes = tuple(f"/{self.partition_by}={value}" for value in partitions)
        return [part for part in self._state["parts"] if part.endswith(suffixes)]
