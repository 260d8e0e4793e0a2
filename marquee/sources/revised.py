"""Merge-on-read tables that support upserts by key, at a cost proportional to the size of the change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.keyed import lookup_join
from marquee.sources import versioned

_SETTLED, _RECENT = 0, 1


class RevisedTable:
    """A table that appends changes as revisions and resolves the latest revision of each key on read.

    Only delta (recent) revisions are compared with each other; the base (settled) data is just
    anti-joined on their keys. Deltas are periodically compacted into the base to keep reads cheap.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = versioned.VersionedTable(spark, folder, "tier", sort_by=keys)

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.table.exists()

    def read(self) -> DataFrame:
        """Return the current snapshot by merging the base data with the latest deltas."""
        base_df = self.table.read([_SETTLED])
        delta_df = self.table.read([_RECENT])
        if self.table.has_rows([_RECENT]):
            latest_revisions = delta_df.groupBy(*self.keys).agg(
                F.max("revision").alias("revision")
            )
            base_df = lookup_join(base_df, latest_revisions, self.keys, "left_anti")
            delta_df = lookup_join(
                delta_df, latest_revisions, [*self.keys, "revision"], "left_semi"
            )
        return base_df.union(delta_df).drop("tier", "revision")

    def stacked_on(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the stored rows that match its keys, projected to its columns."""
        if not self.exists():
            return df
        existing_df = lookup_join(
            self.read(), df.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        return df.union(existing_df.select(*df.columns))

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def revise(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys."""
        self.table.append(
            df.withColumns(
                {"tier": F.lit(_RECENT), "revision": F.lit(self.table.version)}
            )
        )
        if self.table.version % versioned.COMPACT_EVERY == 0:
            self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.table.replace(
            df.withColumns(
                {"tier": F.lit(_SETTLED), "revision": F.lit(self.table.version)}
            )
        )
