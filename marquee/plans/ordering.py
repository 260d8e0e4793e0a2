"""Skew-aware row numbering, ranking and lead/lag over sorted groups.

A window function sorts each group in a single task. That is the cheapest plan for small groups,
but becomes a bottleneck when one release, person or year holds a large share of the rows. These
functions therefore compute group sizes first. Small groups use a window function. Large groups
and ungrouped tables use a range-partitioned sort, which distributes a group across multiple
tasks. Both strategies produce the same result.

The input is read more than once, so pass in a scan or a materialized DataFrame rather than a
long chain of joins.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.keyed import lookup_join
from marquee.plans.workspace import materialize, materialize_with_count

# Session config: the maximum group size to sort in a single task. Defaults to a quarter of the
# average rows per shuffle partition, with a lower bound that any task can sort quickly.
MAX_GROUP_ROWS_KEY = "spark.marquee.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 50_000

SortOrder = Sequence[str | Column]


def ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return the ranking sort order: measure descending, then tie-breakers ascending with nulls last."""
    return [F.desc(measure), *(F.asc_nulls_last(name) for name in tie_breakers)]


def add_row_number(
    rows: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table if ``within`` is empty."""

    def apply_range_sort(large_df: DataFrame) -> DataFrame:
        return _to_group_position(
            _add_global_index(large_df, [*within, *order]), within, name
        )

    return _dispatch_by_group_size(
        rows, within, {name: position_in(within, order)}, apply_range_sort
    )


def add_rank(
    rows: DataFrame,
    order: SortOrder,
    tied_on: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank within its group as ``position``, with gaps after ties.

    ``tied_on`` names the columns in ``order``; rows with equal values in them get the same rank.
    """

    def apply_range_sort(large_df: DataFrame) -> DataFrame:
        indexed_df = _add_global_index(large_df, [*within, *order])
        ties_df = (
            indexed_df.groupBy(*within, *tied_on)
            .agg(F.min("_index").alias("_first"), F.max("_index").alias("_last"))
            .filter(F.col("_first") < F.col("_last"))
        )
        ranked_df = lookup_join(
            indexed_df, ties_df, [*within, *tied_on], "left"
        ).select(*rows.columns, F.coalesce("_first", "_index").alias("_index"))
        return _to_group_position(ranked_df, within, "position")

    rank = F.rank().over(Window.partitionBy(*within).orderBy(*order))
    return _dispatch_by_group_size(
        rows, within, {"position": rank.cast("bigint")}, apply_range_sort
    )


def add_neighbour(
    rows: DataFrame,
    order: SortOrder,
    within: Sequence[str],
    columns: Sequence[str],
    step: int = -1,
) -> DataFrame:
    """Add ``position`` and a ``neighbour`` struct holding ``columns`` from the row at offset ``step``.

    The struct is null when the offset falls outside the group.
    """
    values = F.struct(*columns)

    def apply_range_sort(large_df: DataFrame) -> DataFrame:
        numbered_df = _to_group_position(
            _add_global_index(large_df, [*within, *order]), within, "position"
        )
        shifted_df = numbered_df.select(
            *within,
            (F.col("position") - step).alias("position"),
            values.alias("neighbour"),
        )
        return lookup_join(numbered_df, shifted_df, [*within, "position"], "left")

    neighbour = F.lead(values, step).over(Window.partitionBy(*within).orderBy(*order))
    window_columns = {"position": position_in(within, order), "neighbour": neighbour}
    return _dispatch_by_group_size(rows, within, window_columns, apply_range_sort)


def top(
    rows: DataFrame, order: SortOrder, within: Sequence[str], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, with their ``position``.

    No skew check is needed: Spark limits each group to ``size`` rows per task before the
    shuffle, for sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    top_df = rows.withColumn("position", position).filter(F.col("position") <= size)
    return top_df.withColumn("position", F.col("position").cast("bigint"))


def position_in(within: Sequence[str], order: SortOrder) -> Column:
    """Return a ``row_number`` window expression, for groups known to be small such as the weeks of a year."""
    return (
        F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("bigint")
    )


def _dispatch_by_group_size(
    rows: DataFrame,
    within: Sequence[str],
    window_columns: dict[str, Column],
    apply_range_sort: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``window_columns`` to small groups, and the same columns to large groups via ``apply_range_sort``."""
    if not within:
        return apply_range_sort(rows)
    group_sizes = rows.groupBy(*within).count()
    max_group_size, total_rows = (
        group_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    conf = rows.sparkSession.conf
    auto_threshold = total_rows // (4 * int(conf.get("spark.sql.shuffle.partitions")))
    skew_threshold = int(
        conf.get(MAX_GROUP_ROWS_KEY, None)
        or max(auto_threshold, _DEFAULT_MAX_GROUP_ROWS)
    )
    if max_group_size <= skew_threshold:
        return rows.withColumns(window_columns)
    hot_keys, _ = materialize_with_count(
        group_sizes.filter(F.col("count") > skew_threshold).drop("count")
    )
    small_df, large_df = (
        lookup_join(rows, hot_keys, within, how) for how in ("left_anti", "left_semi")
    )
    return small_df.withColumns(window_columns).unionByName(apply_range_sort(large_df))


def _add_global_index(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``_index``, a 0-based global row index sorted by ``order``.

    The checkpoint fixes the sampled range boundaries, so the partition sizes computed here
    remain valid when the rows are read again. Only one count per partition is collected to
    the driver.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    # The id encodes the partition id in its upper bits and the row's index within the partition in the lower 33.
    partition_id = F.shiftright("_id", 33).cast("int")
    local_index = F.col("_id").bitwiseAND(2**33 - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return sorted_df.withColumn(
        "_index", F.lit(list(offsets))[partition_id] + local_index
    ).drop("_id")


def _to_group_position(
    indexed_df: DataFrame, within: Sequence[str], name: str
) -> DataFrame:
    """Convert the global ``_index`` to a 1-based position within each group."""
    if not within:
        return indexed_df.withColumn(name, F.col("_index") + 1).drop("_index")
    # There are few large groups. With accurate statistics, Spark broadcasts their offsets and avoids a shuffle.
    group_offsets, _ = materialize_with_count(
        indexed_df.groupBy(*within).agg(F.min("_index").alias("_start"))
    )
    position = F.col("_index") - F.col("_start") + 1
    return (
        lookup_join(indexed_df, group_offsets, within)
        .withColumn(name, position)
        .drop("_index", "_start")
    )
