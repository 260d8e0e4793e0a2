"""Per-key row selection and joins that tolerate skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.workspace import materialize

# Session config: the maximum row count for broadcasting a narrow DataFrame of ids and numbers.
MAX_BROADCAST_ROWS_KEY = "spark.marquee.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = "200000"
# Spark's default input split size.
_SPLIT_BYTES = 128 * 2**20
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 2**19


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    This uses an aggregate rather than a window, so each task shuffles only one candidate per key,
    regardless of skew. All of the candidate's columns are shuffled, so select the required ones first.
    """
    return _select_row_per_key(rows, keys, F.max_by, order_by)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key; see :func:`get_last_per_key`."""
    return _select_row_per_key(rows, keys, F.min_by, order_by)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: Callable, order_by: str | Column
) -> DataFrame:
    non_key_fields = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(non_key_fields, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def winner(value_column: str, measure_column: str) -> Column:
    """Aggregate to the value with the greatest integer measure, breaking ties by the smallest value."""
    return F.min(
        F.struct(F.bitwise_not(measure_column), F.col(value_column).alias("value"))
    )["value"]


def set_fingerprint(member_column: str) -> Column:
    """Aggregate a group's members, which must be distinct, into a 128-bit fingerprint without collecting them."""
    return F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), member_column)) for seed in (1, 2))
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with a ``lookup`` table that has few rows per key.

    The join is null-safe, which also enables skew handling: adaptive execution only splits a
    skewed partition when both sides come directly from a shuffle, and a regular equi-join
    would reuse the partitioning of the aggregate that produced ``lookup`` instead.
    Spark's own size check decides whether to broadcast ``lookup``.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    join_condition = (
        keys_match if extra_condition is None else keys_match & extra_condition
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def intersect_keys(
    store: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``keys`` of a ``batch`` that also exist in a much larger ``store``.

    With the store on the left of the semi join, it is scanned without a shuffle as long as the batch
    is small. The result is never larger than the batch.
    """
    return lookup_join(
        store.select(*keys), batch.select(*keys).distinct(), keys, "left_semi"
    ).distinct()


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split large ``rows``, without shuffling them, into those whose ``keys`` may be in ``wanted`` and the rest.

    The Bloom filter has a bounded size, so it can be broadcast even when the keys cannot. There are no false
    negatives. The false positive rate is a few percent at five million keys and grows beyond that, so an exact
    check must follow. The keys must have the same types on both sides. Matching is null-safe.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = materialize(
        wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def can_broadcast(rows: DataFrame, row_count_bound: int) -> bool:
    """Check whether narrow ``rows`` can be broadcast, given an upper bound on their count."""
    return row_count_bound <= int(
        rows.sparkSession.conf.get(MAX_BROADCAST_ROWS_KEY, _DEFAULT_MAX_BROADCAST_ROWS)
    )


def broadcast_if_small(rows: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if ``row_count_bound`` is within the configured limit.

    Spark would switch to a broadcast join at runtime, but only after starting to shuffle the other side too.
    """
    return F.broadcast(rows) if can_broadcast(rows, row_count_bound) else rows


def repartition_if_small(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition expensive-to-parse input across all cores if its scan would leave some idle.

    Markup and JSON compress so well that one file split can take minutes to parse. Input with
    at least one split per core is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        rows.repartition(parallelism, unique_key)
        if estimated_bytes < parallelism * _SPLIT_BYTES
        else rows
    )


def with_pushdown_barrier(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters and projections from re-evaluating it.

    Predicate pushdown inlines a regular column's expression once for every reference in the
    filter. The output of a generator such as ``explode`` is never inlined.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))
