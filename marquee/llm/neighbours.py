"""Cosine nearest-neighbour search using one vantage-point tree per shard (Yianilos, 1993).

On the unit sphere, higher cosine similarity means smaller chord distance, which obeys the triangle inequality.
Each node splits its vectors at their median distance from a vantage point. For a query at distance ``d``
from that point, the distance to any vector in a subtree spanning ``[near, far]`` is at least
``max(near - d, d - far)``. The subtree is pruned when ``relaxation`` times this lower bound exceeds the
distance to the query's current k-th neighbour.

Queries are not shuffled to the shards: each task streams them from a table in the shared folder. Shards are
searched in *waves* of increasing size. A query's k-th neighbour from earlier waves sets a threshold (``bar``)
that later trees use for pruning and must beat. Each wave therefore returns about as many rows as the
previous one, despite searching many more shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import concat_ranges, find_run_bounds
from marquee.llm.vectors import is_finite_nonzero, to_matrix, normalise_rows
from marquee.llm.workers import resolve_filesystem, prepare_workers
from marquee.plans.ordering import top
from marquee.plans.workspace import materialize, new_scratch_path
from marquee.sources.files import qualify_path

# Floating-point tolerances, so that pruning and prefiltering never drop a tie.
_COSINE_TOLERANCE = 1e-12
_CHORD_TOLERANCE = 1e-6
# Inputs with up to this many vector components use one shard. Above it, shard count and size grow at the same rate.
_MIN_SHARD_SIZE = 2**16
_QUERY_BATCH_SIZE = 4096


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    relaxation: float = 1.0,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = 2**23,
    wave_growth: int = 16,
) -> DataFrame:
    """Return each query's ``k`` nearest ``candidates`` as ``query_id``, ``rank``, ``key_col`` and ``score``.

    ``score`` is the double-precision cosine similarity of the original vectors; ties go to the smaller key.
    A query never matches its own key. The search is exact when ``relaxation`` is 1. Larger values prune
    more, and return neighbours whose chord distances are within that factor of the true neighbours'.

    Candidates are hash-partitioned into shards of up to about ``shard_values`` components; the shard count depends
    only on the data. Each candidate is shuffled once and each tree is built once. All queries are then streamed
    from the shared folder, which must be accessible to pyarrow. Each wave multiplies the number of shards
    searched by ``wave_growth``: larger values mean fewer waves, but more neighbours to merge after each.

    Rows with a null key are excluded, as are vectors that are null, empty or zero, or contain null or
    non-finite components. Only vectors of the same dimension are compared. Results are deduplicated by key,
    keeping the best score. A query with fewer than ``k`` candidates returns all of them, so an empty input
    on either side produces no rows. Other columns are ignored.
    """
    if k < 1 or relaxation < 1 or wave_growth < 2:
        raise ValueError(
            "k and the relaxation must be at least 1, and the growth of waves at least 2"
        )
    spark = queries.sparkSession
    prepare_workers(spark)
    query_df, candidate_df = (
        _filter_valid_vectors(df, key_col, vector_col) for df in (queries, candidates)
    )
    key_type = query_df.union(candidate_df).schema["key"].dataType.simpleString()
    query_df, candidate_df = (
        df.withColumn("key", F.col("key").cast(key_type))
        for df in (query_df, candidate_df)
    )
    n_values = candidate_df.agg(F.sum("length")).first()[0] or 1
    n_shards = math.ceil(
        max(n_values / shard_values, math.sqrt(n_values / _MIN_SHARD_SIZE))
    )
    sharded_df = candidate_df.withColumn(
        "shard", F.pmod(F.hash("key"), F.lit(n_shards))
    )

    schema = f"query_id {key_type}, key {key_type}, score double"
    top_k_df = spark.createDataFrame([], f"{schema}, position long").limit(0)
    start_shard = 0
    while start_shard < n_shards:
        end_shard = min(max(start_shard, 1) * wave_growth, n_shards)
        folder = _write_queries(query_df, top_k_df.filter(F.col("position") == k))
        matches_df = (
            sharded_df.filter(F.col("shard").between(start_shard, end_shard - 1))
            .repartitionById(end_shard - start_shard, F.col("shard") - start_shard)
            .sortWithinPartitions("length")
            .mapInArrow(
                partial(_search_shard, folder=folder, k=k, relaxation=relaxation),
                schema,
            )
        )
        merged_df = (
            matches_df.union(top_k_df.drop("position"))
            .groupBy("query_id", "key")
            .agg(F.max("score").alias("score"))
        )
        top_k_df = materialize(
            top(merged_df, [F.desc("score"), "key"], ["query_id"], k)
        )
        start_shard = end_shard
    return top_k_df.select(
        "query_id",
        F.col("position").cast("int").alias("rank"),
        F.col("key").alias(key_col),
        "score",
    )


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    valid_df = df.filter(is_finite_nonzero(vector_col) & F.col(key_col).isNotNull())
    return valid_df.select(
        F.col(key_col).alias("key"),
        F.col(vector_col).alias("vector"),
        F.size(vector_col).alias("length"),
    )


def _write_queries(query_df: DataFrame, kth_df: DataFrame) -> str:
    """Write each query with its k-th neighbour's score and key, if any, to a scratch table and return the path."""
    thresholds_df = kth_df.select(
        F.col("query_id").alias("key"),
        F.col("score").alias("bar"),
        F.col("key").alias("bar_key"),
    )
    folder = qualify_path(
        query_df.sparkSession, new_scratch_path(query_df.sparkSession)
    )
    query_df.join(thresholds_df, "key", "left").hint("rebalance").sortWithinPartitions(
        "length"
    ).write.parquet(folder)
    return folder


def _read_queries(folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    for file in filesystem.get_file_info(fs.FileSelector(path)):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=filesystem) as reader:
                yield from reader.iter_batches(_QUERY_BATCH_SIZE, use_threads=False)


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_bounds(np.asarray(batch["length"])))
    )
    return groupby(runs, lambda run: run["length"][0].as_py())


def _search_shard(
    offered: Iterator[pa.RecordBatch], folder: str, k: int, relaxation: float
) -> Iterator[pa.RecordBatch]:
    """Index a shard's candidates with one tree per vector dimension, then run the queries in ``folder`` in batches."""
    indexes = {
        dim: _ShardIndex(pa.Table.from_batches(batches), k)
        for dim, batches in _group_by_dimension(offered)
    }
    for dim, batches in _group_by_dimension(_read_queries(folder)):
        if dim in indexes:
            yield from (indexes[dim].answer(batch, relaxation) for batch in batches)


class _ShardIndex:
    """A search index over a shard's candidate vectors of the same dimension."""

    def __init__(self, candidates: pa.Table, k: int) -> None:
        # Sort by key so that breaking ties by position favours the smaller key.
        candidates = candidates.sort_by("key")
        # Over-fetch so that k distinct keys remain after removing self-matches and duplicates.
        self._wanted = int(
            np.sort(np.diff(find_run_bounds(candidates["key"].to_numpy())))[
                -(k + 1) :
            ].sum()
        )
        vectors = to_matrix(candidates["vector"])
        eligible = _limit_duplicates(vectors, self._wanted)
        self._keys = candidates["key"].combine_chunks().take(eligible)
        self._tree = VantagePointTree(vectors[eligible])

    def answer(self, queries: pa.RecordBatch, relaxation: float) -> pa.RecordBatch:
        """Return the neighbours that beat each query's threshold, excluding self-matches."""
        thresholds = queries["bar"].fill_null(-np.inf).to_numpy()
        query_idx, match_idx, scores = self._tree.search(
            to_matrix(queries["vector"]), self._wanted, relaxation, thresholds
        )
        query_keys = queries["key"].take(query_idx)
        match_keys = self._keys.take(match_idx)
        is_better = pc.or_kleene(
            pa.array(scores > thresholds[query_idx]),
            pc.less(match_keys, queries["bar_key"].take(query_idx)),
        )
        neighbours = pa.record_batch(
            {"query_id": query_keys, "key": match_keys, "score": scores}
        )
        return neighbours.filter(
            pc.and_(is_better, pc.not_equal(query_keys, match_keys))
        )


def _limit_duplicates(vectors: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` copies of each vector. Later copies always lose the tie-break."""
    as_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    order = np.argsort(as_bytes, kind="stable")
    bounds = find_run_bounds(as_bytes[order])
    return np.sort(order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), n))])


@dataclass(frozen=True)
class _Node:
    members: np.ndarray
    span: tuple[float, float]
    """Minimum and maximum distance of the members from the parent node's vantage point."""
    vantage: int = -1
    halves: tuple["_Node", ...] = ()


class VantagePointTree:
    """A vantage-point tree over the rows of a matrix, with vectorised batch search."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = 256) -> None:
        self._vectors = vectors
        self._units = normalise_rows(vectors)
        self._leaf_size = leaf_size
        self._root = self._grow(np.arange(len(vectors)), (0.0, 2.0))
        self.comparisons = 0
        """Running count of query-vector comparisons in leaf nodes."""

    def search(
        self,
        queries: np.ndarray,
        k: int,
        relaxation: float = 1.0,
        bars: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` matches per query as query indices, vector indices and cosine similarities.

        ``bars`` optionally sets a minimum cosine similarity for each query.
        """
        unit_queries = normalise_rows(queries)
        scores = np.full((len(queries), k), -np.inf)
        match_idx = np.full((len(queries), k), -1)
        if bars is not None:
            scores[:] = np.nextafter(bars, -np.inf)[:, None]

        def visit(
            node: _Node,
            query_idx: np.ndarray,
            min_dist: np.ndarray,
            on_path: np.ndarray,
            greedy_pass: bool,
        ) -> None:
            """Search a subtree, given a lower bound ``min_dist`` on each query's distance to it.

            ``on_path`` marks the queries that have taken the nearer child at every level so far.
            """
            within_radius = relaxation * (
                min_dist - _CHORD_TOLERANCE
            ) <= _chord_distance(scores[query_idx, -1])
            if greedy_pass:
                active = on_path
            else:
                active = within_radius if node.halves else within_radius & ~on_path
            query_idx = query_idx[active]
            min_dist = min_dist[active]
            on_path = on_path[active]
            if not len(query_idx):
                return
            if not node.halves:
                top_k = self._improve(
                    node,
                    queries[query_idx],
                    unit_queries[query_idx],
                    scores[query_idx],
                    match_idx[query_idx],
                )
                scores[query_idx], match_idx[query_idx] = top_k
                return
            distance = _chord_distance(
                unit_queries[query_idx] @ self._units[node.vantage]
            )
            inside = distance <= node.halves[0].span[1]
            for child, is_nearer in zip(node.halves, (inside, ~inside)):
                lower_bound = np.maximum(
                    child.span[0] - distance, distance - child.span[1]
                )
                visit(
                    child,
                    query_idx,
                    np.maximum(min_dist, lower_bound),
                    on_path & is_nearer,
                    greedy_pass,
                )

        # Each query first descends greedily to a single leaf to get an initial pruning radius.
        for greedy_pass in (True, False):
            visit(
                self._root,
                np.arange(len(queries)),
                np.zeros(len(queries)),
                np.ones(len(queries), bool),
                greedy_pass,
            )
        query_idx, rank = np.nonzero(match_idx >= 0)
        return query_idx, match_idx[query_idx, rank], scores[query_idx, rank]

    def _grow(self, members: np.ndarray, span: tuple[float, float]) -> _Node:
        if len(members) <= self._leaf_size:
            return _Node(members, span)
        # Members are sorted by distance from the parent's vantage point, and outliers make the best vantage points.
        vantage = members[-1]
        distances = _chord_distance(self._units[members] @ self._units[vantage])
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = (
            self._grow(members[half], (distances[half[0]], distances[half[-1]]))
            for half in halves
        )
        return _Node(members, span, vantage, tuple(children))

    def _improve(
        self,
        leaf: _Node,
        queries: np.ndarray,
        unit_queries: np.ndarray,
        scores: np.ndarray,
        match_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a leaf's vectors into each query's top k and return the updated scores and indices."""
        n_queries, k = scores.shape
        approx_scores = unit_queries @ self._units[leaf.members].T
        self.comparisons += approx_scores.size
        thresholds = scores[:, -1].copy()
        if len(leaf.members) > k:
            is_unset = np.isinf(thresholds)
            thresholds[is_unset] = np.partition(approx_scores[is_unset], -k, axis=1)[
                :, -k
            ]
        query_idx, member_idx = np.nonzero(
            approx_scores >= thresholds[:, None] - _COSINE_TOLERANCE
        )
        # Matrix product rounding depends on position. Rescore pairwise so identical vectors tie across shards.
        exact_scores = _cosine_similarity(
            queries[query_idx], self._vectors[leaf.members[member_idx]]
        )

        query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx)
        scores = np.append(scores, exact_scores)
        match_idx = np.append(match_idx, leaf.members[member_idx])
        order = np.lexsort((match_idx, -scores, query_idx))
        top_k = order[find_run_bounds(query_idx[order])[:-1, None] + np.arange(k)]
        return scores[top_k], match_idx[top_k]


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    )
