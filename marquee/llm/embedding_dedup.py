"""Embedding near-duplicate detection using learnt binary codes for candidates and exact cosine reranking.

Identical vectors are deduplicated first and weighted by their row count. The hash tables from
:mod:`~marquee.llm.quantisation` are built from ids only, and a vector is shuffled only to buckets
with more than one member. Large buckets are split into blocks, and each pair of blocks forms a
*tile*, so a task compares at most two blocks at a time. Each tile emits link counts and a spanning
forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import from_matrix, find_run_bounds
from marquee.llm.quantisation import Quantiser, fit_itq_quantiser
from marquee.llm.vectors import is_finite_nonzero, to_matrix, normalise_rows
from marquee.llm.workers import prepare_workers
from marquee.plans.components import label_components, with_roots
from marquee.plans.keyed import lookup_join
from marquee.plans.workspace import materialize

_BUCKET_KEYS = ["scope", "table", "substring"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.999,
    max_tables: int = 32,
    sample_rows: int = 8192,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return ``key``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two vectors are linked if the index returns them as candidates and their double-precision cosine similarity
    is at least ``threshold``. If ``within`` is set, they must also share a non-null value in that column.
    ``n_links`` is the number of other rows linked directly. ``component_id`` is the minimum key in
    the connected component, and the row with that key is marked ``kept``.

    The quantiser is fitted on at most ``sample_rows`` vectors, but every vector is indexed. Recall is about
    ``recall`` for pairs at the threshold, higher for more similar pairs, and 100% for identical vectors.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked,
    nor are vectors of different dimensions. Duplicate rows are preserved and linked to each other. A row
    with a null key has no links, has a null component and is not marked ``kept``. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be a cosine above 0")
    prepare_workers(embeddings.sparkSession)
    group_col = F.col(within) if within else F.lit(0)
    is_valid = (
        is_finite_nonzero(vector) & group_col.isNotNull() & F.col(key).isNotNull()
    )
    # Identify exact duplicates by a 128-bit fingerprint to keep the join key small.
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(seed), group_col, vector).alias(f"half{seed}")
            for seed in (1, 2)
        )
    )
    hashed_df = embeddings.select(
        F.col(key).alias("key"),
        F.when(is_valid, content_hash).alias("content"),
        F.xxhash64(group_col, F.size(vector)).alias("scope"),
        F.col(vector).alias("vector"),
    )
    distinct_df = materialize(
        hashed_df.filter(F.col("content").isNotNull())
        .groupBy("content", "scope")
        .agg(
            F.min("key").alias("node"),
            F.count("*").alias("weight"),
            F.any_value("vector").alias("vector"),
        )
    )
    encoded_df = _with_substrings(
        distinct_df,
        _fit_quantiser_on_sample(
            distinct_df, threshold, recall, max_tables, sample_rows
        ),
    )
    node_type = distinct_df.schema["node"].dataType.simpleString()
    edges = materialize(
        _build_tiles(encoded_df, block_rows).mapInArrow(
            partial(_rerank, threshold=threshold),
            f"node {node_type}, other {node_type}, linked long",
        )
    )

    nodes = with_roots(
        distinct_df.select("content", "node", "weight"), edges.select("node", "other")
    )
    nodes = materialize(
        nodes.join(
            edges.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
        )
    )
    components = lookup_join(
        nodes, nodes.groupBy("root").agg(F.min("node").alias("smallest")), ["root"]
    )
    component_id = F.coalesce("smallest", "key")
    return lookup_join(
        hashed_df.select("key", "content"), components, ["content"], "left"
    ).select(
        F.col("key").alias(key),
        (F.zeroifnull("linked") + F.zeroifnull(F.col("weight") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("key") == component_id, F.lit(False)).alias("kept"),
    )


def _fit_quantiser_on_sample(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    max_tables: int,
    sample_rows: int,
) -> Quantiser:
    n_vectors = distinct_df.count()
    # Prefilter to about twice the sample size to avoid every task sending a full sample.
    sample_bucket = F.pmod("content.half1", F.lit(max(n_vectors, 1)))
    sample_df = (
        distinct_df.filter(sample_bucket < 2 * sample_rows)
        .orderBy("content.half2")
        .limit(sample_rows)
    )
    vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
    if not len(vectors):
        return Quantiser(np.zeros(1), np.zeros((1, 0)), 1)
    most_common_dim = int(np.bincount(vectors.value_lengths()).argmax())
    return fit_itq_quantiser(
        normalise_rows(to_matrix(vectors, most_common_dim)),
        n_vectors,
        threshold,
        recall,
        max_tables,
    )


def _with_substrings(distinct_df: DataFrame, quantiser: Quantiser) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_substrings(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            quantiser.keys(normalise_rows(to_matrix(vectors, len(quantiser.centre))))
        )

    # Materialize the codes: a pair is counted in the first table where it collides, and all tiles must agree on it.
    return materialize(
        distinct_df.drop("content").withColumn(
            "substrings", compute_substrings("vector")
        )
    )


def _build_tiles(encoded_df: DataFrame, block_rows: int) -> DataFrame:
    """Return each tile's members and their vectors, partitioned and sorted by tile."""
    entries = encoded_df.select(
        "node", "scope", F.posexplode("substrings").alias("table", "substring")
    )
    bucket_sizes = entries.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > 1)
    n_blocks = F.ceil(F.col("count") / block_rows)
    members = lookup_join(entries, bucket_sizes, _BUCKET_KEYS).select(
        "node",
        *_BUCKET_KEYS,
        F.pmod(F.xxhash64("node"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("partner"),
    )
    tiled_df = members.selectExpr(
        "*",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )
    return (
        tiled_df.drop("partner")
        .join(encoded_df.drop("scope"), "node")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _rerank(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted link count (``linked``) and component root (``other``) of each linked node per tile."""
    for batch, bounds in _rebatch_by_tile(batches):
        vectors = normalise_rows(to_matrix(batch["vector"]))
        substrings = batch["substrings"].flatten().to_numpy().reshape(len(batch), -1)
        tables, blocks, weights = (
            batch[name].to_numpy() for name in ("table", "block", "weight")
        )
        is_cross_block = batch["low_block"].to_numpy() != batch["high_block"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, end in pairwise(bounds.tolist()):
            tile = slice(start, end)
            adjacency = vectors[tile] @ vectors[tile].T >= threshold
            np.fill_diagonal(adjacency, False)
            if not adjacency.any():
                continue
            # Count each pair once: in the first table where it collides, in the tile for its two blocks.
            for earlier_keys in substrings[tile, : tables[start]].T:
                adjacency &= earlier_keys[:, None] != earlier_keys
            if is_cross_block[start]:
                adjacency &= blocks[tile, None] != blocks[tile]
            link_counts[tile] = adjacency @ weights[tile]
            roots[tile] = start + label_components(
                *np.nonzero(np.triu(adjacency)), end - start
            )
        nodes = batch["node"]
        yield pa.record_batch(
            {"node": nodes, "other": nodes.take(roots), "linked": link_counts}
        ).filter(link_counts > 0)


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so no tile spans two batches, and yield each batch with its tile boundaries."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = find_run_bounds(*(batch[name].to_numpy() for name in _TILE_KEYS))
        pending = [batch[bounds[-2] :]]
        if len(bounds) > 2:
            yield batch[: bounds[-2]], bounds[:-1]
    for batch in pending:
        yield batch, np.array([0, len(batch)])
