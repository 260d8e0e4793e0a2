"""Exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Neighbours in Gray order share most of their leading bits. The index groups them into a tree and
stores each group's common bits in its node. A search accumulates the Hamming distance as it descends
and prunes a subtree once the maximum distance is exceeded (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", 2015).

A single ordering would replicate each fingerprint to thousands of partitions. However, fingerprints within
``d`` bits agree on at least ``k`` of ``d + k`` blocks (Manku, Jain and Das Sarma, 2007). For each combination
of ``k`` blocks, fingerprints that agree on those blocks form a *segment*, which is sorted in Gray order
and searched independently. A larger ``k`` keeps segments small as the corpus grows.

Each ordering is split into *pages* of bounded size. When a segment spans several pages, as with a large
cluster of near-duplicates, its page pairs are searched separately and distributed across tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import find_run_bounds
from marquee.llm.workers import prepare_workers
from marquee.plans.components import label_components
from marquee.plans.workspace import materialize

_FANOUT = 4
_VISIT_BATCH_SIZE = 2**16
# Per fingerprint, searching a segment of this size costs about as much as one additional ordering.
_SEGMENT_ROWS_PER_ORDERING = 256
_PAGE_SCHEMA = "blocks long, first long, last long, shared long, members array<long>"


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = 2048,
    agreeing_blocks: int | None = None,
) -> DataFrame:
    """Return ``(node, other)`` edges spanning each near-duplicate cluster of the distinct fingerprints in ``node``.

    Every pair within ``max_distance`` bits is found, but each search emits only a spanning forest of
    its matches, so the output is not quadratic in cluster size. The other parameters only affect
    performance; ``agreeing_blocks`` defaults to the lowest-cost value for the number of fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    prepare_workers(fingerprints.sparkSession)
    agreeing_blocks = agreeing_blocks or choose_agreeing_blocks(
        fingerprints.count(), max_distance
    )
    masks = F.lit(_build_block_masks(max_distance, agreeing_blocks)).cast("array<long>")
    entries = _with_gray_rank(fingerprints.select("node")).withColumn(
        "blocks", F.explode(masks)
    )
    sort_keys = ["blocks", F.expr("node & blocks"), "rank"]
    sorted_df = (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("rank")
    )
    # Range partition boundaries are sampled, so materialize the pages to keep them stable across uses.
    pages = materialize(
        sorted_df.mapInArrow(
            partial(_split_into_pages, page_size=page_size), _PAGE_SCHEMA
        )
    )

    searches = pages.select("blocks", "members", F.lit(None).alias("queries")).union(
        _find_candidate_page_pairs(pages, max_distance)
    )
    return searches.mapInArrow(
        partial(_search_pages, max_distance=max_distance), "node long, other long"
    )


def choose_agreeing_blocks(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of agreeing blocks that best balances the number of orderings against segment size."""

    def estimate_cost(n_agreeing: int) -> float:
        segment_size = n_fingerprints / 2 ** (
            64 * n_agreeing / (max_distance + n_agreeing)
        )
        return math.comb(max_distance + n_agreeing, n_agreeing) * (
            1 + segment_size / _SEGMENT_ROWS_PER_ORDERING
        )

    return min(range(1, 65 - max_distance), key=estimate_cost)


class GrayIndex:
    """Hierarchical index over fingerprints that are already sorted in Gray order.

    Each node stores the bits common to all its fingerprints, excluding those covered by its ancestors,
    so the masks along a root-to-leaf path cover each bit exactly once.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._levels = []
        and_bits, or_bits = fingerprints, fingerprints
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), _FANOUT)
            parent_and = np.bitwise_and.reduceat(and_bits, group_starts)
            parent_or = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_diff_mask = np.repeat(parent_and ^ parent_or, _FANOUT)[
                : len(and_bits)
            ]
            self._levels.append((and_bits, ~(and_bits ^ or_bits) & parent_diff_mask))
            and_bits, or_bits = parent_and, parent_or
        self._levels.append((and_bits, ~(and_bits ^ or_bits)))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) index pairs within ``max_distance`` that agree on ``exact_bits``."""
        zeros = np.zeros(len(queries), np.int64)
        stack = [(len(self._levels) - 1, np.arange(len(queries)), zeros, zeros)]
        while stack:
            level, query_idx, node_idx, distance = stack.pop()
            patterns, masks = self._levels[level]
            diff_bits = (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distance <= max_distance) & (diff_bits & np.uint64(exact_bits) == 0)
            )
            if level == 0:
                yield query_idx[matches], node_idx[matches]
                continue
            for start in range(0, len(matches), _VISIT_BATCH_SIZE):
                parents = matches[start : start + _VISIT_BATCH_SIZE]
                children = (
                    node_idx[parents, None] * _FANOUT + np.arange(_FANOUT)
                ).ravel()
                in_bounds = children < len(self._levels[level - 1][0])
                parents = np.repeat(parents, _FANOUT)[in_bounds]
                stack.append(
                    (
                        level - 1,
                        query_idx[parents],
                        children[in_bounds],
                        distance[parents],
                    )
                )


def _build_block_masks(max_distance: int, agreeing_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    blocks = [
        block.sum() for block in np.array_split(bits, max_distance + agreeing_blocks)
    ]
    return (
        np.array(list(combinations(blocks, agreeing_blocks)))
        .sum(axis=1)
        .view(np.int64)
        .tolist()
    )


def _with_gray_rank(df: DataFrame) -> DataFrame:
    """Add the ``rank`` of ``node`` in the reflected Gray code, computed as a prefix XOR from the highest bit."""
    df = df.withColumn("rank", F.col("node"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return df


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Split each ordering into pages of consecutive fingerprints, each with a mask of its members' common bits."""
    for batch in batches:
        block_masks, nodes = batch["blocks"].to_numpy(), batch["node"].to_numpy()
        starts = np.concatenate(
            [
                np.arange(start, end, page_size)
                for start, end in pairwise(find_run_bounds(block_masks))
            ]
        )
        bounds = np.append(starts, len(nodes))
        yield pa.record_batch(
            {
                "blocks": block_masks[starts],
                "first": nodes[starts],
                "last": nodes[bounds[1:] - 1],
                "shared": ~(
                    np.bitwise_and.reduceat(nodes, starts)
                    ^ np.bitwise_or.reduceat(nodes, starts)
                ),
                "members": pa.ListArray.from_arrays(bounds.astype(np.int32), nodes),
            }
        )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return ``members`` and ``queries`` for page pairs that share a segment and may be within ``max_distance``.

    Pages form the top level of the index and are pruned by their common bits like any other node.
    """
    # Only the first and last segments of a page can extend into another page.
    boundary_segments = F.expr(
        "explode(array_distinct(array(first & blocks, last & blocks)))"
    )
    left_pages = pages.select(
        "blocks", "first", "shared", boundary_segments.alias("stretch")
    )
    right_pages = left_pages.withColumnsRenamed(
        {"first": "their_first", "shared": "their_shared"}
    )
    distance_lower_bound = F.expr(
        "bit_count((first ^ their_first) & shared & their_shared)"
    )
    pairs = left_pages.join(right_pages, ["blocks", "stretch"]).filter(
        (F.col("first") < F.col("their_first")) & (distance_lower_bound <= max_distance)
    )
    members = pages.select("blocks", "first", "members")
    pairs = pairs.join(members, ["blocks", "first"])
    pairs = pairs.join(
        members.toDF("blocks", "their_first", "queries"), ["blocks", "their_first"]
    )
    return pairs.hint("rebalance", "first", "their_first").select(
        "blocks", "members", "queries"
    )


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Match each row's ``members`` against its ``queries``, or against each other if ``queries`` is null."""
    for batch in batches:
        for block_mask, members, queries in zip(
            batch["blocks"].to_pylist(), batch["members"], batch["queries"]
        ):
            nodes = np.concatenate(
                [page.values.to_numpy() for page in (members, queries) if page.is_valid]
            )
            bits = nodes.view(np.uint64)
            roots = np.arange(len(nodes))
            query_offset = len(members) if queries.is_valid else 0
            index = GrayIndex(bits[: len(members)])
            for query_idx, member_idx in index.search(
                bits[query_offset:], max_distance, exact_bits=block_mask % 2**64
            ):
                roots = label_components(
                    roots[query_offset + query_idx], roots[member_idx], len(nodes)
                )[roots]
            yield pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
                nodes != nodes[roots]
            )
