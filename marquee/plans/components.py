"""Connected components by randomised contraction.

Each iteration merges every node into its neighbour with the smallest hash, which removes a
constant fraction of the nodes on average. Even a long chain therefore takes a logarithmic number
of iterations, each over a smaller graph (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Before merging, each task contracts the edges in its partition into
star graphs, which eliminates most of the iterations.
"""

import math
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.keyed import lookup_join
from marquee.plans.workspace import materialize, materialize_with_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Session config: the number of edges each task contracts, which bounds its memory usage.
MAX_TASK_EDGES_KEY = "spark.marquee.maxTaskEdges"
_DEFAULT_MAX_TASK_EDGES = "500000"


def connected_components(
    memberships: DataFrame, member_column: str, group_column: str
) -> DataFrame:
    """Label each member with its ``component``: the smallest member reachable through shared groups.

    Each group becomes a star graph around one of its members, so it needs only one edge per
    member. Null groups create no edges. ``component_size`` is the component's member count.
    """
    memberships = materialize(
        memberships.select(F.col(member_column).alias("node"), group_column)
    )
    non_null_memberships = memberships.where(F.col(group_column).isNotNull())
    hubs = non_null_memberships.groupBy(group_column).agg(F.min("node").alias("other"))
    edges = lookup_join(non_null_memberships, hubs, [group_column]).select(
        "node", "other"
    )

    node_roots = materialize(with_roots(memberships.select("node").distinct(), edges))
    components = node_roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        lookup_join(node_roots, components, ["root"])
        .drop("root")
        .withColumnRenamed("node", member_column)
    )


def with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``root`` to distinct ``nodes``, shared by all nodes connected by ``edges`` (``node``, ``other``)."""
    node_parents = nodes.join(_find_roots(edges), "node", "left")
    return node_parents.withColumn("root", F.coalesce("parent", "node")).drop("parent")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` for every node with a neighbour, with one parent per component."""
    edges_per_task = int(
        edges.sparkSession.conf.get(MAX_TASK_EDGES_KEY, _DEFAULT_MAX_TASK_EDGES)
    )
    parent_mappings = []
    for seed in count():
        distinct_edges, n_edges = materialize_with_count(
            edges.where(F.col("node") != F.col("other")).distinct()
        )
        n_tasks = max(1, math.ceil(n_edges / edges_per_task))
        hash_columns = {
            f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in distinct_edges.columns
        }
        hashed_edges = distinct_edges.repartition(n_tasks).withColumns(hash_columns)
        star_edges = materialize(
            hashed_edges.mapInPandas(
                _contract_local_components, hashed_edges.drop("node_hash").schema
            )
        )
        if n_tasks == 1:
            # The remaining graph fits in one task, so its local components are the global ones.
            parent_mappings.append(
                star_edges.select("node", F.col("other").alias("parent"))
            )
            break
        min_hash_neighbour = F.min_by("other", F.struct("other_hash", "other"))
        parent_mappings.append(
            materialize(
                star_edges.groupBy("node").agg(min_hash_neighbour.alias("parent"))
            )
        )
        edges = _replace_with_parents(
            _replace_with_parents(
                star_edges.drop("other_hash"), "node", parent_mappings[-1]
            ),
            "other",
            parent_mappings[-1],
        )

    # Compose the mappings in reverse order, so that every join but the last is between two small tables.
    roots = parent_mappings.pop()
    while parent_mappings:
        roots = _replace_with_parents(parent_mappings.pop(), "parent", roots)
    return roots


def _replace_with_parents(
    rows: DataFrame, node_column: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in ``node_column`` with its parent, if it has one."""
    parent_lookup = parents.select(
        F.col("node").alias(node_column), F.col("parent").alias("_next")
    )
    return (
        lookup_join(rows, parent_lookup, [node_column], "left")
        .withColumn(node_column, F.coalesce("_next", node_column))
        .drop("_next")
    )


def _contract_local_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Link each node directly to the node with the smallest hash in its partition-local component."""
    if not (batches := list(batches)):
        return
    edges = pd.concat(batches)
    endpoints = np.concatenate([edges["node"], edges["other"]])
    hashes = np.concatenate([edges["node_hash"], edges["other_hash"]])
    hash_order = np.argsort(hashes)
    codes = np.empty(len(endpoints), dtype=np.int64)
    codes[hash_order], nodes = pd.factorize(endpoints[hash_order])
    node_hashes = np.empty(len(nodes), dtype=np.int64)
    node_hashes[codes] = hashes
    roots = label_components(*codes.reshape(2, -1), len(nodes))
    yield pd.DataFrame(
        {"node": nodes, "other": nodes[roots], "other_hash": node_hashes[roots]}
    )


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each of the ``n_nodes`` nodes with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[left], roots[right]):
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
