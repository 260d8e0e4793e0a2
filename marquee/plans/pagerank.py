"""PageRank on an unweighted co-membership graph: members are neighbours if they share any group.

Small groups are expanded into edges between their members, which produces a bounded number of
edges per membership. Large groups are never expanded: their scores are propagated as sums.

The worst case is many large groups that overlap at random, so that few members have the same set
of groups. The number of crowd pairs (see ``_Crowds``) then approaches the number of neighbour pairs,
which any exact distinct-neighbour count must process. The pairs are generated and aggregated evenly
across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.keyed import broadcast_if_small, lookup_join, set_fingerprint
from marquee.plans.workspace import materialize, materialize_with_count

_ITERATIONS_PER_CHECKPOINT = 5
_LARGE_GROUPS_PER_SALT = 16


def pagerank(
    memberships: DataFrame,
    member_col: str,
    group_col: str,
    iterations: int,
    damping: float,
    small_group: int = 64,
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each member with at least one neighbour.

    Memberships must be distinct. ``small_group`` is the maximum size of a group that is expanded
    into edges; it affects only the execution plan, not the result.
    """
    # Use numeric node ids: they are much cheaper than strings as join and grouping keys in every iteration.
    members = memberships.select(member_col).distinct()
    nodes = materialize(members.withColumn("node", F.monotonically_increasing_id()))
    group_sizes = memberships.groupBy(group_col).agg(F.count("*").alias("size"))
    node_memberships = lookup_join(
        lookup_join(memberships, group_sizes, [group_col]), nodes, [member_col]
    )
    node_memberships = materialize(
        node_memberships.select("node", F.col(group_col).alias("group"), "size")
    )

    large_group_memberships = node_memberships.filter(F.col("size") > small_group)
    large_groups = (
        None
        if large_group_memberships.isEmpty()
        else _Crowds(large_group_memberships.drop("size"))
    )
    edges = _build_edges(node_memberships.filter(F.col("size").between(2, small_group)))
    edges = materialize(large_groups.uncovered(edges) if large_groups else edges)
    scores = _run_power_iterations(edges, large_groups, iterations, damping)
    return nodes.join(scores, "node").select(member_col, "degree", "score")


def _build_edges(memberships: DataFrame) -> DataFrame:
    return (
        memberships.groupBy("group")
        .agg(F.collect_list("node").alias("nodes"))
        .select(F.explode("nodes").alias("node"), "nodes")
        .select(
            "node", F.explode(F.array_remove("nodes", F.col("node"))).alias("neighbour")
        )
        .distinct()
    )


def _run_power_iterations(
    edges: DataFrame, large_groups: "_Crowds | None", iterations: int, damping: float
) -> DataFrame:
    degree_counts = edges.select("node", F.lit(1).alias("amount"))
    if large_groups:
        degree_counts = degree_counts.unionByName(large_groups.degrees())
    degrees = materialize(
        degree_counts.groupBy("node").agg(F.sum("amount").alias("degree"))
    )
    n_nodes = degrees.count()
    # Attach the destination node's degree to each edge to avoid a join in every iteration.
    edges_with_degree = materialize(lookup_join(edges, degrees, ["node"]))

    uniform_score = 1 / max(n_nodes, 1)
    contrib = (F.col("score") / F.col("degree")).alias("amount")
    new_score = ((1 - damping) * uniform_score + damping * F.sum("amount")).alias(
        "score"
    )
    scores = degrees.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        contribs = scores.select("node", contrib).withColumnRenamed("node", "neighbour")
        incoming = lookup_join(
            edges_with_degree, broadcast_if_small(contribs, n_nodes), ["neighbour"]
        ).drop("neighbour")
        if large_groups:
            incoming = incoming.unionByName(
                large_groups.from_neighbours(scores.select("node", "degree", contrib))
            )
        scores = incoming.groupBy("node", "degree").agg(new_score)
        if large_groups:
            scores, _ = materialize_with_count(scores)
        elif iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores


def self_join_on_group(groups: DataFrame) -> DataFrame:
    """Self-join ``groups`` on ``group`` and return the ``(crowd, other_crowd)`` pairs.

    The input is small and the output large, so adaptive query execution would process each group in
    one task. To avoid this, each group is salted in proportion to its size and the partition count is fixed.
    """
    salt_counts = groups.groupBy("group").agg(
        F.ceil(F.count("*") / _LARGE_GROUPS_PER_SALT).alias("n_salts")
    )
    with_salt_counts = lookup_join(groups, salt_counts, ["group"])
    left_df = with_salt_counts.select(
        "group", F.pmod(F.xxhash64("crowd"), "n_salts").alias("salt"), "crowd"
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
    right_df = with_salt_counts.select(
        "group", exploded_salt, F.col("crowd").alias("other_crowd")
    )
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_df, right_df = (
        df.repartition(n_partitions, "group", "salt") for df in (left_df, right_df)
    )
    return left_df.join(right_df, ["group", "salt"]).select("crowd", "other_crowd")


class _Crowds:
    """Aggregates over distinct neighbours in large groups without building their edges.

    A crowd is an equivalence class of nodes that belong to exactly the same large groups. A node's
    neighbours are the members of all distinct crowds that share a group with its own, excluding the
    node itself. A lone group of any size therefore reduces to one crowd and one sum.
    """

    def __init__(self, memberships: DataFrame):
        self._crowds = materialize(
            memberships.groupBy("node").agg(set_fingerprint("group").alias("crowd"))
        )
        groups = (
            lookup_join(memberships, self._crowds, ["node"])
            .select("group", "crowd")
            .distinct()
        )
        self._overlaps = materialize(self_join_on_group(materialize(groups)).distinct())

    def uncovered(self, edges: DataFrame) -> DataFrame:
        """The links between nodes that share no large group, and so are not counted here."""
        joined_df = lookup_join(edges, self._crowds, ["node"], "left")
        joined_df = lookup_join(
            joined_df,
            self._crowds.toDF("neighbour", "other_crowd"),
            ["neighbour"],
            "left",
        )
        return lookup_join(
            joined_df, self._overlaps, ["crowd", "other_crowd"], "left_anti"
        ).select(*edges.columns)

    def degrees(self) -> DataFrame:
        """Return each node's count of distinct neighbours in large groups, as ``amount``."""
        return self.from_neighbours(
            self._crowds.select("node", F.lit(1).alias("amount"))
        )

    def from_neighbours(self, contribs: DataFrame) -> DataFrame:
        """Replace each node's ``amount`` with the sum of its neighbours' amounts."""
        joined_df = contribs.join(self._crowds, "node")
        crowd_totals = joined_df.groupBy(F.col("crowd").alias("other_crowd")).agg(
            F.sum("amount").alias("total")
        )
        adjacent_totals = lookup_join(self._overlaps, crowd_totals, ["other_crowd"])
        neighbour_sums = adjacent_totals.groupBy("crowd").agg(
            F.sum("total").alias("total")
        )
        incoming = lookup_join(joined_df, neighbour_sums, ["crowd"]).withColumn(
            "amount", F.col("total") - F.col("amount")
        )
        return incoming.select(*contribs.columns)
