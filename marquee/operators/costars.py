"""Graph analyses of the co-star network."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.roles import get_cast_members
from marquee.plans.components import connected_components
from marquee.plans.keyed import broadcast_if_small, lookup_join, union_by_name
from marquee.plans.ordering import ranking_order
from marquee.plans.pagerank import pagerank
from marquee.plans.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_sum,
)

_LEVELS_PER_FOLD = 16


def costar_components(docs: DataFrame) -> DataFrame:
    """Assign each actor to a connected component, where actors are linked if they share a full cast."""
    return connected_components(
        get_cast_members(docs, "full_cast"), "actor_id", "release_id"
    )


def costar_influence(
    docs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for main cast actors. Edges are not weighted by the number of shared films."""
    scores = pagerank(
        get_cast_members(docs, "main_cast"),
        "actor_id",
        "release_id",
        iterations,
        damping,
    )
    return scores.withColumnRenamed("degree", "n_costars")


def costar_distance(docs: DataFrame) -> DataFrame:
    """Compute each main cast actor's shortest-path distance from the actor with the most releases.

    ``via_id`` is the actor's predecessor on that path. The breadth-first search traverses the
    bipartite actor-release graph, so it never generates actor pairs. Completed levels are
    periodically compacted into one DataFrame and their actors' roles are pruned, which bounds
    the query plan size and reduces the data that later levels scan.
    """
    cast_members = materialize(get_cast_members(docs, "main_cast"))
    actors = cast_members.groupBy("actor_id").agg(F.count("*").alias("n_releases"))
    roles = materialize(lookup_join(cast_members, actors, ["actor_id"]))

    source = actors.orderBy(*ranking_order("n_releases", "actor_id")).limit(1)
    frontier = source.withColumn("via_id", F.lit(None).cast("string"))
    compacted: list[DataFrame] = []
    levels: list[DataFrame] = []
    for distance in count():
        frontier, n_roles = materialize_with_sum(
            frontier.withColumn("distance", F.lit(distance)), "n_releases"
        )
        levels.append(frontier)
        # n_roles is an upper bound on both the frontier size and the number of releases it reaches.
        if not n_roles:
            break
        if len(levels) > _LEVELS_PER_FOLD:
            visited = union_by_name(levels[:-1])
            roles, _ = materialize_with_count(
                lookup_join(roles, visited, ["actor_id"], "left_anti")
            )
            compacted = [
                materialize(union_by_name([*compacted, visited]).hint("rebalance"))
            ]
            levels = levels[-1:]
        frontier_ids = broadcast_if_small(frontier.select("actor_id"), n_roles)
        releases = (
            lookup_join(roles, frontier_ids, ["actor_id"], "left_semi")
            .groupBy("release_id")
            .agg(F.min("actor_id").alias("via_id"))
        )
        neighbours = lookup_join(
            roles, broadcast_if_small(releases, n_roles), ["release_id"]
        )
        # Any neighbour that was already visited must be in one of the last two levels.
        frontier = (
            union_by_name([neighbours, *levels[-2:]])
            .groupBy("actor_id", "n_releases")
            .agg(F.min("via_id").alias("via_id"), F.count("distance").alias("n_visits"))
            .filter(F.col("n_visits") == 0)
            .drop("n_visits")
        )
    return actors.join(union_by_name([*compacted, *levels]), "actor_id", "left").select(
        "actor_id", "distance", "via_id"
    )
