"""Compare co-star and similarity analyses with brute-force pairwise implementations."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.operators import costars, versions
from marquee.operators.roles import get_cast_members
from marquee.plans.pagerank import pagerank, self_join_on_group
from tests.builders import actor, doc, create_docs_df, values
from tests.comparison import assert_same_rows


def create_docs_with_casts(spark, casts: dict[str, set[str]]):
    entries = {
        release_id: [actor(actor_id) for actor_id in cast]
        for release_id, cast in casts.items()
    }
    rows = (
        doc(release_id, main_cast=cast, full_cast=cast)
        for release_id, cast in entries.items()
    )
    return create_docs_df(spark, *rows)


def random_casts(n_casts: int, n_actors: int, sizes: list[int]) -> dict[str, set[str]]:
    rng = random.Random(5)
    actor_ids = [f"pn{i:02}" for i in range(n_actors)]
    return {
        f"rl{i}": set(rng.sample(actor_ids, rng.choice(sizes))) for i in range(n_casts)
    }


def test_pagerank_is_exact_with_overlapping_large_and_small_casts(spark):
    casts = random_casts(30, 60, [1, 2, 2, 3, 3, 12]) | {"alone": {"hermit"}}
    adjacency = defaultdict(set)
    for src, dst in (pair for cast in casts.values() for pair in combinations(cast, 2)):
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(3):
        contributions = {
            a: sum(scores[b] / len(adjacency[b]) for b in adjacency[a])
            for a in adjacency
        }
        scores = {a: 0.15 / len(adjacency) + 0.85 * contributions[a] for a in adjacency}

    members_df = get_cast_members(create_docs_with_casts(spark, casts), "main_cast")
    actual_df = pagerank(
        members_df, "actor_id", "release_id", iterations=3, damping=0.85, small_group=3
    )
    assert_same_rows(
        actual_df.collect(), [(a, len(adjacency[a]), scores[a]) for a in adjacency]
    )


def test_costar_distance_breaks_ties_by_smallest_predecessor_id(spark):
    casts = [
        {"star", "b"},
        {"star", "a"},
        {"star"},
        {"b", "c"},
        {"a", "c"},
        {"far", "off"},
    ]
    docs_df = create_docs_with_casts(
        spark, {f"rl{i}": cast for i, cast in enumerate(casts)}
    )
    assert values(costars.costar_distance(docs_df)) == [
        ("a", 1, "star"),
        ("b", 1, "star"),
        ("c", 2, "a"),
        ("far", None, None),
        ("off", None, None),
        ("star", 0, None),
    ]


def test_self_join_distributes_large_group_across_partitions(spark):
    large_group_df = spark.range(1000).select(
        F.lit("epic").alias("group"), F.col("id").alias("crowd")
    )
    partition_sizes = values(
        self_join_on_group(large_group_df).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 1000**2 and max(partition_sizes) < 0.3 * 1000**2


def test_costar_distance_plan_size_does_not_grow_with_path_length(spark, monkeypatch):
    monkeypatch.setattr(costars, "_LEVELS_PER_FOLD", 3)
    leaf_counts = []
    for length in (5, 14):
        casts = {f"rl{n}": {f"pn{n:02}", f"pn{n + 1:02}"} for n in range(length)} | {
            "solo": {"pn00"}
        }
        distances_df = costars.costar_distance(create_docs_with_casts(spark, casts))
        assert values(distances_df) == [
            (f"pn{n:02}", n, f"pn{n - 1:02}" if n else None) for n in range(length + 1)
        ]
        leaf_counts.append(
            distances_df._jdf.queryExecution().analyzed().collectLeaves().size()
        )
    assert leaf_counts[0] == leaf_counts[1]


@pytest.mark.parametrize("threshold", [1 / 3, 0.5, 0.8])
def test_similar_casts_match_brute_force_jaccard(spark, threshold):
    casts = random_casts(150, 11, [2, 3, 3, 4, 5, 6, 9, 10])
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(casts.items()), 2)
        if min(len(x), len(y)) >= 3 and len(x & y) / len(x | y) >= threshold
    ]
    assert_same_rows(
        versions.similar_casts(
            create_docs_with_casts(spark, casts), threshold
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "analysis",
    [
        costars.costar_components,
        costars.costar_distance,
        costars.costar_influence,
        versions.similar_casts,
    ],
)
def test_network_analysis_is_empty_without_cast_data(spark, analysis):
    assert analysis(create_docs_df(spark, doc())).isEmpty()
