"""Test the shared query plan helpers against plain Python reference implementations."""

import random
from collections import defaultdict
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marquee.plans import components, keyed, ordering, workspace
from tests.builders import values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(
    params=["1000", "100", "10"],
    ids=["no large group", "one large group", "only large groups"],
)
def either_way(request, configure):
    configure({ordering.MAX_GROUP_ROWS_KEY: request.param, **NO_COALESCE_CONF})


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(1)
    return [
        (rng.choice(["hot", "hot", "a", "", None]), rng.randint(0, 9), row_id)
        for row_id in range(300)
    ]


def group_and_sort_scores(scores):
    """Group ``scores`` by key and sort each group by descending score."""
    ordered = sorted(scores, key=lambda row: (repr(row[0]), -row[1], row[2]))
    return [list(rows) for _, rows in groupby(ordered, key=lambda row: row[0])]


def create_scores_df(spark, scores):
    return spark.createDataFrame(scores, "key string, score int, id int")


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_within_groups(spark, scores, either_way):
    numbered = ordering.add_row_number(
        create_scores_df(spark, scores), ordering.ranking_order("score", "id"), ["key"]
    )
    expected = {
        row[2]: position
        for rows in group_and_sort_scores(scores)
        for position, row in enumerate(rows, 1)
    }
    assert dict(values(numbered, "id", "position")) == expected


def test_tied_rows_share_rank(spark, scores, either_way):
    ranked = ordering.add_rank(
        create_scores_df(spark, scores), [F.desc("score")], ["score"], ["key"]
    )
    expected = {
        row[2]: 1 + sum(other[1] > row[1] for other in rows)
        for rows in group_and_sort_scores(scores)
        for row in rows
    }
    assert dict(values(ranked, "id", "position")) == expected


@pytest.mark.parametrize("step", [-1, 1])
def test_add_neighbour_returns_lag_or_lead_row(spark, scores, either_way, step):
    order = ordering.ranking_order("score", "id")
    with_neighbour = ordering.add_neighbour(
        create_scores_df(spark, scores), order, ["key"], ["id"], step
    )
    expected = {
        row[2]: rows[i + step][2] if 0 <= i + step < len(rows) else None
        for rows in group_and_sort_scores(scores)
        for i, row in enumerate(rows)
    }
    assert dict(values(with_neighbour, "id", "neighbour.id")) == expected


def test_global_row_number_avoids_window(spark, scores, configure):
    configure(NO_COALESCE_CONF)
    numbered = ordering.add_row_number(create_scores_df(spark, scores), [F.desc("id")])
    assert values(numbered, "position", "id") == [(i + 1, 299 - i) for i in range(300)]
    assert "Window" not in get_executed_plan(numbered)
    assert numbered.rdd.getNumPartitions() > 1


def test_row_numbers_are_stable_after_executor_loss(spark, scores, configure):
    configure({ordering.MAX_GROUP_ROWS_KEY: "100", **NO_COALESCE_CONF})
    numbered = ordering.add_row_number(
        create_scores_df(spark, scores).distinct(), ["id"], ["key"]
    )
    before = sorted(numbered.collect(), key=lambda row: row.id)

    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert sorted(numbered.collect(), key=lambda row: row.id) == before


def test_large_group_is_not_sorted_in_single_task(
    spark, scores, configure, monkeypatch
):
    configure({ordering.MAX_GROUP_ROWS_KEY: "100"})
    monkeypatch.setattr(
        ordering, "position_in", lambda partition_by, order_by: F.lit(-1)
    )
    numbered = ordering.add_row_number(create_scores_df(spark, scores), ["id"], ["key"])
    assert set(values(numbered.filter("position = -1"), "key")) == {None, "", "a"}
    assert "Window" not in get_executed_plan(numbered)


def test_top_limits_groups_before_shuffle(spark, scores):
    top_scores = ordering.top(
        create_scores_df(spark, scores),
        ordering.ranking_order("score", "id"),
        ["key"],
        2,
    )
    assert values(top_scores, "id") == sorted(
        row[2] for rows in group_and_sort_scores(scores) for row in rows[:2]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_scores)


def test_lookup_join_against_aggregate_splits_skewed_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 6000, 1, 8).withColumn("key", F.expr("if(id % 4 = 0, id, 1)"))
    assert "skew=true" in get_executed_plan(
        keyed.lookup_join(df, df.groupBy("key").count(), ["key"])
    )


def test_winner_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [("b", 5), ("a", 5), ("c", -(2**63))], "name string, n bigint"
    )
    assert df.agg(keyed.winner("name", "n")).first()[0] == "a"


@pytest.mark.parametrize("edges_per_task", ["40", "100000"])
def test_connected_components_with_long_chain_large_group_and_isolated_nodes(
    spark, configure, edges_per_task
):
    configure(NO_COALESCE_CONF | {components.MAX_TASK_EDGES_KEY: edges_per_task})
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    pairs = [
        (f"c{node}", f"link{i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    pairs += [(f"h{node}", "huge") for node in range(200)] * 2
    pairs += [("loner", None), ("other", None), ("solo", "own")]
    pairs += [(f"r{rng.randrange(150)}", f"g{rng.randrange(150)}") for _ in range(150)]

    groups = defaultdict(set)
    for member, group in pairs:
        groups[group or member].add(member)
    clusters = []
    for members in groups.values():
        merged = members.union(*(cluster for cluster in clusters if cluster & members))
        clusters = [cluster for cluster in clusters if not cluster & members] + [merged]
    expected = [
        (member, min(cluster), len(cluster))
        for cluster in clusters
        for member in cluster
    ]

    memberships = spark.createDataFrame(pairs, "member string, team string")
    assert values(
        components.connected_components(memberships, "member", "team")
    ) == sorted(expected)


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(10)
    for _ in range(4):
        df, n_rows = workspace.materialize_with_count(df.join(df, "id"))
    assert n_rows == 10
    assert int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 10_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_nested_cache_persists_until_outermost_context_exits(spark):
    with workspace.cached(spark.range(3)) as df:
        with workspace.cached(df):
            assert df.count() == 3
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
