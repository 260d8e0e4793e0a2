"""Tests for vantage-point tree search against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from marquee.llm import queries
from marquee.llm.neighbours import VantagePointTree, find_nearest_neighbours
from marquee.llm.vectors import normalise_rows
from tests.llm.corpus import to_multiset, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids, k: int
) -> dict[tuple[int, int, int], float]:
    """Return the top-k cosine similarities keyed by (query, rank, neighbour), using row indices as ids."""
    unit_vectors, top_k = normalise_rows(vectors), {}
    for query in query_ids:
        scores = (unit_vectors * unit_vectors[query]).sum(axis=1)
        neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query
        ]
        top_k |= {
            (query, rank, vec_id): scores[vec_id]
            for rank, vec_id in enumerate(neighbours[:k], 1)
        }
    return top_k


def test_relaxation_of_one_is_exact_and_higher_values_reduce_recall_and_comparisons():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((8000, 6))
    query_vectors = rng.standard_normal((100, 6))
    nearest = np.argsort(
        -normalise_rows(query_vectors) @ normalise_rows(vectors).T, axis=1
    )[:, :5]
    expected = {
        (query, neighbour) for query, row in enumerate(nearest) for neighbour in row
    }
    recalls, comparisons = [], []
    for relaxation in (1, 1.5, 10):
        tree = VantagePointTree(vectors, leaf_size=16)
        recalls.append(
            len(expected & set(zip(*tree.search(query_vectors, 5, relaxation)[:2])))
            / len(expected)
        )
        comparisons.append(tree.comparisons)
    assert recalls[0] == 1 and recalls[1] >= 0.95 and recalls[2] < recalls[1]
    assert 8000 * 100 / 4 > comparisons[0] > comparisons[1] > comparisons[2]


def test_score_threshold_reduces_comparisons_and_keeps_qualifying_neighbours():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((8000, 6))
    query_vectors = rng.standard_normal((100, 6))
    baseline_tree = VantagePointTree(vectors, leaf_size=16)
    pruned_tree = VantagePointTree(vectors, leaf_size=16)
    _, neighbours, scores = (
        column.reshape(100, 5) for column in baseline_tree.search(query_vectors, 5)
    )
    assert (
        pruned_tree.search(query_vectors, 5, bars=scores[:, 1])[1].tolist()
        == neighbours[:, :2].ravel().tolist()
    )
    assert pruned_tree.comparisons < baseline_tree.comparisons / 2


@pytest.mark.parametrize("wave_growth", [2, 16])
def test_search_is_exact_across_shards_and_batches_and_breaks_ties_by_smallest_id(
    spark, configure, wave_growth
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "400"})
    vectors = np.random.default_rng(1).standard_normal((3000, 5))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    query_df = df.filter("vec_id % 2 = 0")
    actual = find_nearest_neighbours(
        query_df, df, k=4, shard_values=5000, wave_growth=wave_growth
    ).collect()
    assert {row[:3]: row.score for row in actual} == pytest.approx(
        brute_force_neighbours(vectors, range(0, 3000, 2), 4), abs=1e-12
    )


def test_approximate_search_is_independent_of_parallelism_and_partitioning(
    spark, configure, monkeypatch
):
    df = spark.createDataFrame(
        enumerate(np.random.default_rng(2).standard_normal((4000, 24)).tolist()),
        EMBEDDING_SCHEMA,
    )
    results = []
    for n_cores in (1, 13):
        configure({"spark.sql.shuffle.partitions": str(n_cores)})
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        results.append(
            to_multiset(
                find_nearest_neighbours(
                    df.filter("vec_id < 200"), df.repartition(n_cores), 5, 20
                )
            )
        )
    assert (
        results[0]
        == results[1]
        != to_multiset(find_nearest_neighbours(df.filter("vec_id < 200"), df, 5, 1))
    )


def test_nearest_embeddings_meets_recall_target_on_sample_data(spark, samples):
    rows = (
        spark.read.parquet(f"{samples}/sf0.1/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_neighbours(
        np.array([row.embedding for row in rows]), range(0, len(rows), 50), 5
    )
    actual = to_multiset(
        queries.nearest_embeddings(spark, f"{samples}/sf0.1"), "query_id", "vec_id"
    )
    assert actual.total() == len(expected)
    assert sum(
        (query, neighbour) in actual for query, _, neighbour in expected
    ) >= 0.99 * len(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [0.0, -1e-200]),
        (4, [1.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_vector_rows, *enumerate(invalid_vectors, 10)], EMBEDDING_SCHEMA
        )
    )
    expected = [
        (1, 1, 2, 0),
        (1, 2, 3, 0),
        (2, 1, 1, 0),
        (2, 2, 3, -1),
        (3, 1, 1, 0),
        (3, 2, 2, -1),
    ]
    assert to_multiset(find_nearest_neighbours(df, df, k=5)) == Counter(expected)
    assert to_multiset(find_nearest_neighbours(df, df, k=2)) == Counter(expected)
    assert to_multiset(
        find_nearest_neighbours(df, df, k=2, shard_values=1, wave_growth=3)
    ) == Counter(expected)


def test_handles_empty_inputs_and_rejects_invalid_relaxation(spark):
    single_row_df = spark.createDataFrame([(1, [1.0])], EMBEDDING_SCHEMA)
    empty_df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    assert (
        find_nearest_neighbours(single_row_df, empty_df).collect()
        == find_nearest_neighbours(empty_df, single_row_df).collect()
        == []
    )
    with pytest.raises(ValueError):
        find_nearest_neighbours(single_row_df, single_row_df, relaxation=0.5)
