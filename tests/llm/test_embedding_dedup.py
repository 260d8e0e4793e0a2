"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np

from marquee.llm import queries
from marquee.llm.embedding_dedup import near_duplicates
from marquee.llm.quantisation import fit_itq_quantiser, learn_itq_rotation
from marquee.llm.vectors import normalise_rows
from marquee.plans.components import MAX_TASK_EDGES_KEY
from tests.llm.corpus import (
    to_multiset,
    reference_connected_components,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(n_vectors: int, noise: float) -> np.ndarray:
    """Generate unit vectors around 100 centroids, with about a third in a single cluster."""
    rng = np.random.default_rng(0)
    centroids = normalise_rows(rng.standard_normal((100, 32)))[
        rng.integers(-50, 100, n_vectors).clip(0)
    ]
    return normalise_rows(
        centroids + noise * normalise_rows(rng.standard_normal((n_vectors, 32)))
    )


def get_actual_and_expected(spark, vectors, labels, **options) -> tuple[list, list]:
    """Return the near_duplicates output and the brute-force result, both sorted by ID."""
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = reference_connected_components(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )
    embeddings_df = spark.createDataFrame(
        zip(range(len(labels)), vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    actual = sorted(
        map(tuple, near_duplicates(embeddings_df, within="label", **options).collect())
    )
    return actual, [
        (vec_id, adjacency[vec_id].sum(), root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]


def test_itq_rotation_is_orthogonal_and_reduces_quantisation_error():
    data = np.random.default_rng(0).standard_normal((1000, 16)) * np.linspace(
        3, 0.2, 16
    )
    initial, learnt = (
        learn_itq_rotation(data, np.random.default_rng(1), iterations)
        for iterations in (0, 25)
    )
    assert np.allclose(learnt @ learnt.T, np.eye(16))
    assert np.abs(data @ learnt).sum() > 1.02 * np.abs(data @ initial).sum()


def test_bits_are_balanced_for_anisotropic_vectors():
    vectors = normalise_rows(1 + np.random.default_rng(0).standard_normal((2000, 48)))
    bit_means = (
        fit_itq_quantiser(vectors, 2000, 0.98, 0.99, 32).codes(vectors).mean(axis=0)
    )
    assert len(bit_means) > 64 and abs(bit_means - 0.5).max() < 0.08


def test_skewed_cluster_with_duplicates_has_exact_counts_with_small_blocks(
    spark, configure
):
    configure(
        {
            MAX_TASK_EDGES_KEY: "500",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
    vectors = generate_clustered_vectors(500, noise=0.03)
    vectors = np.vstack([vectors, vectors[:80], vectors[:20]])
    actual, expected = get_actual_and_expected(
        spark, vectors, np.arange(600) % 2, block_rows=16, sample_rows=300
    )
    assert actual == expected


def test_high_recall_and_no_false_positives_near_threshold(spark):
    actual, expected = get_actual_and_expected(
        spark, generate_clustered_vectors(900, noise=0.145), np.zeros(900, int)
    )
    actual_counts, expected_counts = (
        np.array([row[1] for row in rows]) for rows in (actual, expected)
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.99 * expected_counts.sum() > 0


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 0.0],
        [inf, 0.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (1, [1.0, 0.0], 1),
        (2, [1e-200, 1e-202], 1),
        (3, [1e200, 0.0], 1),
        (3, [1e200, 0.0], 1),
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (8, [-1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    duplicates = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (3, 3, 1, False),
        (None, 0, None, False),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(4, 9), *range(10, 18))
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    )
    assert to_multiset(near_duplicates(embeddings_df, within="label")) == Counter(
        duplicates + singletons
    )


def test_query_clusters_duplicates_transitively_within_label(spark, tmp_path):
    # Adjacent vectors are 0.15 radians apart (cosine similarity 0.989); the endpoints' similarity is only 0.955.
    chain = [
        (step, [float(np.cos(0.15 * step)), float(np.sin(0.15 * step))], 1)
        for step in range(3)
    ]
    embeddings_df = spark.createDataFrame(
        [*chain, (3, [1.0, 0.0], 2)], EMBEDDING_SCHEMA.replace("double", "float")
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(0, 1, 0, True), (1, 2, 0, False), (2, 1, 0, False), (3, 0, 3, True)]
    assert to_multiset(queries.embedding_duplicates(spark, str(tmp_path))) == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert near_duplicates(spark.createDataFrame([], EMBEDDING_SCHEMA)).collect() == []
