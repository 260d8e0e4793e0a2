"""Tests for product quantisation and nearest-centroid search against a pure-Python integer reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm import queries, vector_codes
from marquee.llm.hadamard import nearest_entries, transform
from tests.llm.corpus import to_multiset, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def find_nearest_centroid(subvector, centroids) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def brute_force_codes(rows) -> Counter:
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = math.ceil(max(len(row[1]) for row in rows) / 16)
    scaled_vectors = [
        [math.floor(256 * x) for x in row[1]] + [0] * 16 * width for row in rows
    ]
    codebook_values, subspace_matches = [], []
    for start in range(0, 16 * width, width):
        subvectors = [vector[start : start + width] for vector in scaled_vectors]
        centroids = subvectors[:64]
        for _ in range(2):
            assignments = [
                find_nearest_centroid(subvector, centroids)[1]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, assignment in zip(subvectors, assignments)
                    if assignment == index
                ]
                centroids[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebook_values += [value for centroid in centroids for value in centroid]
        subspace_matches.append(
            [find_nearest_centroid(subvector, centroids) for subvector in subvectors]
        )

    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    encoded = [
        (bytes(index for _, index in matches).hex(), sum(error for error, _ in matches))
        for matches in zip(*subspace_matches)
    ]
    error_by_label = Counter()
    for row, (_, error) in zip(rows, encoded):
        error_by_label[row[2]] += error
    return Counter(
        (
            row[0],
            code,
            *(
                value if value < 2**63 else None
                for value in (error, error_by_label[row[2]])
            ),
            digest,
        )
        for row, (code, error) in zip(rows, encoded)
    )


@pytest.mark.parametrize("size", [1, 2, 4, 8, 32])
def test_hadamard_transform_is_orthogonal_and_sequency_ordered(size):
    basis = transform(np.eye(size, dtype=np.int64))
    assert (basis @ basis.T == size * np.eye(size)).all()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(size))


@given(
    st.integers(1, 9), st.sampled_from([1, 300, 2**28, 2**63 - 1]), st.integers(0, 99)
)
def test_search_is_exact_with_ties_and_large_values(width, max_magnitude, seed):
    vectors, centroids = np.random.default_rng(seed).integers(
        -max_magnitude, max_magnitude, (2, 12, width), endpoint=True
    )
    actual = nearest_entries(vectors, centroids)
    assert list(zip(actual.distance, actual.index)) == [
        find_nearest_centroid(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


def test_search_prunes_most_centroids_early_for_smooth_vectors():
    vectors = np.random.default_rng(1).integers(-50, 50, (1064, 16)).cumsum(axis=1)
    assert (
        nearest_entries(vectors[64:], vectors[:64]).n_differences < 1000 * 64 * 16 / 3
    )


def test_embedding_codes_matches_brute_force_on_sample_data(spark, samples):
    rows = spark.read.parquet(f"{samples}/sf0.01/embeddings.parquet").collect()
    assert to_multiset(
        queries.embedding_codes(spark, f"{samples}/sf0.01")
    ) == brute_force_codes(rows)


@pytest.mark.parametrize("n_plain", [3, 90])
def test_handles_edge_case_rows_across_partitions(spark, tmp_path, n_plain):
    regular_vectors = (
        np.random.default_rng(n_plain).integers(-3, 3, (n_plain, 40)) / 300
    )
    rows = [
        (key, vector, key % 3 or None)
        for key, vector in enumerate(regular_vectors.tolist())
    ]
    rows += [
        rows[0],
        (1, [0.5], 1),
        (None, [-0.25] * 40, None),
        (-1, [], 2),
        (200, [1e12] * 9, 7),
        (201, [-3e15], 7),
    ]
    rows += [
        (-2, None, 1),
        (-3, [None, 1.0], 1),
        (-4, [math.nan], 1),
        (-5, [1.0, -math.inf] * 99, 1),
    ]
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    with_conflicting_columns(embeddings).repartition(5).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert to_multiset(
        queries.embedding_codes(spark, str(tmp_path))
    ) == brute_force_codes(embeddings.collect())


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [3e38], 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    spark.createDataFrame(rows, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.embedding_codes(spark, str(tmp_path)).collect() == []


def test_decoded_vectors_have_reported_reconstruction_error(spark):
    vectors = np.random.default_rng(5).integers(-99, 99, (50, 6)) / 256
    df = spark.createDataFrame(
        [(key, vector, "clash") for key, vector in enumerate(vectors.tolist())],
        ["id", "v", "code"],
    )
    codebooks = vector_codes.train(df, n_parts=2, n_entries=8, key="id", vector="v")
    encoded = codebooks.encode(df, "v")
    for row in codebooks.decode(encoded).collect():
        assert (
            sum(
                (math.floor(256 * x) - 256 * y) ** 2 for x, y in zip(row.decoded, row.v)
            )
            == row.error
        )
    assert (
        codebooks.decode(spark.createDataFrame([(None,)], "code binary"))
        .first()
        .decoded
        is None
    )


def test_reloaded_codebooks_produce_same_codes_and_vectors(spark, tmp_path):
    vectors = np.random.default_rng(5).standard_normal((30, 6)).tolist()
    df = spark.createDataFrame(
        enumerate(vectors), "vec_id long, embedding array<double>"
    )
    trained = vector_codes.train(df, n_parts=2, n_entries=4, scale=100)
    trained.save(spark, f"{tmp_path}/codebooks.json")
    loaded = vector_codes.Codebooks.load(spark, f"{tmp_path}/codebooks.json")
    assert (
        loaded.decode(loaded.encode(df)).collect()
        == trained.decode(trained.encode(df)).collect()
    )


def test_training_is_resumable_and_usage_includes_unused_centroids(spark):
    vectors = [*np.random.default_rng(2).normal(size=(60, 4)).tolist(), None]
    # The first two centroids are initialised to the same vector, so the second is initially unused.
    df = spark.createDataFrame(
        enumerate([vectors[0], *vectors]), "vec_id long, embedding array<double>"
    )
    initial = vector_codes.train(df, n_parts=2, n_entries=20, rounds=0)
    trained = vector_codes.train(df, n_parts=2, n_entries=20, rounds=2)
    assert not np.array_equal(initial.entries, trained.entries)
    assert np.array_equal(
        initial.refined(df).refined(df.limit(0)).refined(df).entries, trained.entries
    )

    encoded = initial.encode(df).select("code")
    usage_counts = Counter(
        centroid_key
        for (code,) in encoded.collect()
        for centroid_key in enumerate(code)
    )
    expected = [
        (subspace, centroid, usage_counts[subspace, centroid])
        for subspace in range(2)
        for centroid in range(20)
    ]
    assert (
        sorted(initial.usage(encoded.union(spark.sql("SELECT binary(NULL)"))).collect())
        == expected
    )
    assert (
        usage_counts[0, 1] == 0
        and vector_codes.train(df.limit(0)).usage(encoded.limit(0)).isEmpty()
    )
