"""Test the models' held-out accuracy on the sample tables and their invariants on synthetic rows."""

import math
import random

import numpy as np
import pytest

from marquee.learning import genres, multipliers, related, run_shapes
from marquee.queries import models
from marquee.sources.tables import read_docs
from tests.builders import actor, director, doc, create_docs_df, create_df, values, view
from tests.comparison import run_sql

# Labelled examples for both forecasts, as (key, year, known amount, actual amount).
EXAMPLES_SQL = {
    models.forecast_next_week: """
        WITH kept AS (FROM week_docs QUALIFY doc_id = max(doc_id) OVER (PARTITION BY release_id, n_weeks))
        SELECT (now.release_id, now.n_weeks), now.year, now.takings, later.takings
        FROM kept now JOIN kept later ON later.release_id = now.release_id AND later.n_weeks = now.n_weeks + 1
        WHERE now.takings > 0 AND later.takings > 0""",
    models.predict_final_total: """
        WITH kept AS (FROM week_docs QUALIFY doc_id = max(doc_id) OVER (PARTITION BY release_id, n_weeks))
        SELECT row(release_id), year, takings, total_domestic
        FROM kept WHERE n_weeks = 1 AND takings > 0 AND total_domestic > 0""",
}


def run(release_id: str, year: int, *takings: int, **columns) -> list[dict]:
    weeks = enumerate(takings, 1)
    return [
        doc(release_id, year, week, n_weeks=week, takings=amount, **columns)
        for week, amount in weeks
    ]


@pytest.mark.parametrize(
    ("query", "typical", "bound"),
    [
        (models.forecast_next_week, np.median, 0.75),
        (models.predict_final_total, np.mean, 0.85),
    ],
)
def test_forecasts_beat_constant_multiplier_baseline(
    spark, samples, tmp_path, query, typical, bound
):
    _, examples = run_sql(EXAMPLES_SQL[query], f"{samples}/sf0.1")
    baseline_log_ratio = typical(
        [math.log(actual / known) for _, year, known, actual in examples if year < 2020]
    )
    held_out = sorted(
        (*key, known, actual) for key, year, known, actual in examples if year >= 2020
    )

    rows = values(query(spark, f"{samples}/sf0.1", str(tmp_path)))
    assert [row[:-1] for row in rows] == held_out
    error = np.mean(
        [abs(math.log(predicted / actual)) for *_, actual, predicted in rows]
    )
    baseline_error = np.mean(
        [
            abs(math.log(actual / known) - baseline_log_ratio)
            for *_, known, actual in held_out
        ]
    )
    assert error <= bound * baseline_error
    reported_metrics = tuple(spark.read.parquet(f"{tmp_path}/report").first())
    assert reported_metrics == pytest.approx(
        (len(rows), error, baseline_error), rel=1e-3
    )


@pytest.mark.parametrize(
    ("model", "bound"),
    [(multipliers.forecast_next_week, 0.75), (multipliers.predict_final_total, 0.85)],
)
def test_forecasts_beat_baseline_on_earlier_test_period(spark, samples, model, bound):
    report = model(
        read_docs(spark, f"{samples}/sf0.1").filter("year < 2020"), first_test_year=2018
    ).report.first()
    assert report.error <= bound * report.baseline_error


@pytest.mark.parametrize(
    "model", [multipliers.forecast_next_week, multipliers.predict_final_total]
)
def test_forecasts_on_edge_cases_are_positive_and_deterministic(
    spark, awkward_dir, model
):
    docs_df = read_docs(spark, awkward_dir)
    rows = values(model(docs_df).predictions)
    assert rows and all(0 < predicted < math.inf for *_, predicted in rows)
    assert values(model(docs_df.repartition(5)).predictions) == rows


def test_forecast_has_no_leakage_from_future_weeks_or_totals(spark):
    rng = random.Random(4)
    train_docs = [
        row
        for i in range(20)
        for row in run(f"rl{i}", 2010, *rng.sample(range(10, 9000), 4))
    ]
    flop_docs = run("flop", 2021, 900, 500, 1, total_domestic=1)
    hit_docs = run("hit", 2021, 900, 500, 8000, total_domestic=10**6)
    predictions_df = multipliers.forecast_next_week(
        create_docs_df(spark, *train_docs, *flop_docs, *hit_docs)
    ).predictions
    lower, higher = values(predictions_df.filter("n_weeks = 2"), "predicted")
    assert lower == higher


@pytest.mark.parametrize(
    ("past", "expected"), [((), 80), ((100, 50), 40), ((7, 7), 80)]
)
def test_forecast_handles_empty_or_minimal_training_data(spark, past, expected):
    docs_df = create_docs_df(spark, *run("old", 2010, *past), *run("new", 2021, 80, 60))
    predictions_df = multipliers.forecast_next_week(docs_df).predictions
    assert values(predictions_df, "predicted") == [pytest.approx(expected, rel=1e-4)]


def test_genre_classifier_beats_majority_class_baseline(spark, samples, tmp_path):
    rows = models.predict_genres(spark, f"{samples}/sf0.1", str(tmp_path)).collect()
    assert all(row.predicted and row.labelled == (row.hit is not None) for row in rows)
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.hit_rate == pytest.approx(
        np.mean([row.hit for row in rows if row.labelled])
    )
    assert report.hit_rate >= report.baseline_hit_rate + 0.3


def test_genre_classifier_uses_full_summary(spark):
    train_docs = [
        doc("rl1", 2010, summary="tanks at dawn", genres=["War"]),
        doc("rl2", 2010, summary="a Kiss at dawn", genres=["Romance", "Romance"]),
        doc("rl3", 2010, summary="kiss", genres=["Romance", "Comedy"]),
    ]
    test_docs = [
        doc("long", summary="filler " * 20_000 + "TANKS!", genres=["War"]),
        doc("missed", summary="tanks", genres=["Comedy"]),
        doc("unknown words", summary="", genres=[]),
        doc("no summary", genres=["War"]),
    ]
    assert values(
        genres.predict_genres(
            create_docs_df(spark, *train_docs, *test_docs)
        ).predictions
    ) == [
        ("long", True, "War", True),
        ("missed", True, "War", False),
        ("unknown words", False, "Romance", None),
    ]
    untrained_result = genres.predict_genres(create_docs_df(spark, test_docs[0]))
    assert values(untrained_result.predictions) == [("long", True, None, None)]


def test_run_shape_clusters_are_compact_and_independent_of_partitioning(
    spark, samples, tmp_path
):
    clustered_df = models.cluster_run_shapes(spark, f"{samples}/sf0.01", str(tmp_path))
    rows = values(clustered_df)
    shares = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    centroids = np.array(
        [shares[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    assert ((shares - centroids[labels - 1]) ** 2).sum() <= 0.1 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)
    saved_clusters = values(
        spark.read.parquet(f"{tmp_path}/clusters").filter("converged").drop("converged")
    )
    assert np.array(saved_clusters) == pytest.approx(
        np.column_stack([range(1, 5), centroids, np.bincount(labels)[1:]])
    )
    repartitioned_df = read_docs(spark, f"{samples}/sf0.01").repartition(7)
    assert values(run_shapes.cluster_run_shapes(repartitioned_df).releases) == rows


def test_cluster_numbers_are_contiguous_with_few_run_shapes(spark):
    complete_runs = (
        run("a", 2020, 1, 1, 1, 1)
        + run("b", 2020, 5, 5, 5, 5)
        + run("c", 2020, 7, 1, 1, 1)
    )
    incomplete_runs = run("short", 2020, 3, 2, 1) + run("refunded", 2020, 3, 2, 0, 1)
    clustered_df = run_shapes.cluster_run_shapes(
        create_docs_df(spark, *complete_runs, *incomplete_runs)
    ).releases
    assert values(clustered_df, "release_id", "share_1", "cluster_no") == [
        ("a", 0.25, 2),
        ("b", 0.25, 2),
        ("c", 0.7, 1),
    ]
    assert run_shapes.cluster_run_shapes(
        create_docs_df(spark, *incomplete_runs)
    ).releases.isEmpty()


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(6)
    pools = [("abcdefgh", 1), ("abcdefghijklmno", 3), ("abcd", 2), ("ab", 1)]
    takings = {f"rl{i}": rng.randint(0, 5) for i in range(80)}
    features = {
        film: [rng.sample(pool, rng.randint(0, max_size)) for pool, max_size in pools]
        for film in takings
    }

    def compute_idf(facet: int, value: str) -> int:
        doc_frequency = sum(
            value in film_features[facet] for film_features in features.values()
        )
        return round(1000 * math.log(len(features) / doc_frequency))

    def score_pair(film: str, other: str) -> int:
        overlaps = (
            set(left) & set(right)
            for left, right in zip(features[film], features[other])
        )
        return sum(
            max((compute_idf(facet, x) for x in overlap), default=0)
            for facet, overlap in enumerate(overlaps)
        )

    expected = []
    for film in features:
        ranked = sorted(
            (-score_pair(film, other), -takings[other], other)
            for other in features
            if other != film
        )
        expected += [
            (film, rank, candidate[2], -candidate[0] / 1000)
            for rank, candidate in enumerate(ranked[:3], 1)
        ]

    columns = [
        "release_id string",
        "takings bigint",
        *(f"{facet} array<string>" for facet in related.FACETS),
    ]
    features_df = spark.createDataFrame(
        [(film, takings[film], *features[film]) for film in features],
        ", ".join(columns),
    )
    assert values(
        related.recommend_related_releases(features_df, size=3).drop("reason")
    ) == sorted(expected)


def test_recommendations_rank_sequel_first_and_fall_back_to_popularity(spark):
    franchise = {
        "director": director("pn9"),
        "main_cast": [actor("pn1")],
        "genres": ["War"],
        "summary": "tanks",
    }
    unrelated = {
        "director": director("pn8"),
        "genres": ["Romance"],
        "summary": "one kiss",
    }
    docs_df = create_docs_df(
        spark,
        doc("one", **franchise),
        doc("two", **franchise),
        doc("hit", cumul=900, **unrelated),
        doc("bare"),
    )
    related_df = related.recommend_related_releases(
        related.build_film_features(docs_df), size=1
    )
    assert values(
        related_df.filter("release_id IN ('one', 'bare')"),
        "release_id",
        "related_id",
        "reason",
    ) == [
        ("bare", "hit", "popular"),
        ("one", "two", "director, actor, genre, theme"),
    ]


def test_shared_plot_ranks_above_shared_genre(spark):
    plots = {
        "original": ("Drama", "a lighthouse keeper hides a smuggler"),
        "remake": ("Comedy", "A smuggler is hidden by a lighthouse keeper."),
        "other drama": ("Drama", "a widow sells a farm"),
        "third drama": ("Drama", "a boxer quits"),
    }
    films = (
        doc(name, director=director(name), genres=[genre], summary=plot)
        for name, (genre, plot) in plots.items()
    )
    related_df = related.recommend_related_releases(
        related.build_film_features(create_docs_df(spark, *films)), size=2
    )
    assert values(
        related_df.filter("release_id = 'original'"), "position", "related_id", "reason"
    ) == [
        (1, "remake", "theme"),
        (2, "other drama", "genre"),
    ]


def test_shared_rare_words_form_theme_despite_rarer_words_and_many_re_releases(spark):
    plots = {
        "original": "amber birch cedar dune lighthouse smuggler",
        "forest": "amber birch cedar dune",
        "meadow": "elm fern gorse heath",
        "coast": "lighthouse cliff",
        **{
            f"remake {n}": "elm fern gorse heath lighthouse smuggler" for n in range(12)
        },
    }
    films = (
        doc(name, director=director(name), summary=plot) for name, plot in plots.items()
    )
    related_df = related.recommend_related_releases(
        related.build_film_features(create_docs_df(spark, *films)), size=len(plots)
    )
    theme_matches_df = related_df.filter(
        "release_id = 'original' AND reason LIKE '%theme%'"
    )
    assert values(theme_matches_df, "related_id") == sorted(
        ["forest", *(f"remake {n}" for n in range(12))]
    )


@pytest.mark.parametrize("n_unrelated", [200, 20_000])
def test_theme_detection_is_stable_as_corpus_grows(spark, n_unrelated):
    rarer_words = ["amber birch cedar dune", "elm fern gorse heath"]
    plots = [*(f"{words} lighthouse smuggler" for words in rarer_words), *rarer_words]
    # Each theme word also appears without the other in nine summaries, plus one per 1,000 unrelated summaries.
    plots += [
        f"{word} {n}x{word}"
        for word in ("lighthouse", "smuggler")
        for n in range(9 + n_unrelated // 1000)
    ]
    plots += [f"plot{n}" for n in range(n_unrelated)]
    docs_df = create_docs_df(
        spark,
        *(
            doc(f"rl{n}", director=director(), summary=plot)
            for n, plot in enumerate(plots)
        ),
    )
    theme_matches_df = related.build_film_features(docs_df).filter(
        "array_contains(theme, 'lighthouse smuggler')"
    )
    assert values(theme_matches_df, "release_id") == ["rl0", "rl1"]


def test_recommendations_are_evaluated_on_same_visit_transitions_between_known_films(
    spark,
):
    features_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("hit", 9)], "release_id string, takings bigint"
    )
    related_df = spark.createDataFrame(
        [("a", 1, "b")], "release_id string, position bigint, related_id string"
    )
    visits = {
        1: ["a", "a", "unknown", "b", "hit"],
        2: ["a", "b", "a"],
        None: ["a", "hit"],
    }
    views = [
        view("release", key, visit_id=visit_id)
        for visit_id, keys in visits.items()
        for key in keys
    ]
    report_df = related.evaluate_recommendations(
        related_df, features_df, create_df(spark, "page_views", *views), size=1
    )
    assert values(report_df) == [(4, 0.5, 0.25)]
