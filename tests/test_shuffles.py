"""Test what the jobs shuffle when no table is small enough to broadcast. All films and texts are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from marquee.jobs.search_index import SearchIndex
from marquee.learning import related
from marquee.operators import quality
from marquee.plans import keyed
from marquee.sources import backups
from marquee.sources.tables import stream_table
from marquee.streaming import pending, running
from tests import builders as build
from tests.builders import (
    actor,
    chart_item,
    director,
    doc,
    create_docs_df,
    create_df,
    release_item,
    values,
)

LARGE_STRING = "x" * 10_000
N_WEEKS = 200
ALL_WEEKS_BYTES = N_WEEKS * len(LARGE_STRING)


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "2",
    }
    configure({f"spark.sql.{name}": value for name, value in settings.items()})


@pytest.fixture
def steps(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is checkpointed or written to Parquet."""
    captured, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: captured.append(writer._df) or write(writer, path),
    )
    return captured


def measure_shuffle_bytes(*dfs: DataFrame) -> int:
    """Execute the DataFrames and return their total uncompressed shuffle size. Requires AQE to be disabled."""

    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    plans = [df._jdf.queryExecution().executedPlan() for df in dfs]
    for plan in plans:
        plan.execute().count()
    return sum(map(sum_shuffle_bytes, plans))


def build_long_run_docs(**details) -> list[dict]:
    return [
        doc("long", week=week, director=director(), **details)
        for week in range(N_WEEKS)
    ]


def test_drift_shuffles_only_backed_up_documents(spark):
    weeks = build_long_run_docs(summary=LARGE_STRING)
    lines = create_df(
        spark,
        "backup_lines",
        build.backup_line(1, json.dumps(weeks[0] | {"takings": 11})),
    )
    drift = backups.detect_drift(create_docs_df(spark, *weeks), lines)
    assert measure_shuffle_bytes(drift) < ALL_WEEKS_BYTES / 10
    assert values(drift, "differing_columns") == [["takings"]]


@pytest.mark.parametrize("n_words", [1, 2**19])
def test_bloom_filter_split_loses_no_rows_at_any_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(keyed, "_SIEVE_WORDS", n_words)
    df = spark.range(1000).selectExpr("nullif(id % 500, 7) AS key")
    predicate = "key IS NULL OR key < 20"
    candidates, unmatched = keyed.split_by_bloom_filter(
        df, df.where(predicate), ["key"]
    )
    assert unmatched.where(predicate).isEmpty()
    assert values(candidates.union(unmatched)) == values(df)


def test_queue_avoids_pandas_udfs_and_counts_replayed_batch_once(
    spark, tmp_path, stop_at_commit
):
    build.append_stream_file(tmp_path, "chart_items", chart_item(), chart_item())
    build.append_stream_file(tmp_path, "release_items")

    def start_query():
        feeds = (
            stream_table(spark, str(tmp_path), name)
            for name in ("chart_items", "release_items")
        )
        return pending.start_queueing_releases(*feeds, f"{tmp_path}/output")

    stop_at_commit("shares", committed=True)
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        running.await_queries(start_query())
    running.await_queries(resumed := start_query())
    assert "Pandas" not in resumed._jsq.explainInternal(False)
    assert values(pending.read_queue(spark, f"{tmp_path}/output"), "pending_items") == [
        2
    ]


def test_recommendations_do_not_shuffle_release_id_per_bucket(spark, steps):
    def build_facet_values(film_index: int) -> list[list[str]]:
        return [
            [f"{film_index // 2}-{value}" for value in range(3)] for _ in related.FACETS
        ]

    columns = [
        "release_id string",
        "takings bigint",
        *(f"{facet} array<string>" for facet in related.FACETS),
    ]
    films = spark.createDataFrame(
        [(f"{n}{LARGE_STRING}", n, *build_facet_values(n)) for n in range(4)],
        ", ".join(columns),
    )
    recommendations = related.recommend_related_releases(films, size=1)
    n_buckets = 4 * 4 ** len(related.FACETS)
    assert (
        measure_shuffle_bytes(*steps, recommendations)
        < n_buckets * len(LARGE_STRING) / 4
    )
    assert [
        (release_id[0], related_id[0])
        for release_id, related_id in values(
            recommendations, "release_id", "related_id"
        )
    ] == [*zip("0123", "1032")]


def test_theme_extraction_does_not_materialize_one_row_per_word(spark, steps):
    summaries = [
        " ".join(f"w{film}x{word}" for word in range(50)) for film in range(10)
    ]
    summaries[:2] = (f"{summary} lighthouse smuggler" for summary in summaries[:2])
    docs = create_docs_df(
        spark,
        *(
            doc(f"rl{n}", director=director(), summary=summary)
            for n, summary in enumerate(summaries)
        ),
    )
    matches = related.build_film_features(docs, keywords=0).where(
        "array_contains(theme, 'lighthouse smuggler')"
    )
    assert values(matches, "release_id") == ["rl0", "rl1"]
    assert max(step.count() for step in steps) <= len(summaries)


def test_dedup_shuffles_full_rows_only_for_duplicate_weeks(spark, steps):
    weeks = build_long_run_docs(summary=LARGE_STRING)
    edge_cases = [
        doc("long", week=0, takings=7),
        doc("unknown", takings=None),
        doc(None),
        doc(None),
    ]
    deduped = quality.dedup_weeks(create_docs_df(spark, *weeks, *edge_cases))
    assert measure_shuffle_bytes(*steps, deduped) < ALL_WEEKS_BYTES / 10
    assert deduped.count() == N_WEEKS + 2
    assert values(
        deduped.where("week < 2"),
        "release_id",
        "week",
        "takings",
        "copies",
        "excess_takings",
        "revised",
    ) == [
        (None, 1, 10, 2, 10, False),
        ("long", 0, 7, 2, 10, True),
        ("long", 1, 10, 1, 0, False),
        ("unknown", 1, None, 1, None, None),
    ]


def test_postings_are_built_without_shuffling_by_ngram(spark, tmp_path, steps):
    index = SearchIndex.publish(
        create_docs_df(spark, doc(title="Lighthouse")), str(tmp_path)
    )
    shuffles = [
        line
        for step in steps
        for line in build.plan_of(step).splitlines()
        if "Exchange" in line
    ]
    assert shuffles and not [line for line in shuffles if "gram#" in line]
    assert values(index.postings.read_id("OUS"), "slots") == [[0]]
