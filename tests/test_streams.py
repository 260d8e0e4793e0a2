"""Streaming results must match the reference SQL regardless of batching, input order or restarts."""

import os
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marquee.jobs.quarantine import read_quarantine
from marquee.queries import streams
from marquee.sources.revised import RevisedTable
from marquee.sources.tables import stream_table
from marquee.streaming import reports, running
from marquee.streaming.admission import stream_ingested_reports, start_ingesting_reports
from marquee.streaming.closing import WeekLedger
from tests import builders as build
from tests.builders import (
    chart_item,
    append_stream_file,
    doc,
    release_item,
    report,
    values,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path):
    """Run a streaming query over the available input, resuming from its checkpoint."""
    return lambda query: query(spark, str(tmp_path), f"{tmp_path}/output")


@pytest.mark.parametrize(
    ("query", "feeds", "stopped_at", "committed"),
    [
        (streams.stream_enrich, ["release_items"], "details", True),
        (streams.stream_upsert_releases, ["release_items"], "release_items", True),
        (streams.stream_merge_weeks, ["chart_items"], "chart_items", True),
        (streams.stream_chart_pages, ["chart_pages"], "charts", True),
        (streams.stream_release_ranking, ["chart_items"], "ranking", False),
        (
            streams.stream_pending_enrichment,
            ["chart_items", "release_items"],
            "queue",
            False,
        ),
        (streams.stream_weekly_takings, ["takings_reports"], "totals", True),
        (streams.stream_genre_takings, ["takings_reports"], "totals", False),
    ],
)
def test_matches_sql_after_shuffled_batches_and_restart(
    run, awkward_dir, tmp_path, stop_at_commit, query, feeds, stopped_at, committed
):
    tables = ["week_docs", *feeds]
    rows = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in tables
    }
    append_stream_file(tmp_path, "week_docs", *rows["week_docs"])
    for feed in feeds:
        random.Random(3).shuffle(rows[feed])
        append_stream_file(tmp_path, feed, *rows[feed][::2])
    run(query)

    for feed in feeds:
        append_stream_file(tmp_path, feed, *rows[feed][1::2])
    stop_at_commit(stopped_at, committed)
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        run(query)
    assert_matches_sql(run(query), query.__name__, awkward_dir)


def test_valid_and_quarantined_items_are_written_exactly_once(spark, run, tmp_path):
    append_stream_file(
        tmp_path,
        "chart_items",
        chart_item(item_id=3),
        chart_item(item_id=4, takings="?"),
    )
    run(streams.stream_append_weeks)
    append_stream_file(
        tmp_path,
        "chart_items",
        chart_item(item_id=1, year="1999"),
        chart_item(item_id=2, rank=None),
    )
    assert values(run(streams.stream_append_weeks), "item_id") == [1, 3]
    assert values(spark.read.parquet(f"{tmp_path}/output/quarantine"), "item_id") == [
        2,
        4,
    ]


def test_week_deduplication_state_survives_restarts(run, tmp_path, stop_at_commit):
    append_stream_file(tmp_path, "week_docs", doc("stored", 2022, 41))
    invalid_item = chart_item("rl2", rank="")
    append_stream_file(
        tmp_path,
        "chart_items",
        chart_item("stored"),
        chart_item(week="05", item_id=9),
        invalid_item,
    )
    stop_at_commit("admitted", committed=True)
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        run(streams.stream_dedup_weeks)
    append_stream_file(
        tmp_path,
        "chart_items",
        chart_item(week=" 5", item_id=1),
        chart_item("rl2", item_id=2),
    )
    deduplicated_df = run(streams.stream_dedup_weeks)
    assert values(deduplicated_df, "release_id", "week", "item_id") == [
        ("rl1", 5, 9),
        ("rl2", 41, 2),
    ]


def test_empty_refetch_permanently_deletes_rows_and_failed_refetch_keeps_them(
    spark, run, tmp_path
):
    row = build.chart_row("rl1")
    first_page, stale_page, empty_page = (
        build.chart_page("2022W41", *rows) for rows in ([row], [row], [])
    )
    other_page = build.chart_page("2022W42", row, build.chart_row("rl2", "$?"))
    for pages in (
        [first_page, other_page],
        [empty_page, build.failed_fetch(other_page)],
        [stale_page],
    ):
        append_stream_file(tmp_path, "chart_pages", *pages)
        current_df = run(streams.stream_chart_pages)
    assert values(current_df, "week", "release_id") == [(42, "rl1")]
    assert values(
        read_quarantine(spark, f"{tmp_path}/output", "chart_rows"), "release_id"
    ) == ["rl2"]


def test_late_week_reduces_following_year_takings(run, tmp_path):
    stored_docs = [
        doc("rl1", 2020, cumul=10),
        doc("rl1", 2022, cumul=100),
        doc("rl2", 2022, cumul=50),
    ]
    append_stream_file(tmp_path, "week_docs", *stored_docs)
    append_stream_file(
        tmp_path, "chart_items", chart_item("rl1", "2021", takings_cumul="$70")
    )
    assert values(run(streams.stream_release_ranking)) == [
        (2020, 1, "rl1", 10),
        (2021, 1, "rl1", 60),
        (2022, 1, "rl2", 50),
        (2022, 2, "rl1", 30),
    ]


def test_release_is_dequeued_when_details_arrive(run, tmp_path):
    append_stream_file(tmp_path, "chart_items", chart_item("rl1"), chart_item("rl2"))
    append_stream_file(tmp_path, "release_items", release_item("rl1", total_world=None))
    assert values(run(streams.stream_pending_enrichment), "release_id") == [
        "rl1",
        "rl2",
    ]
    append_stream_file(tmp_path, "release_items", release_item("rl1"))
    assert values(run(streams.stream_pending_enrichment), "release_id") == ["rl2"]


def test_late_reports_do_not_update_closed_weeks(run, tmp_path):
    on_time_report = report(datetime(2021, 1, 4))
    append_stream_file(
        tmp_path,
        "takings_reports",
        on_time_report,
        on_time_report,
        report(datetime(2021, 3, 1), 5),
    )
    assert values(run(streams.stream_closed_weeks), "week_start", "takings") == [
        (date(2021, 1, 4), 10)
    ]
    late_reports = [report(datetime(2021, 1, 5)), report(datetime(2021, 3, 2), 2)]
    append_stream_file(
        tmp_path, "takings_reports", *late_reports, report(datetime(2021, 6, 1))
    )
    assert values(run(streams.stream_closed_weeks), "week", "takings") == [
        (1, 10),
        (9, 7),
    ]


def test_shuffled_multi_batch_backlog_closes_same_weeks_as_single_file(
    spark, awkward_dir, tmp_path
):
    report_rows = pq.read_table(f"{awkward_dir}/takings_reports.parquet").to_pylist()
    random.Random(3).shuffle(report_rows)
    for offset in range(40):
        append_stream_file(tmp_path, "takings_reports", *report_rows[offset::40])
    ledger = WeekLedger(spark, f"{tmp_path}/output")
    ledger.advance(
        stream_table(spark, str(tmp_path), "takings_reports", files_per_batch=10)
    )
    assert_matches_sql(ledger.closed_weeks(), "stream_closed_weeks", awkward_dir)


def test_reports_are_closed_open_or_late_and_future_dates_do_not_close_weeks(
    spark, run, tmp_path, stop_at_commit
):
    january = datetime(2021, 1, 4)
    march = datetime(2021, 3, 1)
    on_time_report = report(january, 1)
    late_report = report(january, 2)
    future_reports = [
        report(datetime(2099, 1, 5), 4),
        report(datetime(2022, 1, 3), 8, received_at=march),
    ]
    append_stream_file(
        tmp_path,
        "takings_reports",
        on_time_report,
        *future_reports,
        report(march, 16),
        report(None),
        report(march, None),
    )
    run(streams.stream_closed_weeks)
    append_stream_file(
        tmp_path,
        "takings_reports",
        on_time_report,
        late_report,
        late_report,
        report(march, 32),
    )
    stop_at_commit("late_reports", committed=True)
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        run(streams.stream_closed_weeks)

    assert values(run(streams.stream_closed_weeks), "year", "week", "takings") == [
        (2021, 1, 1)
    ]
    ledger = WeekLedger(spark, f"{tmp_path}/output")
    assert values(ledger.open_weeks(), "year", "takings") == [
        (2021, 48),
        (2022, 8),
        (2099, 4),
    ]
    assert values(ledger.late_reports(), "takings") == [2]


def test_incremental_batch_writes_only_affected_pages_and_releases(run, tmp_path):
    release_ids = [f"rl{i}" for i in range(100)]
    append_stream_file(
        tmp_path,
        "chart_pages",
        *(
            build.chart_page("2022W41", build.chart_row(release_id), sheet=release_id)
            for release_id in release_ids
        ),
    )
    append_stream_file(tmp_path, "chart_items", *map(chart_item, release_ids))
    append_stream_file(tmp_path, "release_items")
    run(streams.stream_chart_pages)
    run(streams.stream_pending_enrichment)
    count_before = build.count_rows_written(tmp_path / "output")

    append_stream_file(
        tmp_path,
        "chart_pages",
        build.chart_page("2022W41", build.chart_row("other"), sheet="rl7"),
    )
    assert run(streams.stream_chart_pages).count() == 100
    # Two new rows: the page marker and its chart row.
    assert build.count_rows_written(tmp_path / "output") == count_before + 2

    append_stream_file(tmp_path, "release_items", release_item("rl7"))
    assert run(streams.stream_pending_enrichment).count() == 99
    # Two more rows: the release's state and its queue entry.
    assert build.count_rows_written(tmp_path / "output") == count_before + 4


def test_running_stream_processes_file_with_old_modification_time(spark, tmp_path):
    append_stream_file(tmp_path, "takings_reports", report(datetime(2021, 1, 4)))
    output_dir = f"{tmp_path}/output"
    reports_df = stream_table(spark, str(tmp_path), "takings_reports")
    query = reports.start_weekly_totals(reports_df, output_dir, interval="1 second")
    try:
        query.processAllAvailable()
        delayed_file = append_stream_file(
            tmp_path / "outbox",
            "takings_reports",
            report(datetime(2021, 1, 10, 23, 59)),
        )
        os.utime(delayed_file, (10**9, 10**9))
        os.link(delayed_file, tmp_path / "takings_reports.parquet" / delayed_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(reports.read_totals(spark, output_dir), "week", "n_reports") == [
        (1, 2)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_micro_batches_use_adaptive_query_execution_to_handle_skew(spark, tmp_path):
    append_stream_file(tmp_path, "chart_items", chart_item())
    plans = []

    def record_plan(batch_df):
        plans.append(
            batch_df.distinct()._jdf.queryExecution().executedPlan().toString()
        )

    items_df = stream_table(spark, str(tmp_path), "chart_items")
    running.await_queries(
        running.start_foreach_batch(
            items_df, record_plan, f"{tmp_path}/output", "plans", None
        )
    )
    assert "AdaptiveSparkPlan" in plans[0]


def get_state_row_counts(query) -> list[int]:
    running.await_queries(query)
    return [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]


def test_state_stays_bounded_without_data_loss_or_duplicates(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    output_dir = f"{tmp_path}/output"
    first_day = datetime(2021, 1, 4)
    quarters = [
        [report(first_day + timedelta(91 * quarter + day), 1) for day in range(14)]
        for quarter in range(6)
    ]
    late_report = report(first_day, 100)
    future_report = report(datetime(2099, 1, 5), 1000, received_at=first_day)
    dedup_state_sizes, window_state_sizes = [], []
    for batch in [
        [future_report, *quarters[0]],
        *quarters[1:],
        [late_report, late_report, *quarters[0], *quarters[5]],
    ]:
        append_stream_file(tmp_path, "takings_reports", *batch)
        dedup_state_sizes.append(
            get_state_row_counts(
                start_ingesting_reports(
                    stream_table(spark, str(tmp_path), "takings_reports"), output_dir
                )
            )
        )
        window_state_sizes.append(
            get_state_row_counts(
                reports.start_weekly_totals(
                    stream_ingested_reports(spark, output_dir), output_dir
                )
            )
        )

    assert [sizes[-1] for sizes in dedup_state_sizes[1:]] == [14] * 6
    assert [sizes[-1] for sizes in window_state_sizes] == [2] * 7
    assert values(reports.read_totals(spark, output_dir), "n_reports", "takings") == [
        (1, 1000),
        *[(7, 7)] * 11,
        (8, 107),
    ]
    assert values(reports.read_overdue_reports(spark, output_dir), "takings") == [
        100,
        1000,
    ]


def test_large_shuffled_backlog_is_processed_without_data_loss(
    spark, samples, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "9999",
        }
    )
    report_rows = pq.read_table(f"{samples}/sf0.01/takings_reports.parquet").to_pylist()
    output_dir = f"{tmp_path}/output"
    random.Random(3).shuffle(report_rows)
    for offset in range(3000):
        append_stream_file(tmp_path, "takings_reports", *report_rows[offset::3000])
    running.await_queries(
        start_ingesting_reports(
            stream_table(spark, str(tmp_path), "takings_reports"), output_dir
        )
    )
    running.await_queries(
        reports.start_weekly_totals(
            stream_ingested_reports(spark, output_dir, files_per_batch=70), output_dir
        )
    )
    assert_matches_sql(
        reports.read_totals(spark, output_dir),
        "stream_weekly_takings",
        f"{samples}/sf0.01",
    )
    assert reports.read_overdue_reports(spark, output_dir).count() > 100


def test_batch_retry_after_write_does_not_duplicate_reports(
    run, tmp_path, stop_after_write
):
    append_stream_file(
        tmp_path,
        "takings_reports",
        report(datetime(2021, 1, 4), 1),
        report(datetime(1969, 12, 28, 23, 59), 2),
    )
    stop_after_write("parquet")
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        run(streams.stream_weekly_takings)
    assert values(run(streams.stream_weekly_takings), "year", "week", "takings") == [
        (1969, 52, 2),
        (2021, 1, 1),
    ]


def test_skewed_release_is_salted_and_new_item_writes_two_rows(spark, run, tmp_path):
    def make_fetch_kwargs(microseconds: int) -> dict:
        return {
            "fetched_at": datetime(9000, 1, 1) + timedelta(microseconds=microseconds)
        }

    append_stream_file(
        tmp_path,
        "chart_items",
        *(chart_item("hot", **make_fetch_kwargs(i // 2)) for i in range(5000)),
    )
    append_stream_file(tmp_path, "release_items")
    run(streams.stream_pending_enrichment)
    salted_counts_df = RevisedTable(
        spark, f"{tmp_path}/output/shares", ["release_id", "salt"]
    ).read()
    assert max(values(salted_counts_df, "pending_items")) < 5000 / 6

    count_before = build.count_rows_written(tmp_path / "output")
    append_stream_file(
        tmp_path, "chart_items", chart_item("hot", **make_fetch_kwargs(3000))
    )
    assert values(run(streams.stream_pending_enrichment), "pending_items") == [5001]
    assert build.count_rows_written(tmp_path / "output") == count_before + 2

    append_stream_file(
        tmp_path,
        "release_items",
        release_item("hot", **make_fetch_kwargs(2000)),
        release_item("hot", **make_fetch_kwargs(7)),
    )
    timestamps = [*make_fetch_kwargs(2000).values(), *make_fetch_kwargs(2001).values()]
    assert values(run(streams.stream_pending_enrichment)) == [
        ("hot", timestamps[0], 999, timestamps[1])
    ]


@pytest.mark.parametrize("n_releases", [150, 1500])
def test_rows_written_per_ranking_batch_are_independent_of_table_size(
    run, tmp_path, n_releases
):
    years = range(2015, 2023)
    stored_docs = (
        doc(f"rl{year}-{n}", year, cumul=1000 + n)
        for year in years
        for n in range(n_releases)
    )
    append_stream_file(tmp_path, "week_docs", *stored_docs)
    append_stream_file(tmp_path, "chart_items")
    run(streams.stream_release_ranking)
    # Cumulative totals: one below the stored value, one outside the top 100, and one ranked first in its year.
    for cumulative_takings, expected_row_count in [
        ("$5", 0),
        ("$1,001", 1),
        ("$9,999", 101),
    ]:
        count_before = build.count_rows_written(tmp_path / "output")
        append_stream_file(
            tmp_path,
            "chart_items",
            chart_item("rl2020-0", "2020", takings_cumul=cumulative_takings),
        )
        ranking_df = run(streams.stream_release_ranking)
        assert (
            build.count_rows_written(tmp_path / "output")
            == count_before + expected_row_count
        )
    assert values(
        ranking_df.filter("year = 2020 AND position = 1"), "release_id", "takings"
    ) == [("rl2020-0", 9999)]


@pytest.mark.parametrize(
    "query", [streams.stream_weekly_takings, streams.stream_genre_takings]
)
def test_totals_are_empty_without_valid_reports(run, tmp_path, query):
    append_stream_file(tmp_path, "week_docs")
    append_stream_file(tmp_path, "takings_reports", report(None))
    assert run(query).isEmpty()
