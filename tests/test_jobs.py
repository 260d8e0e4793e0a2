"""Test the write jobs for quarantine handling, failure recovery and idempotency."""

import json

import pytest

from marquee.jobs import publish, restore
from marquee.jobs.quarantine import read_quarantine
from marquee.jobs.split import SplitStore
from marquee.jobs.store import Store
from marquee.operators.people import person_page
from marquee.operators.roles import Role
from marquee.queries import loading
from marquee.sources.tables import read_docs, table_path
from tests import builders as build
from tests.builders import (
    chart_item,
    director,
    doc,
    create_docs_df,
    create_df,
    release_item,
    values,
)
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/store"


def test_refresh_recovers_from_interruption_at_every_stage(
    spark, awkward_dir, folder, stop_at_commit
):
    Store.adopting(spark, table_path(awkward_dir, "week_docs"), folder)
    for table in ("backup_counts", "chart_rows", "release_pages"):
        stop_at_commit(table, committed=table == "chart_rows")
        with pytest.raises(InterruptedError):
            loading.refresh_store(spark, awkward_dir, folder)
    assert_matches_sql(
        loading.refresh_store(spark, awkward_dir, folder), "refresh_store", awkward_dir
    )

    doc_ids = values(Store(spark, folder).read(), "doc_id")
    assert len(doc_ids) == len(set(doc_ids))
    line_ids = values(read_quarantine(spark, folder, "backup_lines"), "line_id")
    assert line_ids and len(line_ids) == len(set(line_ids))
    assert values(
        read_quarantine(spark, folder, "chart_rows"), "release_id", "problems"
    ) == [("new", [("takings", "$1.5", "unreadable")])]
    assert values(read_quarantine(spark, folder, "release_pages"), "release_id") == [
        "rl2"
    ]


def test_refresh_skips_load_and_enrichment_for_incomplete_store(spark, tmp_path):
    data_dir = build.write_tables(
        tmp_path,
        week_docs=[doc("rl1")],
        backup_files=[build.backup_file(1, "2")],
        index_pages=[build.index_page("2022W41")],
        chart_pages=[build.chart_page("2022W41", build.chart_row("rl2"))],
        release_pages=[build.release_page("rl1", "ft1")],
        title_pages=[build.title_page("ft1")],
        credit_pages=[build.credits_page("ft1")],
    )
    summary_df = loading.refresh_store(spark, data_dir)
    assert values(summary_df, "release_id", "enriched_rows", "complete") == [
        ("rl1", 0, False)
    ]


def test_backup_is_reprocessed_only_when_declared_count_increases(spark, folder):
    store = Store.holding(create_docs_df(spark, doc(doc_id=1, title="stored")), folder)
    titles = [(1, "differs"), (2, "first"), (2, "second"), (3, "late")]
    lines = [
        build.backup_line(7, json.dumps(doc(doc_id=doc_id, title=title)))
        for doc_id, title in titles
    ]

    def restore_and_get_titles(declared_count: str, n_lines: int) -> list[str]:
        files_df = create_df(
            spark, "backup_files", build.backup_file(7, declared_count)
        )
        restore.restore_backups(
            store, files_df, create_df(spark, "backup_lines", *lines[:n_lines])
        )
        return values(store.read(), "title")

    assert restore_and_get_titles("9\n", 3) == ["first", "stored"]
    assert restore_and_get_titles("9\n", 4) == ["first", "stored"]
    assert restore_and_get_titles("10\n", 4) == ["first", "late", "stored"]


def test_upsert_is_idempotent(spark, awkward_dir, folder):
    for _ in range(2):
        result_df = loading.upsert_release_table(spark, awkward_dir, folder)
        assert_matches_sql(result_df, "upsert_release_table", awkward_dir)


def test_release_table_tracks_releases_pending_enrichment(spark, folder):
    enriched_docs = [
        doc("done", director=director()),
        doc("stale", director=director()),
    ]
    store = SplitStore.holding(
        create_docs_df(spark, *enriched_docs, doc("stale", week=2), doc("never")),
        folder,
    )
    weekly_files = store.weekly.read().inputFiles()
    assert values(store.waiting_releases()) == ["never", "stale"]
    store.upsert(
        create_df(
            spark,
            "release_items",
            release_item("stale", item_id=2),
            release_item("uncharted"),
        )
    )
    store.upsert(
        create_df(
            spark, "release_items", release_item("stale", item_id=1, title="Older")
        )
    )
    assert values(store.waiting_releases()) == ["never"]
    assert values(store.documents(), "title") == [None, None, "Described", "Described"]
    assert sorted(SplitStore(spark, folder).weekly.read().inputFiles()) == sorted(
        weekly_files
    )


def test_published_release_page_is_readable_by_id(spark, awkward_dir, folder):
    published = publish.publish_release_pages(read_docs(spark, awkward_dir), folder)
    assert_matches_sql(published.series, "release_series", awkward_dir)
    assert_matches_sql(published.cast, "release_cast", awkward_dir)
    page = publish.read_release_page(spark, folder, "run1")
    assert values(page.headers, "title", "director_id") == [("Run 1", "pn9")]
    running_total_df = page.series.filter("metric = 'takings_cumul'")
    assert values(running_total_df, "position", "amount") == [(1, 20091), (2, 20101)]
    assert values(page.cast, "actor_id") == ["chain2"]


@pytest.mark.parametrize("role", Role)
def test_published_person_page_matches_on_demand_page(spark, awkward_dir, folder, role):
    docs_df = read_docs(spark, awkward_dir)
    publish.publish_person_pages(docs_df, role, folder)
    published = publish.read_person_page(spark, folder, role, "star", "Val Mol")
    for stored_df, computed_df in zip(
        published, person_page(docs_df, role, "star", "Val Mol"), strict=True
    ):
        rows = stored_df.collect()
        assert rows
        assert_same_rows(computed_df.collect(), rows)
