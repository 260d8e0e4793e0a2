"""Incremental search index updates match a full rebuild and write only changed entries."""

import pytest
from pyspark.errors import StreamingQueryException
from marquee.jobs.search_index import SearchIndex
from marquee.operators.search import ENTRY_COLUMNS, ROUTES, build_search_entries
from marquee.queries.search import stream_search_index
from tests.builders import (
    FETCHED_AT,
    actor,
    append_stream_file,
    director,
    doc,
    create_docs_df,
    create_df,
    release_item,
    count_rows_written,
    values,
)


def collect_all_hits(index: SearchIndex) -> list:
    searches = index.spark.createDataFrame(
        [(route, ".") for route in ROUTES], "route string, argument string"
    )
    return values(index.answer(searches).hits, *ENTRY_COLUMNS)


def test_incremental_updates_accumulate_until_full_rebuild_is_cheaper(spark, tmp_path):
    films = [doc(f"rl{i}", title=f"Film {i}") for i in range(8)]
    index = SearchIndex.publish(create_docs_df(spark, *films), str(tmp_path))
    update_counts = []
    for i in range(3):
        old_film, films[i] = films[i], doc(f"rl{i}", title="Renamed")
        entries = (
            build_search_entries(create_docs_df(spark, film))
            for film in (old_film, films[i])
        )
        index = index.updated(create_docs_df(spark, *films), *entries)
        update_counts.append(index.n_updates)
        assert collect_all_hits(index) == [
            ("title_search", film["release_id"], film["title"]) for film in films
        ]
    assert update_counts == [1, 2, 0]


def test_restart_between_store_and_index_commits_removes_stale_title(
    spark, tmp_path, stop_at_commit
):
    append_stream_file(
        tmp_path,
        "week_docs",
        doc("rl1", title="Old"),
        *(doc(f"x{i}", title="Film") for i in range(9)),
    )
    append_stream_file(tmp_path, "release_items", release_item("rl1", title="New"))
    append_stream_file(
        tmp_path,
        "page_requests",
        {"requested_at": FETCHED_AT, "route": "title_search", "argument": "old|new"},
    )
    stop_at_commit("supplements")
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        stream_search_index(spark, str(tmp_path), f"{tmp_path}/live")
    before_restart = SearchIndex(spark, f"{tmp_path}/live/index").search(
        "title_search", "old|new"
    )
    assert values(before_restart.hits, "label") == ["Old"]
    assert values(
        stream_search_index(spark, str(tmp_path), f"{tmp_path}/live"), "label"
    ) == ["New"]
