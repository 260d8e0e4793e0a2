"""Test the side outputs that queries write in addition to their result."""

import pytest

from marquee.jobs.quarantine import read_quarantine
from marquee.queries import extraction, loading, rankings, streams, upkeep
from marquee.sources.files import list_names
from tests import builders as build
from tests.builders import chart_item, doc, release_item, values


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the input tables. The invalid row in each feed has ID -1."""
    requests = [
        {"requested_at": build.FETCHED_AT, "route": "release_ranking", "argument": arg}
        for arg in ("2022", "abc")
    ]
    return build.write_tables(
        tmp_path_factory.mktemp("feeds"),
        week_docs=[doc("rl1", 2021), doc("rl2", 2022)],
        chart_items=[chart_item(), chart_item(item_id=-1, takings="?")],
        release_items=[release_item(), release_item(item_id=-1, rating="?")],
        backup_lines=[build.backup_line(1, "{") | {"line_id": -1}],
        page_requests=requests,
    )


@pytest.mark.parametrize(
    ("query", "feed", "key"),
    [
        (extraction.clean_chart_items, "chart_items", "item_id"),
        (loading.merge_chart_items, "chart_items", "item_id"),
        (extraction.clean_release_items, "release_items", "item_id"),
        (loading.apply_enrichment, "release_items", "item_id"),
        (loading.upsert_release_table, "release_items", "item_id"),
        (streams.stream_enrich, "release_items", "item_id"),
        (upkeep.read_backups, "backup_lines", "line_id"),
    ],
)
def test_invalid_row_is_quarantined(spark, data_dir, tmp_path, query, feed, key):
    query(spark, data_dir, output=str(tmp_path))
    assert values(read_quarantine(spark, str(tmp_path), feed), key) == [-1]


def test_malformed_ranking_requests_are_written_as_rejected(spark, data_dir, tmp_path):
    rankings.requested_rankings(spark, data_dir, str(tmp_path))
    assert values(spark.read.parquet(f"{tmp_path}/rejected_requests"), "argument") == [
        "abc"
    ]


def test_ranking_output_is_partitioned_by_year(spark, data_dir, tmp_path):
    rankings.release_ranking_every_year(spark, data_dir, f"{tmp_path}/years")
    assert list_names(spark, f"{tmp_path}/years") == ["year=2021", "year=2022"]
    assert values(spark.read.parquet(f"{tmp_path}/years/year=2021"), "release_id") == [
        "rl1"
    ]
