"""Test that the storage layout avoids shuffles in the update join and skips row groups in lookups."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marquee.jobs.split import SplitStore
from marquee.jobs.store import Store
from marquee.plans.ordering import MAX_GROUP_ROWS_KEY
from marquee.queries import loading, lookups, rankings, streams
from marquee.sources.bucketed import BucketedTable
from tests.builders import (
    chart_item,
    append_stream_file,
    director,
    doc,
    create_docs_df,
    create_df,
    plan_of,
    release_item,
    count_rows_scanned,
    count_rows_written,
    values,
)


@pytest.fixture
def store(spark, tmp_path, configure) -> SplitStore:
    """Create a skewed store where one release has a third of the weekly rows, with auto-broadcast disabled."""
    configure({MAX_GROUP_ROWS_KEY: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    hot_docs = [
        doc("hot", 2021 + week % 2, week, title="Old", director=director())
        for week in range(100)
    ]
    return SplitStore.holding(
        create_docs_df(spark, *hot_docs, *(doc(f"rl{n}") for n in range(200))),
        f"{tmp_path}/store",
    )


def test_update_join_avoids_shuffle_and_distributes_hot_key(spark, store, monkeypatch):
    plans, original_append = [], BucketedTable.append
    monkeypatch.setattr(
        BucketedTable,
        "append",
        lambda table, df: plans.append(plan_of(df)) or original_append(table, df),
    )
    store.upsert(
        create_df(spark, "release_items", release_item("hot"), release_item("rl7"))
    )
    store.append(
        create_df(
            spark,
            "chart_items",
            *(chart_item(key) for key in ["hot"] * 9 + ["new"] * 9 + ["rl7"]),
        )
    )

    # An update runs both partial and final aggregation on the weekly rows before their first shuffle.
    weekly_scan_stage = (
        plans[0].partition(store.weekly.name)[0].rpartition("Exchange")[2]
    )
    assert weekly_scan_stage.count("Aggregate(key=[shard") == 2
    docs_df = SplitStore(spark, store.folder).documents()
    assert "SortMergeJoin" in plan_of(docs_df) and "Exchange" not in plan_of(docs_df)
    assert values(docs_df.groupBy("title").count()) == [
        (None, 199),
        ("Charted", 9),
        ("Described", 111),
    ]
    partition_rows = docs_df.select(
        F.spark_partition_id().alias("task"), "release_id"
    ).collect()
    hot_partition_ids = [
        partition_id
        for partition_id, release_id in partition_rows
        if release_id == "hot"
    ]
    assert (
        max(map(hot_partition_ids.count, hot_partition_ids))
        < len(hot_partition_ids) / 2
    )


def test_copied_split_store_supports_lookups_and_rankings_without_catalog(
    spark, store, tmp_path, configure
):
    for title in ("First", "Second"):
        store.upsert(
            create_df(spark, "release_items", release_item("rl7", title=title))
        )
    store.compact()
    copy_dir = str(shutil.copytree(store.folder, tmp_path / "it's a copy"))
    copied_store = SplitStore(spark, copy_dir)
    assert copied_store.details.read().filter("release_id = 'rl7'").count() == 1
    assert values(copied_store.releases(), "release_id", "title") == [
        ("hot", "Old"),
        ("rl7", "Second"),
    ]
    assert rankings.release_ranking_all_time(spark, copy_dir).count() == 201
    assert values(lookups.release_page(spark, copy_dir, "rl7"), "title") == ["Second"]
    assert (
        copied_store.release("hot").count() == 100
        and copied_store.release("unknown").isEmpty()
    )

    configure({"spark.sql.maxMetadataStringLength": "5000"})
    assert (
        plan_of(copied_store.release("rl7")).count("SelectedBucketsCount: 1 out of 8")
        == 2
    )


def test_merge_matches_weekly_rows_without_shuffle_and_writes_only_changes(
    spark, store
):
    older_item, newer_item = (
        chart_item("hot", "2021", "2", takings=takings) for takings in ("$5", "$7")
    )
    items_df = create_df(
        spark, "chart_items", newer_item, chart_item("rl7", week="1"), chart_item("new")
    )
    merge_keys_df = spark.createDataFrame(
        [("hot", 2021, 2)], "release_id string, year int, week int"
    )
    weekly_scan_stage = (
        plan_of(store._held(merge_keys_df))
        .partition(store.weekly.name)[0]
        .rpartition("Exchange")[2]
    )
    assert (
        "LeftSemi" in weekly_scan_stage
        and weekly_scan_stage.count("Aggregate(key=[shard") == 2
    )

    for batch_df in (items_df, items_df, create_df(spark, "chart_items", older_item)):
        store.merge(batch_df)
        assert store.weekly.read().count() == 303
    merged_df = store.documents().filter("merged_item_id IS NOT NULL")
    assert values(merged_df, "release_id", "takings", "title") == [
        ("hot", 7, "Old"),
        ("new", 10, "Charted"),
        ("rl7", 10, "Charted"),
    ]
    assert store.documents().count() == 301 and "Exchange" not in plan_of(
        store.documents()
    )


def test_retried_merge_deduplicates_all_shards_and_compaction_preserves_results(
    spark, tmp_path, configure, stop_after_write
):
    configure({MAX_GROUP_ROWS_KEY: "5"})
    duplicates = [doc("hot", 2022, 41) for _ in range(40)]
    store = SplitStore.holding(create_docs_df(spark, *duplicates), f"{tmp_path}/store")
    items_df = create_df(
        spark, "chart_items", chart_item("hot", takings="$7"), chart_item("new")
    )
    stop_after_write("insertInto")
    with pytest.raises(InterruptedError):
        store.merge(items_df)
    store.merge(items_df)
    store.append(create_df(spark, "chart_items", chart_item("hot", takings="$8")))

    last_id = duplicates[-1]["doc_id"]
    expected = [(last_id, "hot", 7), (last_id + 1, "new", 10), (last_id + 2, "hot", 8)]
    assert values(store.documents(), "doc_id", "release_id", "takings") == expected
    store.compact()
    assert values(store.documents(), "doc_id", "release_id", "takings") == expected
    assert (
        values(store.release("hot"), "takings") == [7, 8]
        and store.weekly.read().count() <= 10
    )


def test_streaming_upsert_is_idempotent_when_replayed_after_write(
    spark, tmp_path, stop_after_write
):
    append_stream_file(tmp_path, "week_docs", doc("rl1"))
    append_stream_file(tmp_path, "release_items", release_item("rl1"))
    loading.split_store(spark, str(tmp_path), f"{tmp_path}/store")
    stop_after_write("insertInto")
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        streams.stream_upsert_releases(spark, str(tmp_path), f"{tmp_path}/store")
    assert values(
        streams.stream_upsert_releases(spark, str(tmp_path), f"{tmp_path}/store"),
        "title",
    ) == ["Described"]
    assert count_rows_written(tmp_path / "store" / "releases") == 1


def test_bloom_filters_skip_row_groups_without_lookup_key(spark, tmp_path, configure):
    store = Store(spark, str(tmp_path))
    # Each batch's IDs span the full range, so min/max statistics cannot prune any row group.
    for week in range(10):
        store.insert(
            create_docs_df(
                spark, *(doc(f"rl{i:05}", week=week) for i in range(week, 5000, 10))
            )
        )
    configure({"spark.sql.adaptive.enabled": "false"})
    assert values(store.release("rl02503"), "week") == [3]
    assert count_rows_scanned(store.release("rl02503")) == 500
    assert sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 10 * 25_000
    configure({"parquet.filter.bloom.enabled": "false"})
    assert count_rows_scanned(store.release("rl02503")) == 5000


def test_multi_key_lookup_skips_row_groups_and_joins_above_pushdown_limit(
    spark, tmp_path, configure
):
    store = Store(spark, str(tmp_path))
    for week in range(4):
        store.insert(
            create_docs_df(
                spark, *(doc(f"rl{i:05}", week=week) for i in range(week, 2000, 4))
            )
        )
    ids = [f"rl{i:05}" for i in range(3, 2000, 100)]
    lookup_keys_df = spark.createDataFrame(
        [(key,) for key in [*ids, *ids, "unknown", None]], "release_id string"
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    assert values(store.releases(lookup_keys_df), "release_id") == ids
    assert count_rows_scanned(store.releases(lookup_keys_df)) == 500
    assert values(store.releases(lookup_keys_df, max_pushed=5), "release_id") == ids
    assert store.releases(lookup_keys_df.limit(0)).isEmpty()
