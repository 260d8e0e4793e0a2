"""Tests for atomic commits to Parquet tables."""

import pytest

from marquee.sources import versioned
from marquee.sources.revised import RevisedTable
from marquee.sources.versioned import VersionedTable
from tests.builders import values


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "year int, name string"
    )


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(spark, f"{tmp_path}/table", partition_by="year")


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    rows, reopen
):
    table = reopen()
    table.create(rows((1, "a"), (11, "b"), (-1, "c")))
    table.append(rows((1, "d")))
    snapshot_df = table.read()
    table.replace(rows((1, "e")), [1, -1])
    assert values(reopen().read()) == [(1, "e"), (11, "b")]
    assert values(snapshot_df, "name") == ["a", "b", "c", "d"]
    unused_dirs = [path.rpartition("/")[2] for path in table.unused_folders()]
    assert sorted(unused_dirs) == ["year=-1", "year=1", "year=1"]


def test_append_missing_is_idempotent_and_compacts_files(rows, reopen, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 3)
    for name in "abb":
        reopen().append_missing(rows((1, name)), ["name"], [1])
    assert values(reopen().read(), "name") == ["a", "b"]
    assert len(reopen().read().inputFiles()) == 1


def test_failure_before_commit_leaves_table_unchanged(rows, reopen, stop_at_commit):
    reopen().create(rows((1, "a")))
    stop_at_commit("table")
    with pytest.raises(InterruptedError):
        reopen().replace(rows((2, "b")))
    assert values(reopen().read()) == [(1, "a")]


def test_stale_writer_fails_with_commit_conflict(rows, reopen):
    first_writer, stale_writer = reopen(), reopen()
    first_writer.append(rows((1, "a")))
    with pytest.raises(FileExistsError):
        stale_writer.append(rows((2, "b")))
    assert values(reopen().read()) == [(1, "a")]


def test_external_data_is_read_in_place_until_replaced(spark, rows, reopen, tmp_path):
    original_df = rows((1, "a"), (2, "b"))
    original_df.write.parquet(f"{tmp_path}/original")
    reopen().adopt(f"{tmp_path}/original", original_df.schema)
    assert not (tmp_path / "table" / "data").exists()
    reopen().append(rows((2, "c")))
    reopen().replace(rows((1, "d")), [1])
    assert values(reopen().read()) == [(1, "d"), (2, "b"), (2, "c")]
    assert values(reopen().read([1])) == [(1, "d")]
    reopen().replace(rows((3, "e")))
    assert values(reopen().read()) == [(3, "e")]
    assert values(spark.read.parquet(f"{tmp_path}/original")) == [(1, "a"), (2, "b")]


def test_empty_table_differs_from_missing_table(rows, reopen):
    with pytest.raises(FileNotFoundError):
        reopen().read()
    reopen().create(rows())
    reopen().create(rows((1, "too late")))
    assert reopen().read().columns == ["year", "name"]
    assert reopen().read().isEmpty()


def test_upsert_replaces_all_rows_for_matching_keys_before_and_after_compaction(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 4)
    table = RevisedTable(spark, f"{tmp_path}/table", ["year"])
    table.create(rows((1, "a"), (1, "b"), (2, "c")))
    for name in "def":
        table.revise(rows((1, name), (3, name), (3, "g")))
        assert values(table.read()) == [(1, name), (2, "c"), (3, name), (3, "g")]
    assert len(table.read().inputFiles()) == 1


def test_exceeding_partition_limit_raises_instead_of_truncating(
    rows, reopen, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTITIONS", 2)
    assert sorted(reopen().partitions_of(rows((1, "a"), (2, "b"), (2, "c")))) == [1, 2]
    with pytest.raises(ValueError, match="over 2 different values of year"):
        reopen().partitions_of(rows((1, "a"), (2, "b"), (3, "c")))
