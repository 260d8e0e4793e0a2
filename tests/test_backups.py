"""Tests for reading and writing backups. The corrupt lines are synthetic test data."""

import json

import pytest
from pyspark.errors import AnalysisException

from marquee.jobs import restore
from marquee.jobs.store import Store
from marquee.sources import backups
from marquee.sources.tables import read_docs
from tests.builders import backup_line, doc, create_docs_df, create_df

ROW = doc(doc_id=1)
LINE = json.dumps(ROW)


def changed(**overrides) -> str:
    return json.dumps(ROW | overrides)


VALID_LINES = [
    LINE,
    f" {LINE}\r\n",
    changed(rating="NaN", takings_diff_pct=-3, title=None, genres=[]),
    changed(crawler={"name": 5}, corrupt="x", seal=1),
    changed(director={}, full_cast=[{"name": "Ann", "extra": 1}]),
]
NON_OBJECT_LINES = [
    None,
    "",
    "null",
    "7",
    LINE[:-1],
    f"[{LINE}]",
    LINE.replace('"', "'"),
]
TRAILING_CONTENT_LINES = [f"{LINE}x", LINE * 2, f'{LINE},"seal":0}}']
SCHEMA_MISMATCH_LINES = [
    "{}",
    changed(release_id=None),
    changed(n_weeks=None),
    changed(year="2022"),
    changed(year=2022.5),
    changed(week=2**31),
    changed(title=7),
    changed(genres="War"),
    changed(genres=[7]),
    changed(director=[]),
    changed(rating="7.5"),
    changed(rating="Infinity"),
    changed(takings_diff_pct="NaN"),
    changed(main_cast=[{"name": {"first": "Ann"}}]),
]
INVALID_LINES = NON_OBJECT_LINES + TRAILING_CONTENT_LINES + SCHEMA_MISMATCH_LINES


def collect_sorted_reprs(df) -> list[str]:
    return sorted(repr(row) for row in df.collect())


def test_only_complete_and_well_typed_objects_are_valid(spark):
    lines = create_df(
        spark,
        "backup_lines",
        *(backup_line(1, line) for line in VALID_LINES + INVALID_LINES),
    )
    validity_by_line = {
        row.line: row.document is not None
        for row in backups.parse_lines(lines).collect()
    }
    assert validity_by_line == dict.fromkeys(VALID_LINES, True) | dict.fromkeys(
        INVALID_LINES, False
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_backup_round_trip_preserves_rows(spark, awkward_dir, tmp_path, file_format):
    docs = read_docs(spark, awkward_dir)
    backups.write_backup(docs, str(tmp_path), file_format)
    assert collect_sorted_reprs(
        backups.read_backup(spark, str(tmp_path), file_format)
    ) == collect_sorted_reprs(docs)
    assert backups.announced_count(spark, str(tmp_path)) == docs.count()


def test_restores_json_backup_into_empty_store(spark, awkward_dir, tmp_path):
    docs = read_docs(spark, awkward_dir)
    backups.write_backup(docs, f"{tmp_path}/backup", "json")
    files, lines = backups.read_as_restore_inputs(
        spark, f"{tmp_path}/backup", backup_id=1
    )
    store = Store.holding(create_docs_df(spark), f"{tmp_path}/store")
    assert not restore.is_complete(store, files)
    restore.restore_backups(store, files, lines)
    assert restore.is_complete(store, files)
    assert collect_sorted_reprs(
        store.read().select(*docs.columns)
    ) == collect_sorted_reprs(docs)


def test_write_backup_fails_if_backup_exists(spark, tmp_path):
    backups.write_backup(create_docs_df(spark, doc()), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        backups.write_backup(create_docs_df(spark), str(tmp_path))
