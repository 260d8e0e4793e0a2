"""Compare a query's result with its reference SQL, run in DuckDB on the same files."""

import math

import duckdb
from pyspark.sql import DataFrame

from marquee.queries import sql_for
from marquee.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql_for(query_name), data_dir)
    assert expected_rows, "the data gives this query nothing to get wrong"
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-15)
    return ours == theirs
