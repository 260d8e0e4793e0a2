"""Tests that corpus queries with a SQL equivalent return the same rows as DuckDB."""

from collections import Counter

import duckdb
import pytest

from marquee.llm import queries
from tests.llm.corpus import to_multiset


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.embedding_codes]
)
def test_query_matches_reference_sql(spark, samples, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{samples}/sf0.01/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(queries.sql_for(query.__name__))
        actual = query(spark, f"{samples}/sf0.01")
        assert actual.columns == expected.columns
        assert to_multiset(actual) == Counter(expected.fetchall()) != Counter()
