"""Test that the SQL table functions (UDTFs) return the same rows as the extraction jobs."""

import pytest

from marquee.queries import extraction
from marquee.sources.page_sql import register_page_functions
from marquee.sources.tables import read_table
from tests import builders as build
from tests.comparison import assert_same_rows

CHART_ROWS_SQL = """
    SELECT page_id, row_no, item.*
    FROM (SELECT page_id, place + 1 AS row_no, chart_item(url, heading, cells) AS item
          FROM {chart_pages}, LATERAL chart_page(html), LATERAL posexplode(rows) AS charted(place, cells))
    WHERE item IS NOT NULL
"""


@pytest.fixture(autouse=True)
def registered(spark):
    register_page_functions(spark)


def test_lateral_query_matches_chart_extraction_without_shuffle(
    spark, samples, awkward_dir
):
    for data_dir in (f"{samples}/sf0.01", awkward_dir):
        sql_df = spark.sql(
            CHART_ROWS_SQL, chart_pages=read_table(spark, data_dir, "chart_pages")
        )
        extracted_df = extraction.extract_chart_rows(spark, data_dir)
        assert sql_df.dtypes == extracted_df.dtypes
        assert "ArrowEvalPythonUDTF" in build.plan_of(
            sql_df
        ) and "Exchange" not in build.plan_of(sql_df)
        assert_same_rows(sql_df.collect(), extracted_df.collect())


@pytest.mark.parametrize(
    ("function", "page", "pieces", "expected"),
    [
        (
            "index_page",
            build.index_page("2022W41"),
            "heading, links",
            ("For 2022", ["/weekend/2022W41/"]),
        ),
        (
            "release_page",
            build.release_page("rl1", "ft1"),
            "amounts[1], facts[1][1]",
            ("$500", "2 hr"),
        ),
        (
            "title_page",
            build.title_page("ft1"),
            "score, leads.name, figure",
            ("7.5", ["Ann"], None),
        ),
        (
            "credits_page",
            build.credits_page("ft1"),
            "director.link, `cast`.role",
            ("/name/pn9/", [None, "Hero"]),
        ),
    ],
)
def test_udtfs_parse_each_page_type_and_skip_failed_fetches(
    spark, function, page, pieces, expected
):
    pages_df = build.create_df(spark, "chart_pages", page, build.failed_fetch(page))
    assert spark.sql(
        f"SELECT {pieces} FROM {{it}}, LATERAL {function}(html)", it=pages_df
    ).collect() == [expected]
