"""Spark SQL functions for parsing fetched pages.

The UDTFs ``index_page``, ``chart_page``, ``release_page``, ``title_page`` and ``credits_page`` extract
raw fields from a page's ``html``. They run the same parser as :mod:`marquee.sources.pages` on Arrow batches in
the tasks that read the pages, without a shuffle. ``chart_item`` maps a chart row's cells to named fields, and
returns null if the row is not a valid chart item::

    SELECT page_id, pos + 1 AS row_no, chart_item(url, heading, cells) AS item
    FROM chart_pages, LATERAL chart_page(html), LATERAL posexplode(rows) AS chart_row(pos, cells)
"""

from pyspark.sql import SparkSession

from marquee.sources.pages import NODE_OFFSETS_FROM_TITLE, build_parser_udtfs

_HAS_NOTE = "left(get(cells.nodes, 3), 1) NOT IN ('$', '€')"
_RELEASE_ID = "get(split(cells.link, '/'), 2)"
_FIELDS = {
    "release_id": _RELEASE_ID,
    "year": "substring_index(get(split(url, '/'), 4), 'W', 1)",
    "week": "right(heading, 2)",
    "rank": "get(cells.nodes, 0)",
    "rank_last_week": "get(cells.nodes, 1)",
    "title": f"concat_ws(' ', get(cells.nodes, 2), if({_HAS_NOTE}, get(cells.nodes, 3), NULL))",
    **{
        name: f"get(cells.nodes, {offset} + int({_HAS_NOTE}))"
        for name, offset in NODE_OFFSETS_FROM_TITLE.items()
    },
}
_CHART_ITEM_FUNCTION_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION
    chart_item(url STRING, heading STRING, cells STRUCT<nodes: ARRAY<STRING>, link: STRING>)
    RETURN CASE WHEN size(cells.nodes) - int({_HAS_NOTE}) > {max(NODE_OFFSETS_FROM_TITLE.values())} AND {_RELEASE_ID} != ''
                THEN named_struct({", ".join(f"'{name}', {value}" for name, value in _FIELDS.items())}) END
"""


def register_page_functions(spark: SparkSession) -> None:
    """Register the five parser UDTFs and the ``chart_item`` SQL function in this session."""
    for name, udtf in build_parser_udtfs().items():
        spark.udtf.register(name, udtf)
    spark.sql(_CHART_ITEM_FUNCTION_SQL)
