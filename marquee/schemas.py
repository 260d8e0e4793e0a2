"""Explicit schemas for every table the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


DIRECTOR = make_struct(name=TEXT, director_id=TEXT)
FULL_CAST = ArrayType(make_struct(name=TEXT, actor_id=TEXT, role=TEXT, img_link=TEXT))
MAIN_CAST = ArrayType(make_struct(name=TEXT, actor_id=TEXT, img_link=TEXT))

# A release's entry in a weekly chart.
CHART = make_struct(
    release_id=TEXT,
    year=INT,
    week=INT,
    week_year=TEXT,
    rank=INT,
    rank_last_week=INT,
    takings=BIGINT,
    takings_diff_pct=DOUBLE,
    takings_cumul=BIGINT,
    screens=INT,
    screens_diff=INT,
    n_weeks=INT,
    distributor=TEXT,
    title=TEXT,
)

# Columns that enrichment adds to every weekly row of a release. Enrichment also overwrites the title.
ENRICHMENT = make_struct(
    rating=DOUBLE,
    release_date=TEXT,
    running_time=INT,
    genres=ArrayType(TEXT),
    total_domestic=BIGINT,
    total_world=BIGINT,
    budget=TEXT,
    country_origin=TEXT,
    summary=TEXT,
    poster=TEXT,
    director=DIRECTOR,
    full_cast=FULL_CAST,
    main_cast=MAIN_CAST,
)

WEEK_DOCS = StructType([StructField("doc_id", BIGINT), *CHART, *ENRICHMENT])

WEEK_KEY = ("release_id", "year", "week")
DETAIL_COLUMNS = ("title", *ENRICHMENT.names)
REQUIRED_COLUMNS = (
    "doc_id",
    *WEEK_KEY,
    "week_year",
    "rank",
    "takings",
    "takings_cumul",
    "n_weeks",
)

CHART_ITEMS = make_struct(
    item_id=BIGINT,
    fetched_at=TIME,
    release_id=TEXT,
    year=TEXT,
    week=TEXT,
    rank=TEXT,
    rank_last_week=TEXT,
    title=TEXT,
    takings=TEXT,
    takings_diff_pct=TEXT,
    takings_cumul=TEXT,
    screens=TEXT,
    screens_diff=TEXT,
    n_weeks=TEXT,
    distributor=TEXT,
)

RELEASE_ITEMS = make_struct(
    item_id=BIGINT,
    fetched_at=TIME,
    release_id=TEXT,
    title=TEXT,
    rating=TEXT,
    release_date=TEXT,
    running_time=TEXT,
    genres=TEXT,
    total_domestic=TEXT,
    total_world=TEXT,
    budget=TEXT,
    country_origin=TEXT,
    summary=TEXT,
    poster=TEXT,
    director=DIRECTOR,
    full_cast=FULL_CAST,
    main_cast=MAIN_CAST,
)

PAGES = make_struct(page_id=BIGINT, url=TEXT, fetched_at=TIME, html=TEXT)
BACKUP_FILES = make_struct(
    backup_id=BIGINT, published_at=TIME, announced_count=TEXT, local_count=TEXT
)
BACKUP_LINES = make_struct(line_id=BIGINT, backup_id=BIGINT, line=TEXT)
PAGE_REQUESTS = make_struct(requested_at=TIME, route=TEXT, argument=TEXT)
PAGE_VIEWS = make_struct(
    view_id=BIGINT, visit_id=BIGINT, viewed_at=TIME, kind=TEXT, page_key=TEXT, name=TEXT
)

TAKINGS_REPORTS = make_struct(
    report_id=BIGINT,
    release_id=TEXT,
    cinema_id=BIGINT,
    shown_at=TIME,
    received_at=TIME,
    takings=BIGINT,
)

TABLES = {
    "week_docs": WEEK_DOCS,
    "chart_items": CHART_ITEMS,
    "release_items": RELEASE_ITEMS,
    "index_pages": PAGES,
    "chart_pages": PAGES,
    "release_pages": PAGES,
    "title_pages": PAGES,
    "credit_pages": PAGES,
    "archive_index_pages": PAGES,
    "archive_chart_pages": PAGES,
    "backup_files": BACKUP_FILES,
    "backup_lines": BACKUP_LINES,
    "takings_reports": TAKINGS_REPORTS,
    "page_requests": PAGE_REQUESTS,
    "page_views": PAGE_VIEWS,
}
