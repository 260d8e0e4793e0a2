"""Parse fetched pages into raw items. This module does not fetch pages or clean values.

Failed fetches (null ``html``) produce no rows, and malformed pages are parsed on a best-effort basis.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from marquee.functions.strict_json import parse_json_object
from marquee.functions.urls import (
    chart_year,
    extract_href_id,
    extract_url_id,
    person_id,
)
from marquee.plans.keyed import (
    can_broadcast,
    with_pushdown_barrier,
    get_last_per_key,
    lookup_join,
    repartition_if_small,
)
from marquee.plans.workspace import materialize_with_count
from marquee.schemas import BIGINT, TEXT, make_struct
from marquee.sources import markup

# Pickle the page parsers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

_TEXT_ARRAY = ArrayType(TEXT)
_PERSON_SCHEMA = make_struct(name=TEXT, link=TEXT, role=TEXT, image=TEXT)
_INDEX_PAGE_SCHEMA = make_struct(heading=TEXT, links=_TEXT_ARRAY)
_CHART_PAGE_SCHEMA = make_struct(
    heading=TEXT, rows=ArrayType(make_struct(nodes=_TEXT_ARRAY, link=TEXT))
)
_RELEASE_PAGE_SCHEMA = make_struct(
    film_link=TEXT, facts=ArrayType(_TEXT_ARRAY), amounts=_TEXT_ARRAY
)
_CREDITS_PAGE_SCHEMA = make_struct(
    director=_PERSON_SCHEMA, cast=ArrayType(_PERSON_SCHEMA)
)
_TITLE_PAGE_SCHEMA = make_struct(
    linked_data=TEXT,
    description=TEXT,
    heading=TEXT,
    score=TEXT,
    poster=TEXT,
    facts=ArrayType(_TEXT_ARRAY),
    figure=_TEXT_ARRAY,
    leads=ArrayType(_PERSON_SCHEMA),
)

# Text node index within a chart row for each field that follows the title.
NODE_OFFSETS_FROM_TITLE = {
    "takings": 3,
    "takings_diff_pct": 4,
    "screens": 5,
    "screens_diff": 6,
    "takings_cumul": 8,
    "n_weeks": 9,
    "distributor": 10,
}
_WEEK_LABEL_PATTERN = r"\A[0-9]{4}W[0-9]{1,2}\z"


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each URL.

    Duplicates are detected from the URLs alone. If there are few enough to broadcast, only their HTML is shuffled.
    """
    fetched = pages.where(F.col("html").isNotNull()).select("url", "page_id", "html")
    fetch_counts = pages.groupBy(F.xxhash64("url").alias("url_hash")).count()
    refetched, n_refetched = materialize_with_count(
        fetch_counts.where(F.col("count") > 1).select("url_hash")
    )
    if not can_broadcast(refetched, n_refetched):
        return get_last_per_key(fetched, ["url"], "page_id")
    join_condition = F.xxhash64("url") == F.col("url_hash")
    unique, duplicates = (
        fetched.join(F.broadcast(refetched), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(get_last_per_key(duplicates, ["url"], "page_id"))


def week_links(index_pages: DataFrame) -> DataFrame:
    """Extract the weekly chart links from each yearly index, numbered in page order."""
    links = F.filter(
        "links", lambda link: extract_href_id(link).rlike(_WEEK_LABEL_PATTERN)
    )
    label_parts = F.split(extract_href_id(F.col("link")), "W")
    return (
        _parse_pages(index_pages, markup.index_page, _INDEX_PAGE_SCHEMA)
        .select("page_id", "heading", F.posexplode(links).alias("place", "link"))
        .select(
            "page_id",
            (F.col("place") + 1).alias("position"),
            F.substring_index("heading", " ", -1).alias("page_year"),
            "link",
            label_parts[0].cast("int").alias("year"),
            label_parts[1].cast("int").alias("week"),
        )
    )


def chart_rows(chart_pages: DataFrame) -> DataFrame:
    """Extract one raw chart item per table row, with its ``url``, ``page_id`` and ``row_no``.

    A note such as "re-release" is a separate text node after the title. It is detected by the
    absence of a leading currency symbol and appended to the title. Advertisements and rows with
    an empty cell have too few nodes and are skipped.
    """
    nodes = F.col("row.nodes")
    has_note = ~F.substring(F.get(nodes, 3), 1, 1).isin("$", "€")
    note_offset = has_note.cast("int")
    release_id = extract_href_id(F.col("row.link"))
    return (
        _parse_pages(chart_pages, markup.chart_page, _CHART_PAGE_SCHEMA)
        .select("url", "page_id", "heading", F.posexplode("rows").alias("place", "row"))
        .where(
            (F.size(nodes) - note_offset > max(NODE_OFFSETS_FROM_TITLE.values()))
            & (release_id != "")
        )
        .select(
            "url",
            "page_id",
            (F.col("place") + 1).alias("row_no"),
            release_id.alias("release_id"),
            chart_year(F.col("url")).alias("year"),
            F.right("heading", F.lit(2)).alias("week"),
            F.get(nodes, 0).alias("rank"),
            F.get(nodes, 1).alias("rank_last_week"),
            F.concat_ws(" ", F.get(nodes, 2), F.when(has_note, F.get(nodes, 3))).alias(
                "title"
            ),
            *(
                F.get(nodes, note_offset + offset).alias(name)
                for name, offset in NODE_OFFSETS_FROM_TITLE.items()
            ),
        )
    )


def release_facts(release_pages: DataFrame) -> DataFrame:
    """Extract the film ID, genres, date, running time and totals from each release page that links to a film."""
    facts = F.filter("facts", lambda nodes: F.size(nodes) >= 2)
    return (
        _parse_pages(release_pages, markup.release_page, _RELEASE_PAGE_SCHEMA)
        .select(
            "page_id",
            extract_url_id(F.col("url")).alias("release_id"),
            extract_url_id(F.col("film_link")).alias("title_id"),
            _get_fact_value(facts, "Genres").alias("genres"),
            _get_fact_value(facts, "Release Date", "Earliest Release Date").alias(
                "release_date"
            ),
            _get_fact_value(facts, "Running Time").alias("running_time"),
            F.get("amounts", 1).alias("total_domestic"),
            F.get("amounts", 3).alias("total_world"),
        )
        .where(F.col("title_id").isNotNull())
    )


def title_facts(title_pages: DataFrame) -> DataFrame:
    """Extract the title, rating, summary, poster, country, budget and main cast from each film page.

    Error pages and truncated pages lack complete JSON-LD and are dropped. The summary falls back
    to the meta description only if the JSON-LD ``description`` key is missing, not if it is null.
    """
    linked_data = F.col("linked_data")
    film = parse_json_object(linked_data, make_struct(description=TEXT))
    has_description = F.array_contains(F.json_object_keys(linked_data), "description")
    summary = F.when(has_description, F.col("film.description")).otherwise(
        F.col("description")
    )
    return (
        with_pushdown_barrier(
            _parse_pages(title_pages, markup.title_page, _TITLE_PAGE_SCHEMA),
            "film",
            film,
        )
        .where(F.col("film").isNotNull())
        .select(
            "page_id",
            _title_id(),
            F.col("heading").alias("title"),
            F.col("score").alias("rating"),
            summary.alias("summary"),
            "poster",
            _get_fact_value(F.col("facts"), "Country of origin").alias(
                "country_origin"
            ),
            F.get("figure", 1).alias("budget"),
            _main_cast(),
        )
    )


def extract_main_casts(title_pages: DataFrame) -> DataFrame:
    """Extract the ``main_cast`` list from each film page, even if other fields are missing."""
    parsed_pages = _parse_pages(title_pages, markup.title_page, _TITLE_PAGE_SCHEMA)
    return parsed_pages.select("page_id", _title_id(), _main_cast())


def extract_film_credits(credit_pages: DataFrame) -> DataFrame:
    """Extract ``director`` and ``full_cast`` from each credits page. Header rows become entries with a null name."""
    director = F.struct(
        "director.name", person_id(F.col("director.link")).alias("director_id")
    )
    return _parse_pages(credit_pages, markup.credits_page, _CREDITS_PAGE_SCHEMA).select(
        "page_id",
        _title_id(),
        director.alias("director"),
        F.transform("cast", _cast_entry).alias("full_cast"),
    )


def get_latest_release_facts(release_pages: DataFrame) -> DataFrame:
    """Return :func:`release_facts` for each release's latest valid page."""
    facts = release_facts(release_pages).where(F.col("release_id").isNotNull())
    return get_last_per_key(facts, ["release_id"], "page_id")


def get_latest_title_facts(title_pages: DataFrame) -> DataFrame:
    """Return :func:`title_facts` for each film's latest valid page."""
    return get_last_per_key(title_facts(title_pages), ["title_id"], "page_id").drop(
        "page_id"
    )


def get_latest_film_credits(credit_pages: DataFrame) -> DataFrame:
    """Return :func:`extract_film_credits` for each film's latest fetched page."""
    return get_last_per_key(
        extract_film_credits(credit_pages), ["title_id"], "page_id"
    ).drop("page_id")


def release_items(
    releases: DataFrame, title_pages: DataFrame, credit_pages: DataFrame
) -> DataFrame:
    """Build raw release items by joining :func:`get_latest_release_facts` output to title facts and credits.

    Releases whose film lacks a valid title page or credits page are dropped.
    """
    films = get_latest_title_facts(title_pages).join(
        get_latest_film_credits(credit_pages), "title_id"
    )
    return lookup_join(releases, films, ["title_id"])


def filter_pages_by_ids(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the pages whose URL ID appears in the single-column DataFrame ``ids``."""
    distinct_ids = ids.toDF("subject").distinct()
    pages_with_id = pages.withColumn("subject", extract_url_id(F.col("url")))
    return lookup_join(pages_with_id, distinct_ids, ["subject"], "left_semi").drop(
        "subject"
    )


def build_parser_udtfs() -> dict[str, UserDefinedTableFunction]:
    """Build a UDTF per page type that parses ``html`` into one row of raw fields, or no rows for null input."""
    schemas_by_extractor = {
        markup.index_page: _INDEX_PAGE_SCHEMA,
        markup.chart_page: _CHART_PAGE_SCHEMA,
        markup.release_page: _RELEASE_PAGE_SCHEMA,
        markup.title_page: _TITLE_PAGE_SCHEMA,
        markup.credits_page: _CREDITS_PAGE_SCHEMA,
    }
    return {
        extract.__name__: _build_parser_udtf(extract, schema)
        for extract, schema in schemas_by_extractor.items()
    }


def _build_parser_udtf(
    extract: Callable, schema: StructType
) -> UserDefinedTableFunction:
    parse = markup.parse

    class PageParser:
        def eval(self, html: str | None) -> Iterator[tuple]:
            if html is not None:
                fields = extract(parse(html))
                yield tuple(fields[name] for name in schema.names)

    return F.udtf(PageParser, returnType=schema, useArrow=True).asDeterministic()


def _parse_pages(pages: DataFrame, extract: Callable, schema: StructType) -> DataFrame:
    """Return ``page_id``, ``url`` and the fields from ``extract`` for each successfully fetched page."""
    fetched = pages.where(F.col("html").isNotNull()).select(
        "page_id", "url", F.col("html").cast("binary").alias("html")
    )
    parsed_pages = repartition_if_small(fetched, "page_id").mapInArrow(
        partial(markup.read_batches, extract, to_arrow_type(schema)),
        make_struct(page_id=BIGINT, url=TEXT, pieces=schema),
    )
    return parsed_pages.select("page_id", "url", "pieces.*")


def _get_fact_value(facts: Column, *labels: str) -> Column:
    """Return the value of the last fact that matches one of ``labels``."""
    matching_facts = F.filter(facts, lambda nodes: F.get(nodes, 0).isin(*labels))
    return F.get(F.try_element_at(matching_facts, F.lit(-1)), 1)


def _title_id() -> Column:
    return extract_url_id(F.col("url")).alias("title_id")


def _cast_entry(person: Column) -> Column:
    return F.struct(
        person["name"].alias("name"),
        person_id(person["link"]).alias("actor_id"),
        person["role"].alias("role"),
        person["image"].alias("img_link"),
    )


def _main_cast() -> Column:
    return F.transform(
        "leads", lambda lead: _cast_entry(lead).dropFields("role")
    ).alias("main_cast")
