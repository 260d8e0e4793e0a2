"""Test data extraction from synthetic HTML pages."""

import pytest

from marquee.plans.keyed import MAX_BROADCAST_ROWS_KEY
from marquee.sources import pages
from tests.builders import (
    chart_page,
    chart_row,
    credits_page,
    create_df,
    page,
    release_page,
    title_page,
    values,
)


def test_chart_rows_clean_titles_and_skip_non_release_rows(spark):
    chart = chart_page(
        "2022W05",
        chart_row("rl1", "€7", title="A & B"),
        "<tr><td><a href='/ads/1/'>Advertisement</a></td></tr>",
        chart_row("rl2", note="Re-release"),
        chart_row(""),
    )
    rows_df = pages.chart_rows(
        create_df(spark, "chart_pages", chart, page("u", None), page("u", "<tr><td"))
    )
    assert values(
        rows_df, "row_no", "release_id", "year", "week", "title", "takings", "n_weeks"
    ) == [
        (1, "rl1", "2022", "05", "A & B", "€7", "3"),
        (3, "rl2", "2022", "05", "Charted Re-release", "$10", "3"),
    ]


def test_release_facts_use_last_matching_label_and_count_child_elements(spark):
    html = (
        '<p class="title-box"></p><p class="title-box"><b><a href="https://x/title/ft1/"></a></b></p>'
        '<div class="performance"><h2></h2><div><div><i class="money">$1</i></div></div><hr></div>'
        '<div class="fact"><b>Release Date</b><b>first</b></div>'
        '<div class="fact"><b>Earliest Release Date</b><b>last</b></div>'
        '<div class="fact"><b>Release Date</b></div><div class="fact"><b>genres</b><b>War</b></div>'
    )
    facts_df = pages.release_facts(
        create_df(spark, "release_pages", page("short", html), page("u", "<p>Busy</p>"))
    )
    assert values(facts_df.drop("page_id")) == [
        (None, "ft1", None, "last", None, "$1", None)
    ]


def test_summary_falls_back_to_meta_description_only_when_absent(spark):
    linked_data = {
        "given": '{"description": "caf\\u00e9 &amp;"}',
        "null": '{"description": null}',
        "nested": ' {"trailer": {"description": "no"}}\n',
        "cut": '{"description": "a',
        "list": '[{"description": "a"}]',
        "trailing": '{"description": "a"};',
        "quotes": "{'description': 'a'}",
    }
    title_pages = (
        title_page(title_id, linked_data=json_ld)
        for title_id, json_ld in linked_data.items()
    )
    pages_df = create_df(spark, "title_pages", *title_pages)
    assert values(pages.title_facts(pages_df), "title_id", "summary") == [
        ("given", "café &amp;"),
        ("nested", "Teaser"),
        ("null", None),
    ]


def test_director_is_extracted_only_from_table_directly_after_heading(spark):
    writers_html = '<h4 id="writer"></h4><table><tr><td><a href="/name/pn2/">W</a></td></tr></table>'
    html = f'<h4 id="director"></h4>{writers_html}'
    credits_df = pages.extract_film_credits(
        create_df(spark, "credit_pages", page("u", html), credits_page("ft1"))
    )
    assert values(credits_df, "title_id", "director", "full_cast") == [
        (None, (None, None), []),
        (
            "ft1",
            (" Dee\n", "pn9"),
            [(None, None, None, None), (" Ann\n", "pn1", "Hero", "p._V1_x.jpg")],
        ),
    ]


def test_release_items_use_latest_valid_page_of_each_type(spark):
    first_fetch = release_page("rl1", "ft2")
    release_pages = [
        first_fetch,
        release_page("rl1", "ft1"),
        page(first_fetch["url"], "<p>Busy</p>"),
    ]
    title_pages = [
        title_page("ft1", "Old"),
        title_page("ft1", "New"),
        title_page("ft1", "Cut", "{"),
    ]
    items_df = pages.release_items(
        pages.get_latest_release_facts(
            create_df(
                spark, "release_pages", *release_pages, release_page("rl2", "ft2")
            )
        ),
        create_df(spark, "title_pages", *title_pages, title_page("ft2")),
        create_df(spark, "credit_pages", credits_page("ft1")),
    )
    assert values(items_df, "release_id", "title", "main_cast") == [
        ("rl1", "New", [("Ann", "pn1", None)])
    ]


def test_entity_like_url_parameters_are_preserved_and_classes_are_decoded(spark):
    query_string = "?area=FR&region=1&copy=2"
    html = (
        f'<table><tr><td class="le&#102;t interval"><a href="/weekend/2022W41/{query_string}"></table>'
        f'<div class="p&#111;ster"><img src="p{query_string}"></div><div class="le&#97;d"><img src="a{query_string}">Ann</div>'
        '<div class="f&#97;ct"><b>Genres</b><b>War</b></div>'
        '<p class="title-box"><a href="https://x/title/ft1/"></a></p>'
        f'<table class="cast&#45;list"><tr><td class="photo"><a href="/name/pn1/"><img data-late="c{query_string}">'
        '<td><a>Cy</a></table><script type="application/ld+json">{}</script>'
    )
    pages_df = create_df(
        spark, "title_pages", page("https://films.example/title/ft1/", html)
    )
    assert values(pages.week_links(pages_df), "link") == [
        f"/weekend/2022W41/{query_string}"
    ]
    assert values(pages.release_facts(pages_df), "genres") == ["War"]
    assert values(pages.title_facts(pages_df), "poster") == [f"p{query_string}"]
    assert values(pages.extract_main_casts(pages_df), "main_cast.img_link") == [
        [f"a{query_string}"]
    ]
    assert values(
        pages.extract_film_credits(pages_df), "full_cast.name", "full_cast.img_link"
    ) == [(["Cy"], [f"c{query_string}"])]


def test_unclosed_and_unmatched_tags_do_not_shift_chart_columns(spark):
    unclosed_tags_row = (
        chart_row("rl1").replace("</a>", "").replace("</td>", "").replace("</tr>", "")
    )
    unmatched_tag_row = chart_row("rl2", "$1</b>0")
    rows_df = pages.chart_rows(
        create_df(
            spark,
            "chart_pages",
            chart_page("2022W05", unclosed_tags_row, unmatched_tag_row),
        )
    )
    assert values(rows_df, "release_id", "takings", "n_weeks") == [
        ("rl1", "$10", "3"),
        ("rl2", "$10", "3"),
    ]


@pytest.mark.parametrize("max_broadcast", ["0", "100"])
def test_keeps_latest_successful_fetch_per_url(spark, configure, max_broadcast):
    configure({MAX_BROADCAST_ROWS_KEY: max_broadcast})
    fetches = [
        page("once", "only"),
        *(page("revised", html) for html in ("old", "new")),
        *(page("failed later", html) for html in ("earlier", None)),
        *(page(None, html) for html in ("first unnamed", "last unnamed")),
        *[page("logged twice", "same")] * 2,
        page("never fetched", None),
    ]
    latest_df = pages.get_latest_fetches(create_df(spark, "chart_pages", *fetches))
    assert values(latest_df, "html") == [
        "earlier",
        "last unnamed",
        "new",
        "only",
        "same",
    ]
