"""Test the HTML tokenizer against the standard library parser and on synthetic malformed markup."""

import time
from html import escape
from html.parser import HTMLParser

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.sources import markup

PAGE_PARSERS = [
    markup.index_page,
    markup.chart_page,
    markup.release_page,
    markup.title_page,
    markup.credits_page,
]
relaxed_settings = settings(
    deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)

texts = st.text("ab <>&\"'=/\né", max_size=6).map(escape)
attributes = st.one_of(
    st.just(""), texts.map(' href="{}"'.format), texts.map(" id=x HREF='>{}'".format)
)
leaves = st.one_of(
    texts,
    attributes.map("<img{}>".format),
    st.just("<!-- <b>x</b> -->"),
    st.just("<br/>"),
)
malformed_fragments = st.sampled_from(
    ["<", ">", "</", "tr", "td ", "table", "script", '"', "=", "<!--", "&#", "x"]
)
documents = st.recursive(
    leaves,
    lambda children: st.builds(
        "<{0}{1}>{2}</{0}>".format,
        st.sampled_from(["div", "SPAN", "a"]),
        attributes,
        st.lists(children, max_size=4).map("".join),
    ),
)


class ReferenceParser(HTMLParser):
    """Collect each element of well-formed HTML as ``(tag, href, descendant text nodes)``."""

    def __init__(self, html: str):
        super().__init__()
        self.elements, self.open = [], []
        self.feed(html)
        self.close()

    def handle_startendtag(self, tag, attrs):
        self.elements.append((tag, dict(attrs).get("href"), []))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag != "img":
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        self.open.pop()

    def handle_data(self, data):
        for _, _, text_nodes in self.open:
            text_nodes.append(data)


@relaxed_settings
@given(documents)
def test_parser_matches_standard_library_on_well_formed_html(html):
    actual = [
        (element.tag, element.get("href"), element.texts())
        for element in markup.parse(html).inside()
    ]
    assert actual == ReferenceParser(html).elements


@relaxed_settings
@given(st.lists(malformed_fragments))
def test_page_parsers_tolerate_malformed_html(fragments):
    page = markup.parse("".join(fragments))
    assert all(isinstance(parser(page), dict) for parser in PAGE_PARSERS)


def test_cells_and_rows_are_implicitly_closed():
    rows = markup.parse("<table><tr><td>a<td>b<tr><th>c</table>d").inside("tr")
    assert [row.texts() for row in rows] == [["a", "b"], ["c"]]


def test_implicit_row_close_crosses_inline_tags_but_not_nested_tables():
    assert [
        row.texts() for row in markup.parse("<tr><td><b>a<td>b<tr><td>c").inside("tr")
    ] == [["a", "b"], ["c"]]
    nested = markup.parse("<tr><td>a<table><tr><td>b</table><td>c")
    assert [row.texts() for row in nested.inside("tr")] == [["a", "b", "c"], ["b"]]


def test_unmatched_end_tag_does_not_split_text_node():
    assert markup.parse("<td>a</b>b<!-- -->c</td>d").texts() == ["ab", "c", "d"]


def test_attribute_entities_are_decoded_only_at_name_boundaries():
    link = markup.parse(
        '<a href="?a&region=1&copy=2&amp;b&#61;&eacute;&copy &nosuch;">'
    ).inside("a")[0]
    assert link.get("href") == "?a&region=1&copy=2&b=é© &nosuch;"


def test_markup_in_comments_and_scripts_is_not_parsed():
    page = markup.parse(
        '<!-- <h1>a</h1> --><SCRIPT>x = "<h1>&amp;</h1>"</script ><h1>c &amp; d < e</h1>'
    )
    assert page.texts() == ["c & d < e"]
    assert page.inside("script")[0].script == 'x = "<h1>&amp;</h1>"'


def test_class_filter_matches_whole_class_tokens():
    page = markup.parse(
        "<i class=scoreboard>a</i><i title=score>b</i><i class='x\nscore'>c</i>"
    )
    assert [element.texts() for element in page.inside(word="score")] == [["c"]]


@pytest.mark.parametrize(
    "unit", ["<div>", "</div>", '<a b="', "<a b='c' ", "<!--", "<script>", "<", "&#1"]
)
def test_pathological_input_parses_in_linear_time(unit):
    start = time.process_time()
    markup.parse("<b>" * 10_000 + unit * 50_000 + "1" * 5000)
    assert time.process_time() - start < 10
