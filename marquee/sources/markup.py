"""Extract raw fields from fetched HTML pages.

Each ``*_page`` function takes a parsed page and returns raw text nodes and attribute values.
These are interpreted by column expressions in :mod:`marquee.sources.pages`. The tokenizer
is a single regular expression, because ``html.parser`` is several times slower per page.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from html import entities, unescape

import pyarrow as pa

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)                                  # text
       | </([a-z][^\s/>]*+)[^>]*+>                                     # end tag
       | <(script|style)(?=[\s/>])({_ATTRIBUTES})>(.*?)(?:</\3\s*>|\Z)  # element without markup
       | <([a-z][^\s/>]*+)({_ATTRIBUTES})>                             # start tag
       | <!--.*?(?:-->|\Z) | <[^>]*+>?                                 # comment, doctype, debris
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In attributes, a named entity must match in full and not be followed by "=": ``?a=1&copy=2`` has no entity.
_ATTRIBUTE_ENTITY = re.compile(
    r"&#[0-9a-z]+;?|&([0-9a-z]++(?:;|(?!=)))", re.IGNORECASE | re.ASCII
)

# HTML void elements, the open tags each start tag implicitly closes, and the tags that limit that closing.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "li": {"li"},
    "p": {"p"},
}
_SCOPE_BOUNDARY_TAGS = {tag: {"table"} for tag in _IMPLICITLY_CLOSED_TAGS} | {
    "li": {"table", "ul", "ol"}
}


class Element:
    """An HTML element, stored as index ranges into its page's element and text node lists."""

    def __init__(
        self,
        tag: str,
        attributes: str,
        parent: "Element | None",
        page: tuple[list, list],
    ):
        self.tag = tag
        self.parent = parent
        self.script = None
        self._attributes = attributes
        self._elements, self._texts = page
        self._elements.append(self)
        self._start, self._text_start = len(self._elements), len(self._texts)
        self._end = self._text_end = None

    def close(self) -> None:
        self._end, self._text_end = len(self._elements), len(self._texts)

    def get(self, name: str) -> str | None:
        """Return the decoded value of an attribute, or ``None`` if it is missing."""
        for key, *values in _ATTRIBUTE.findall(self._attributes):
            if key.lower() == name:
                return _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, "".join(values))
        return None

    def has_class(self, word: str) -> bool:
        may_match = word in self._attributes or "&" in self._attributes
        return may_match and word in (self.get("class") or "").split()

    def inside(
        self, tag: str | None = None, word: str | None = None
    ) -> list["Element"]:
        """Return descendants in document order, optionally filtered by ``tag`` and CSS class ``word``."""
        descendants = self._elements[self._start : self._end]
        if tag:
            descendants = [element for element in descendants if element.tag == tag]
        return (
            [element for element in descendants if element.has_class(word)]
            if word
            else descendants
        )

    def texts(self) -> list[str]:
        """Return all descendant text nodes, including blank ones."""
        return self._texts[self._text_start : self._text_end]

    def next_sibling(self, tag: str) -> list["Element"]:
        """Return the next sibling as a one-element list if it matches ``tag``, otherwise an empty list."""
        following = self._elements[self._end : self._end + 1]
        return [
            element
            for element in following
            if element.parent is self.parent and element.tag == tag
        ]


def parse(html: str) -> Element:
    """Parse HTML and return the root. Unmatched end tags are ignored; unclosed elements close at end of input."""
    texts: list[str] = []
    page = ([], texts)
    stack = [Element("", "", None, page)]
    # Stack indices of the open elements by tag, and buffered fragments of the current text node.
    open_indices, text_buffer = defaultdict(list), []

    def close_from(index: int) -> None:
        while len(stack) > index:
            stack[-1].close()
            open_indices[stack.pop().tag].pop()

    def get_innermost_indices(tags: set[str]) -> list[int]:
        return [open_indices[tag][-1] for tag in tags if open_indices[tag]]

    for text, end_tag, raw_tag, raw_attributes, script, tag, attributes in [
        *_TOKEN.findall(html),
        [""] * 7,
    ]:
        if text:
            text_buffer.append(_decode_entities(text) if "&" in text else text)
        if text or end_tag and not open_indices[end_tag := end_tag.lower()]:
            continue
        if text_buffer:
            texts.append("".join(text_buffer))
            text_buffer.clear()
        if end_tag:
            close_from(open_indices[end_tag][-1])
        elif tag := tag.lower():
            if tag in _IMPLICITLY_CLOSED_TAGS and (
                unclosed := get_innermost_indices(_IMPLICITLY_CLOSED_TAGS[tag])
            ):
                scope_boundary = max(
                    get_innermost_indices(_SCOPE_BOUNDARY_TAGS[tag]), default=0
                )
                close_from(
                    min(
                        (index for index in unclosed if index > scope_boundary),
                        default=len(stack),
                    )
                )
            open_indices[tag].append(len(stack))
            stack.append(Element(tag, attributes, stack[-1], page))
            if tag in _VOID_TAGS:
                close_from(len(stack) - 1)
        elif raw_tag:
            element = Element(raw_tag.lower(), raw_attributes, stack[-1], page)
            element.script = script
            element.close()
    for element in stack:
        element.close()
    return stack[0]


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity exceeds Python's digit limit for integer conversion.
        return text


def _decode_attribute_entity(entity: re.Match) -> str:
    return (
        entities.html5.get(entity[1], entity[0])
        if entity[1]
        else _decode_entities(entity[0])
    )


def _first(values: Iterable):
    return next((value for value in values if value is not None), None)


def _find_descendants(
    parents: list[Element], tag: str | None = None, word: str | None = None
) -> list[Element]:
    return [element for parent in parents for element in parent.inside(tag, word)]


def _first_text(elements: list[Element]) -> str | None:
    return _first(text for element in elements for text in element.texts())


def _first_attribute(elements: list[Element], name: str) -> str | None:
    return _first(element.get(name) for element in elements)


def index_page(page: Element) -> dict:
    """Extract the heading and the link in each date cell from a yearly index page."""
    cells = [cell for cell in page.inside("td", "interval") if cell.has_class("left")]
    return {
        "heading": _first_text(page.inside("h1")[:1]),
        "links": [_first_attribute(cell.inside(), "href") for cell in cells],
    }


def chart_page(page: Element) -> dict:
    """Extract the chart heading, plus the text nodes and first link of each row after the header."""
    return {
        "heading": _first_text(page.inside("h1")[:1]),
        "rows": [
            {"nodes": row.texts(), "link": _first_attribute(row.inside(), "href")}
            for row in page.inside("tr")[1:]
        ],
    }


def release_page(page: Element) -> dict:
    """Extract the film link, the labelled facts and the amount in each totals block."""
    totals = page.inside(word="performance")[:1]
    blocks = [block for block in _find_descendants(totals) if block.parent is totals[0]]
    return {
        "film_link": _first_attribute(
            _find_descendants(page.inside(word="title-box")), "href"
        ),
        "facts": [fact.texts() for fact in page.inside(word="fact")],
        "amounts": [_first_text(block.inside(word="money")) for block in blocks],
    }


def title_page(page: Element) -> dict:
    """Extract a film's JSON-LD, description, title, score, poster, facts, first figure and lead actors."""
    scripts = [
        script
        for script in page.inside("script")
        if script.get("type") == "application/ld+json"
    ]
    descriptions = [
        meta for meta in page.inside("meta") if meta.get("name") == "description"
    ]
    return {
        "linked_data": _first(script.script for script in scripts),
        "description": _first_attribute(descriptions[:1], "content"),
        "heading": _first_text(page.inside("h1")[:1]),
        "score": _first_text(page.inside(word="score")[:1]),
        "poster": _first_attribute(
            _find_descendants(page.inside(word="poster"), "img"), "src"
        ),
        "facts": [fact.texts() for fact in page.inside(word="fact")],
        "figure": _first(figure.texts() for figure in page.inside(word="figure")),
        "leads": [
            {
                "name": _first_text([lead]),
                "link": _first_attribute(lead.inside(), "href"),
                "image": _first_attribute(lead.inside("img")[:1], "src"),
            }
            for lead in page.inside(word="lead")
        ],
    }


def credits_page(page: Element) -> dict:
    """Extract the first person in the director table and every row of the cast lists."""
    heading = _first(
        element for element in page.inside() if element.get("id") == "director"
    )
    crew = heading.next_sibling("table") if heading else []
    return {
        "director": {
            "name": _first_text(_find_descendants(crew, "a")),
            "link": _first_attribute(_find_descendants(crew), "href"),
        },
        "cast": [
            _parse_cast_row(row)
            for row in _find_descendants(page.inside("table", "cast-list"), "tr")
        ],
    }


def _parse_cast_row(row: Element) -> dict:
    name_cells = [
        cell for photo in row.inside("td", "photo") for cell in photo.next_sibling("td")
    ]
    return {
        "name": _first_text(_find_descendants(name_cells, "a")),
        "link": _first_attribute(row.inside(), "href"),
        "role": _first_text(_find_descendants(row.inside("td", "character"), "a")),
        "image": _first_attribute(row.inside("img"), "data-late"),
    }


def read_batches(
    read: Callable[[Element], dict],
    pieces: pa.StructType,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's binary ``html`` column with a ``pieces`` struct of the fields extracted by ``read``."""
    for batch in batches:
        pages = (parse(html.as_py().decode(errors="replace")) for html in batch["html"])
        extracted_fields = pa.array([read(page) for page in pages], pieces)
        yield batch.drop_columns("html").append_column("pieces", extracted_fields)
