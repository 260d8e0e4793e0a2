"""Build URLs for the crawled sites and extract IDs from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INDEX_URL = "https://charts.example/weekend/by-year/%d/?area=FR"
RELEASE_URL = "https://charts.example/release/%s/weekend/"


def url_segment(url: Column, index: int) -> Column:
    """Return the slash-delimited segment at the zero-based ``index``, or null if it is out of range."""
    return F.get(F.split(url, "/"), index)


def extract_url_id(url: Column) -> Column:
    """Extract the ID from an absolute URL: the ``x`` in ``https://host/kind/x/``."""
    return url_segment(url, 4)


def extract_href_id(href: Column) -> Column:
    """Extract the ID from a site-relative link: the ``x`` in ``/kind/x/``."""
    return url_segment(href, 2)


def person_id(href: Column) -> Column:
    """Extract the ID from a person link, stripping any query string that directly follows it."""
    return F.substring_index(extract_href_id(href), "?", 1)


def chart_year(url: Column) -> Column:
    """The year of a chart's address, as text: ``'2022'`` for ``…/weekend/2022W41/``."""
    return F.substring_index(extract_url_id(url), "W", 1)


def index_url(year: Column) -> Column:
    """Build the URL of the page that lists a year's weekly charts."""
    return F.format_string(INDEX_URL, year)


def release_url(release_id: Column) -> Column:
    """Build the URL of a release's page."""
    return F.format_string(RELEASE_URL, release_id)
