"""Searches follow Perl regex semantics where Java's regex syntax differs."""

import json
import random
import shutil
import subprocess

import pytest

from marquee.jobs.search_index import SearchIndex
from marquee.operators import search
from tests.builders import (
    FETCHED_AT,
    actor,
    director,
    doc,
    create_docs_df,
    create_df,
    values,
)

TITLES = ["Val", "Va{", "aa", "[x]", "a&b", "élan", "Ωmega", "y"]
# The titles that each pattern matches in Perl, or None if Perl rejects the pattern.
EXPECTED_MATCHES = {
    "^[[:upper:]]": ["Val", "Va{"],
    "^[^[:^lower:]a]": ["y"],
    "(?P<n>Va)": ["Val", "Va{"],
    r"(?<a_b>.)\k<a_b>": ["aa"],
    r"(?'n'.)(?P=n)": ["aa"],
    r"(.)\g{-1}": ["aa"],
    "Va{": ["Va{"],
    "{": ["Va{"],
    "a{,2}": TITLES,
    "^a{,2}$": ["aa"],
    "[[]": ["[x]"],
    "[]y]": ["[x]", "y"],
    "[b&&y]": ["a&b", "y"],
    "V(?#comment)al": ["Val"],
    r"\y": ["y"],
    r"^\p{Greek}\N": ["Ωmega"],
    "(?i)^VAL": ["Val"],
    "(?i)ÉLAN": ["élan"],
    "(?^i:ωM)ega": ["Ωmega"],
    r"Va\Kl": ["Val"],
    r"(?|(V)|(a))\1": ["aa"],
    "^(V)?(?(1)al|y)": ["Val", "y"],
    r"\[(?:\w|(?R))*\]": ["[x]"],
    r"^(?<one>\w)(?&one)$": ["aa"],
    r"\N{U+E9}|\o{171}": ["élan", "y"],
    r"\N{GREEK CAPITAL LETTER OMEGA}": ["Ωmega"],
    r"\126a[\154]": ["Val"],
    r"a\x{ 26 }b\x9?": ["a&b"],
    r"^\N{2}$": ["aa"],
    r"\blan|\Bmega": ["élan"],
    r"(?n)(a)?(?<one>a)\1": ["aa"],
    "(?x) a [ #&] b  # a comment (": ["a&b"],
    "(?x: V ) a|y": ["y"],
    "(*plb:V)a(*negative_lookahead:l)": ["Va{"],
    r"^\p{Lowercase_Letter}\p{^L}": ["a&b"],
    "y|a{2,1}": ["y"],
    "y|a{2,1}?": None,
    "(?<=a+)l": None,
    "(?U)a": None,
    r"\p{inf}": None,
    r"\p{a|b}": None,
    "[[=a=]]": None,
    "(?R)": None,
    "y(?!)|(?=.)(?R)": None,
    "(?{ 1 })": None,
    "(": None,
    "[a": None,
    "*al": None,
    "[[:nosuch:]]": None,
    "a{2}{3}": None,
    r"(a)\2": None,
}

# Fragments used to generate random patterns.
PATTERN_FRAGMENTS = [
    *"abyÉ()[]|*+?^$.-, 1#",
    r"\b",
    r"\w",
    r"\1",
    r"\141",
    r"\Z",
    "a{2}",
    "[^",
]
PATTERN_FRAGMENTS += ["(?:", "(?i)", "(?x)", "(?=", "(?|"]
# Reads patterns and texts, and prints the texts that each pattern matches, or null if the pattern is invalid.
PERL_SEARCH_SCRIPT = """
use JSON::PP; no warnings; local $/;
my ($patterns, $texts) = @{decode_json(<STDIN>)};
print encode_json([map { my $typed = $_; scalar eval { my $it = qr/$typed/a; [grep { /$it/ } @$texts] } } @$patterns]);
"""


def test_batch_search_matches_perl(spark):
    docs = create_docs_df(spark, *(doc(title=title) for title in TITLES))
    requests = [
        {"requested_at": FETCHED_AT, "route": "title_search", "argument": pattern}
        for pattern in EXPECTED_MATCHES
    ]
    results = search.search_batch(
        docs, create_df(spark, "page_requests", *requests)
    ).collect()
    expected = {
        pattern: (titles is not None, titles and len(titles))
        for pattern, titles in EXPECTED_MATCHES.items()
    }
    assert {row.argument: (row.valid, row.n_texts) for row in results} == expected


@pytest.mark.parametrize(
    "pattern", ["^[[:upper:]]", "(?P<n>Va)", "Va{", "^a{,2}$", "[[]", r"(?|(V)|(a))\1"]
)
def test_single_searches_translate_perl_syntax(spark, pattern):
    rows = (
        doc(title=text, director=director(name=text), full_cast=[actor("pn1", text)])
        for text in TITLES
    )
    docs = create_docs_df(spark, *rows)
    expected = sorted(EXPECTED_MATCHES[pattern])
    assert values(search.search_titles(docs, pattern), "title") == expected
    assert values(search.search_cast(docs, pattern), "name") == expected
    assert values(search.search_directors(docs, pattern), "name") == expected


@pytest.mark.skipif(not shutil.which("perl"), reason="needs Perl to compare with")
def test_index_matches_perl_on_random_patterns(spark, tmp_path):
    rng, titles = random.Random(5), [*TITLES, "a b", "ab\n", "1#", "B-Y", "Жор", ""]
    patterns = sorted(
        {
            *EXPECTED_MATCHES,
            *(
                "".join(rng.choices(PATTERN_FRAGMENTS, k=rng.randint(1, 6)))
                for _ in range(1500)
            ),
        }
    )
    # Skip recursive patterns, since infinite recursion is slow to fail.
    patterns = [pattern for pattern in patterns if "(?R)" not in pattern]
    perl_output = subprocess.check_output(
        ["perl", "-e", PERL_SEARCH_SCRIPT],
        input=json.dumps([patterns, titles]).encode(),
    )
    expected = dict(zip(patterns, json.loads(perl_output), strict=True))

    index = SearchIndex.publish(
        create_docs_df(spark, *(doc(title=title) for title in titles)), str(tmp_path)
    )
    searches = spark.createDataFrame(
        [("title_search", pattern) for pattern in patterns],
        "route string, argument string",
    )
    hits, malformed = index.answer(searches, ignore_case=False)
    assert values(malformed, "argument") == [
        pattern for pattern in patterns if expected[pattern] is None
    ]
    assert values(hits, "argument", "label") == sorted(
        (pattern, title) for pattern in patterns for title in expected[pattern] or []
    )


def test_case_insensitive_repeated_character_class_matches_long_title(spark):
    docs = create_docs_df(
        spark, doc("long", title="Mimi " * 20_000), doc("other", title="Mimi 2")
    )
    assert values(search.search_titles(docs, "(?i)^[a-z ]+$"), "release_id") == ["long"]
