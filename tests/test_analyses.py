"""Tests for ranking, page and search rules on small datasets with hand-computed results."""

import pytest

from marquee.operators import (
    breakdowns,
    incremental,
    people,
    quality,
    rankings,
    search,
    year_end,
)
from marquee.operators.roles import Role
from marquee.sources.tables import read_docs, read_table
from tests.builders import actor, director, doc, create_docs_df, values
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def runs(spark):
    """Return releases covering each multi-year chart run pattern; each year adds 100 to the running total."""
    years_by_release = {
        "adjacent": (2009, 2010),
        "apart": (2008, 2010),
        "three": (2008, 2009, 2010),
        "early": (2007, 2008),
    }
    rows = (
        doc(
            release,
            year,
            cumul=100 * year_number,
            director=director(release),
            main_cast=[actor("star")],
        )
        for release, chart_years in years_by_release.items()
        for year_number, year in enumerate(chart_years, 1)
    )
    return create_docs_df(spark, *rows)


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        (2010, [(1, "apart", 200), (2, "adjacent", 100), (3, "three", 100)]),
        (2008, [(1, "early", 200), (2, "apart", 100), (3, "three", 100)]),
        (
            "2006",
            [
                (1, "three", 300),
                (2, "adjacent", 200),
                (3, "apart", 200),
                (4, "early", 200),
            ],
        ),
        (2031, []),
    ],
)
def test_release_ranking_subtracts_only_previous_year_total_from_2009_onwards(
    runs, period, expected
):
    assert (
        values(
            rankings.release_ranking(runs, period), "position", "release_id", "takings"
        )
        == expected
    )


def test_person_pages_split_only_runs_spanning_two_consecutive_years(runs):
    audit = year_end.audit_year_end(runs).filter(
        "year = 2010 OR release_id = 'early' AND year = 2008"
    )
    assert values(audit, "release_id", "gain", "ranking_value", "evolution_value") == [
        ("adjacent", 100, 100, 100),
        ("apart", 100, 200, 200),
        ("early", 100, 200, 100),
        ("three", 100, 100, 300),
    ]


def test_person_ranking_for_single_year(runs):
    assert values(
        rankings.person_ranking(runs, Role.ACTOR, 2010), "actor_id", "takings"
    ) == [("star", 400)]
    ranked = rankings.person_ranking(runs, Role.DIRECTOR, 2009)
    assert values(ranked, "position", "director_id") == [(1, "adjacent"), (2, "three")]


def test_deduplicates_rereleases_with_same_title_and_total(spark):
    film = {"title": "Twice", "total_domestic": 50, "director": director()}
    docs = create_docs_df(spark, doc("rl1", **film), doc("rl2", **film), doc("rl3"))
    assert values(rankings.person_ranking(docs, Role.DIRECTOR)) == [
        (None, None, 0, 2),
        ("pn9", "Dee", 50, 1),
    ]


def test_actor_id_and_name_can_match_different_cast_entries(spark):
    docs = create_docs_df(
        spark,
        doc("rl1", 2020, main_cast=[actor("pn1", "Ann")]),
        doc("rl2", 2021, main_cast=[actor("pn1", None), actor("pn2", "Ann")]),
        doc("rl3", 2022, main_cast=[actor("pn1", "Cy"), actor("pn3", "Bo")]),
    )
    actor_takings = people.compute_yearly_takings(docs, Role.ACTOR).filter(
        "actor_id = 'pn1'"
    )
    assert values(actor_takings, "name", "year") == [
        ("Ann", 2020),
        ("Ann", 2021),
        ("Cy", 2022),
    ]


def test_filters_placeholder_distributor_after_top_n_limit(spark):
    takings = {"N/A": 9, None: 8, "Acme": 8, "Zed": 1}
    docs = create_docs_df(
        spark,
        *(doc(distributor=name, takings=amount) for name, amount in takings.items())
    )
    top_distributors = breakdowns.takings_by_distributor(docs, 2022, size=3)
    assert values(top_distributors, "position", "distributor") == [
        (2, "Acme"),
        (3, None),
    ]


def test_takings_by_rating_averages_over_releases(spark):
    ratings = [
        ("rl1", 7.0),
        ("rl1", 7.0),
        ("rl2", 7.0),
        ("rl3", float("nan")),
        ("rl4", None),
    ]
    docs = create_docs_df(
        spark, *(doc(release, rating=rating) for release, rating in ratings)
    )
    assert values(
        breakdowns.takings_by_rating(docs, 0), "position", "status", "mean_takings"
    ) == [
        (1, "unknown", 10),
        (2, "unscored", 10),
        (3, "scored", 15),
    ]


def test_breakdown_page_rejects_invalid_period(runs):
    with pytest.raises(ValueError, match="a period is a year"):
        breakdowns.build_breakdown_page(runs, "last year")


def test_empty_pattern_matches_all_titles_but_no_people(spark):
    docs = create_docs_df(
        spark,
        doc(title="A", director=director(), full_cast=[actor("pn1")]),
        doc(title=None),
    )
    assert values(search.search_titles(docs, ""), "title") == ["A"]
    assert search.search_cast(docs, "").isEmpty()
    assert search.search_directors(docs, "").isEmpty()


def test_search_treats_only_line_feed_as_line_terminator(spark):
    docs = create_docs_df(
        spark, *(doc(title=title) for title in ("box", "box\n", "box\r", "box\u2028"))
    )
    assert values(search.search_titles(docs, "x$"), "title") == ["box", "box\n"]


def test_batch_search_is_independent_of_block_size(spark, awkward_dir):
    requests = read_table(spark, awkward_dir, "page_requests")
    results = search.search_batch(read_docs(spark, awkward_dir), requests, block_size=2)
    assert_matches_sql(results, "search_batch", awkward_dir)


def test_deduplication_is_idempotent(spark, awkward_dir):
    docs = read_docs(spark, awkward_dir)
    deduplicated = quality.dedup_weeks(docs)
    assert sum(values(deduplicated, "copies")) == docs.count()
    assert set(
        values(quality.dedup_weeks(deduplicated.select(*docs.columns)), "copies")
    ) == {1}


def test_refresh_plan_for_empty_store_starts_at_first_year(spark):
    assert values(incremental.get_high_water_mark(create_docs_df(spark))) == [(0, 0)]
    assert values(
        incremental.build_refresh_plan(create_docs_df(spark), 2008), "year"
    ) == [2007, 2008]
    assert incremental.build_refresh_plan(create_docs_df(spark), 2006).isEmpty()
