"""End-to-end query tests on small tables with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from marquee.queries import market, people, streams, upkeep
from tests.builders import (
    actor,
    backup_file,
    backup_line,
    chart_item,
    director,
    doc,
    report,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    leads = [actor("pn1", "Ann"), actor("pn9", "Dee")]
    details = {
        "director": director("pn9", "Dee"),
        "main_cast": leads,
        "full_cast": leads[:1],
        "rating": 7.0,
    }
    stored_docs = [
        doc(
            "war",
            2021,
            52,
            100,
            takings=100,
            genres=["War", "Drama"],
            distributor="Acme",
            **details
        ),
        doc(
            "war",
            2022,
            1,
            150,
            takings=30,
            genres=["War", "Drama"],
            distributor="Acme",
            **details
        ),
        doc("war", 2022, 40, 160, takings=4, distributor="Acme"),
        doc(
            "sad",
            2022,
            1,
            50,
            takings=50,
            genres=["Drama", "Drama"],
            distributor="N/A",
            **details
        ),
        doc("bare", 2022, 1, takings=2),
    ]
    weeks = [
        ("2022", "40"),
        ("2022", "41"),
        ("2022", " 41"),
        ("2023", "02"),
        ("2023", "x"),
    ]
    refund = report(datetime(2022, 1, 31, 23), -3, release_id="sad")
    lines = [stored_docs[-1], stored_docs[-1], doc()]
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        week_docs=stored_docs,
        chart_items=[chart_item("war", *week) for week in weeks],
        backup_files=[
            backup_file(1, "2\n"),
            backup_file(2, "1", "0"),
            backup_file(3, "10", "oops"),
        ],
        backup_lines=[
            backup_line(backup_id, json.dumps(line))
            for backup_id in (1, 2)
            for line in lines
        ],
        takings_reports=[
            report(datetime(2022, 1, 1), release_id="war"),
            refund,
            refund,
            report(datetime(2022, 2, 1)),
        ],
    )
    return lambda query: query(spark, data_dir)


def test_legacy_rule_misses_early_weeks_of_later_year(run):
    assert values(run(upkeep.new_weeks)) == [
        (2022, 41, 2, 1, True),
        (2023, 2, 1, 1, False),
    ]


def test_missing_enrichment_is_classified_as_never_or_stale(run):
    assert values(run(upkeep.missing_enrichment)) == [
        ("bare", "never", 1, 2022, 1),
        ("war", "stale", 1, 2022, 40),
    ]


def test_backup_load_status_and_completeness(run):
    assert values(run(upkeep.backup_status)) == [
        (1, 2, None, "load"),
        (2, 1, 0, "reload"),
        (3, 10, None, "keep"),
    ]
    completeness = values(run(upkeep.completeness_gate))
    assert completeness == [
        (1, 2, 3, 2, 1, False),
        (2, 1, 3, 2, 1, True),
        (3, 10, 0, 0, 0, False),
    ]


def test_director_actor_pairs_exclude_self_pairs(run):
    assert values(run(people.director_actor_pairs)) == [
        ("pn9", "pn1", 2, 210, 2021, 2022, 1)
    ]


def test_genre_mix_counts_duplicate_genres_but_deduplicates_across_weeks(run):
    assert values(run(people.person_genre_mix)) == [
        ("actor", "pn1", "Ann", "Drama", 3, 0.75),
        ("actor", "pn1", "Ann", "War", 1, 0.25),
        ("director", "pn9", "Dee", "Drama", 3, 0.75),
        ("director", "pn9", "Dee", "War", 1, 0.25),
    ]


def test_all_time_period_aggregates_genres_and_weeks_across_years(run):
    genres, weeks = (
        run(query).filter("period != 2022")
        for query in (market.takings_by_genre, market.takings_by_week)
    )
    assert values(genres, "period", "position", "genre", "takings") == [
        (0, 1, "Drama", 230),
        (0, 2, "War", 130),
        (2021, 1, "Drama", 100),
        (2021, 2, "War", 100),
    ]
    assert values(weeks, "period", "week", "takings") == [
        (0, 1, 82),
        (0, 40, 4),
        (0, 52, 100),
        (2021, 52, 100),
    ]


def test_breakdown_page_drops_placeholder_without_renumbering(run):
    assert values(run(market.publish_breakdown_page)) == [
        ("distributor", 2, "Acme", None, 34),
        ("distributor", 3, None, None, 2),
        ("genre", 1, "Drama", None, 130),
        ("genre", 2, "War", None, 30),
        ("rating", 1, "unknown", None, 3),
        ("rating", 2, "scored", 7, 40),
        ("week", 1, None, 1, 82),
        ("week", 2, None, 40, 4),
    ]


def test_report_is_counted_once_per_distinct_genre(run):
    january = date(2022, 1, 1)
    february = date(2022, 2, 1)
    expected = [
        (january, "Drama", 2, 7),
        (january, "War", 1, 10),
        (february, "Inconnu", 1, 10),
    ]
    assert values(run(streams.stream_genre_takings)) == expected
