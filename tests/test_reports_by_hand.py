"""Audit and market report tests on small inputs with hand-computed expected results."""

import json
from datetime import date, datetime

from marquee.operators import (
    charts,
    crawl_health,
    incremental,
    market,
    people,
    quality,
    rankings,
    versions,
)
from marquee.operators.cleaning import clean_release_items
from marquee.sources import backups, pages
from tests import builders as build
from tests.builders import (
    actor,
    director,
    doc,
    create_docs_df,
    create_df,
    release_item,
    report,
    values,
)


def test_weekly_metrics_compare_with_previous_calendar_week(spark):
    week_1, week_2, week_4 = (datetime(2021, 1, day) for day in (4, 11, 25))
    duplicate = report(week_1, 40)
    reports = [
        duplicate,
        duplicate,
        report(week_2, 30),
        report(week_2, 30, cinema_id=2),
        report(week_4, 5),
    ]
    metrics = charts.compute_weekly_metrics(
        create_df(
            spark, "takings_reports", *reports, report(week_1, 90, release_id="rl2")
        )
    )
    assert values(metrics.filter("release_id = 'rl1'").drop("release_id", "year")) == [
        (1, 40, 1, 40, 2, 1, None, None, None),
        (2, 60, 2, 100, 1, 2, 2, 1, 50.0),
        (4, 5, 1, 105, 1, 4, None, None, None),
    ]


def test_run_ends_when_release_leaves_chart_but_not_when_chart_is_missing(spark):
    weeks = [
        doc(week=1, takings=20, rank=0),
        doc(week=3, takings=99),
        doc(week=3, rank=4),
        doc(week=5, screens=7),
    ]
    runs = charts.compute_release_runs(
        create_docs_df(spark, *weeks, doc("rl2", week=4))
    ).filter("release_id = 'rl1'")
    assert values(runs.drop("release_id")) == [
        (1, 2022, 1, 2, 30, 4, None, 1.5),
        (2, 2022, 5, 1, 10, 1, 7, 1.0),
    ]


def test_flags_only_values_inconsistent_with_previous_week(spark):
    previous = doc(week=1, rank=3, screens=10, takings=200)
    current = doc(
        week=2,
        rank_last_week=2,
        screens=12,
        screens_diff=2,
        takings=100,
        takings_diff_pct=-40.0,
    )
    inconsistencies = charts.find_chart_inconsistencies(
        create_docs_df(spark, previous, current, doc(week=4, rank_last_week=9))
    )
    assert values(inconsistencies, "week", "field", "published", "recomputed") == [
        (2, "rank_last_week", 2, 3),
        (2, "takings_diff_pct", -40, -50),
    ]


def test_market_share_includes_weeks_where_distributor_is_absent(spark):
    acme = [
        doc("a", week=1, takings=30),
        doc("b", week=1, takings=10),
        doc("b", week=3, takings=10),
    ]
    others = [doc("c", week=1, takings=10), doc("c", week=2, takings=40)]
    docs = create_docs_df(
        spark, *(row | {"distributor": "Acme"} for row in acme), *others
    )
    shares = market.compute_distributor_market_share(docs).filter(
        "distributor = 'Acme'"
    )
    assert values(shares.drop("distributor", "year")) == [
        (1, 40, 2, 0.8, 40, 0.8, "a"),
        (3, 10, 1, 1.0, 50, 0.5, "b"),
    ]


def test_budget_return_uses_median_of_releases_with_usable_budgets(spark):
    films = {
        "flop": ("$100", 50),
        "hit": ("€100 (estimated)", 336),
        "pounds": ("£5", 9),
        "untold": ("$1", None),
    }
    docs = (
        doc(name, director=director(), budget=budget, total_world=total)
        for name, (budget, total) in films.items()
    )
    assert values(market.compute_budget_return(create_docs_df(spark, *docs))) == [
        ("Inconnu", 4, 2, 1, 212, 386, 1.75)
    ]


def test_enrichment_history_orders_by_fetch_time_and_tracks_reverted_titles(spark):
    days = [datetime(2022, 1, day) for day in (1, 2, 3, 4)]
    fetches = [(days[3], "A"), (days[0], "A"), (days[2], "B"), (days[1], "A")]
    items = create_df(
        spark,
        "release_items",
        *(release_item(fetched_at=day, title=title) for day, title in fetches)
    )
    history = quality.build_enrichment_history(clean_release_items(items).valid)
    assert values(history, "version", "title", "n_items", "valid_from", "valid_to") == [
        (1, "A", 2, days[0], days[2]),
        (2, "B", 1, days[2], days[3]),
        (3, "A", 1, days[3], None),
    ]


def test_quality_issues_are_reported_on_affected_documents(spark):
    details = dict(
        director=director(),
        genres=[],
        main_cast=[actor("pn1")],
        total_domestic=50,
        total_world=40,
    )
    docs = create_docs_df(
        spark,
        doc(doc_id=1),
        doc(doc_id=2),
        doc(week=2, cumul=5, doc_id=3),
        doc("rl2", doc_id=4, **details),
    )
    assert values(quality.find_quality_issues(docs), "doc_id", "finding") == [
        (2, "repeated_week"),
        (3, "cumul_below_takings"),
        (3, "cumul_fell"),
        (4, "cumul_above_total"),
        (4, "domestic_above_world"),
        (4, "lead_not_in_cast"),
        (4, "no_genres"),
    ]


def test_finds_missing_weeks_across_53_week_year_boundary(spark):
    links = pages.week_links(
        create_df(spark, "index_pages", build.index_page("2021W01"))
    )
    gaps = incremental.find_missing_weeks(
        create_docs_df(spark, doc(year=2020, week=52), doc(year=2021, week=2)), links
    )
    assert values(gaps) == [
        (2020, 53, date(2020, 12, 28), 2, False),
        (2021, 1, date(2021, 1, 4), 2, True),
    ]


def test_versions_are_grouped_transitively_by_poster_or_title_and_director(spark):
    shared_fields = {"title": "Val", "director": director()}
    docs = create_docs_df(
        spark,
        doc("a", poster="p"),
        doc("b", poster="p", **shared_fields),
        doc("c", **shared_fields),
        doc("d", title="Val"),
    )
    assert values(
        versions.group_film_versions(docs),
        "release_id",
        "film_id",
        "n_versions",
        "film_takings",
    ) == [
        *((release, "a", 3, 300) for release in "abc"),
        ("d", "d", 1, 100),
    ]


def test_person_directory_uses_most_frequent_spelling_and_counts_namesakes(spark):
    docs = create_docs_df(
        spark,
        doc(
            "a",
            director=director("pn1", "Al"),
            full_cast=[actor("pn1", "AL"), actor("pn2", "Al")],
        ),
        doc(
            "b",
            full_cast=[actor("pn1", "Al")],
            main_cast=[actor("pn1", "Al"), actor("pn3", None)],
        ),
    )
    assert values(people.build_person_directory(docs)) == [
        ("pn1", "Al", 2, 1, 1, 2, 1),
        ("pn2", "Al", 1, 1, 0, 1, 0),
        ("pn3", None, 0, 0, 0, 0, 1),
    ]


def test_ranking_preview_shows_new_entries_and_rank_changes(spark):
    stored = create_docs_df(spark, doc("a", cumul=50), doc("b", cumul=40))
    assert values(
        rankings.preview_ranking_after_load(
            stored, create_docs_df(spark, doc("b", cumul=90), doc("c", cumul=60))
        )
    ) == [
        ("a", 50, 1, 50, 3, -2),
        ("b", 40, 2, 90, 1, 1),
        ("c", None, None, 60, 2, None),
    ]


def test_backup_drift_lists_differing_columns(spark):
    stored = doc(doc_id=1, title="Val")
    lines = [stored, stored | {"takings": 1, "title": None}, stored | {"doc_id": 2}]
    backup_lines = create_df(
        spark,
        "backup_lines",
        *(build.backup_line(n, json.dumps(line)) for n, line in enumerate(lines))
    )
    drift = backups.detect_drift(create_docs_df(spark, stored), backup_lines)
    assert values(drift, "backup_id", "differing_columns") == [
        (1, ["takings", "title"])
    ]


def test_only_latest_fetch_marks_url_unusable(spark):
    row = build.chart_row("rl1")
    valid = build.chart_page("2022W01", row)
    empty = build.chart_page("2022W02")
    recovered = build.chart_page("2022W03")
    refetches = [build.failed_fetch(valid), build.chart_page("2022W03", row)]
    chart_pages = create_df(spark, "chart_pages", valid, empty, recovered, *refetches)
    assert values(
        crawl_health.find_unusable_fetches({"chart_pages": chart_pages}),
        "url",
        "problem",
        "last_usable_page_id",
    ) == [
        (valid["url"], "failed", valid["page_id"]),
        (empty["url"], "empty", None),
    ]


def test_reports_first_enrichment_blocker_per_pending_release(spark):
    films = {
        "b": ("untitled",),
        "c": ("uncredited",),
        "d": ("whole", "-"),
        "e": ("whole",),
        "done": ("untitled",),
    }
    blockers = crawl_health.find_enrichment_blockers(
        create_docs_df(spark, *map(doc, "abcde"), doc("done", director=director())),
        create_df(
            spark,
            "release_pages",
            *(build.release_page(release, *film) for release, film in films.items())
        ),
        create_df(
            spark,
            "title_pages",
            build.title_page("uncredited"),
            build.title_page("whole"),
        ),
        create_df(spark, "credit_pages", build.credits_page("whole")),
    )
    assert values(blockers, "release_id", "blocker", "unreadable_fields") == [
        ("a", "no_release_page", None),
        ("b", "no_title_page", None),
        ("c", "no_credits_page", None),
        ("d", "invalid_item", ["total_domestic"]),
        ("e", None, None),
    ]
