"""Small synthetic input tables covering the edge cases that their schemas allow.

Values are sampled from small pools, so that ties, duplicates, name collisions and nulls are common.
The data is skewed: one release has a third of the rows, and one actor appears in most casts.
"""

import json
import random
from datetime import datetime, timedelta

from tests import builders as build

RELEASES = ["hot"] * 8 + [f"rl{i}" for i in range(14)] + ["RL1", "rl1 "]
TITLES = [
    None,
    "",
    "Val",
    "Ma tour",
    "Ma tour",
    "Amour",
    "Ame\u0301lie",
    "Amélie",
    "\U0001f3ac",
    "\uff21",
]
NAMES = [None, "", "Val Mol", "Val Mol", "Al Mor", "Lou Bour", "val mol", "Zoë"]
PEOPLE = [None, "star", "star", "star", *(f"pn{i}" for i in range(9))]
LINKS = [None, "a._V1_x.jpg", "b.jpg"]
GENRES = [
    None,
    [],
    ["Drama"],
    ["Drama", "Drama"],
    ["War", "Comedy"],
    ["Inconnu", "drama"],
]
DATES = [
    None,
    "Jan 5, 2021",
    "jan 05, 2021",
    "Feb 30, 2020",
    "2019",
    "Dec 31, 2008",
    "January 5, 2021",
]
MONEY_STRINGS = ["$1,234", "$7", "€100", "$-5", "$3,000,000,000 (estimated)"] * 5 + [
    None,
    "",
    "£5",
    " $1",
    "$1.5",
]
TIMESTAMPS = [datetime(2020, 12, 28) + timedelta(hours=84 * step) for step in range(30)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    docs = [_random_document(rng) for _ in range(150)] + _build_cross_year_runs()
    reports = [_random_report(rng) for _ in range(150)]
    return {
        "week_docs": docs,
        "chart_items": [_random_chart_item(rng) for _ in range(120)],
        "release_items": [_random_release_item(rng) for _ in range(60)],
        "takings_reports": reports + reports[:20] + reports[:1] * 60,
        "page_requests": _build_requests(),
        "page_views": [
            build.view(kind, key, name)
            for kind in ("release", "actor", "director", "Actor", None)
            for key in ("hot", "run1", "RL1", "unknown", *PEOPLE[:7])
            for name in NAMES
        ],
        **_build_backups(rng, docs),
        **_build_pages(),
    }


def _random_cast(rng: random.Random, max_size: int) -> list[dict]:
    choices = {"actor_id": PEOPLE, "name": NAMES, "img_link": LINKS, "role": NAMES}
    size = rng.randint(0, max_size)
    return [
        {field: rng.choice(options) for field, options in choices.items()}
        for _ in range(size)
    ]


def _random_document(rng: random.Random) -> dict:
    base_doc = build.doc(
        rng.choice(RELEASES),
        rng.choice([-1, 0, 1999, 2007, 2008, 2009, 2020, 2021, 2021, 2022, 2022, 2022]),
        rng.choice([0, 1, 2, 3, 40]),
        rng.choice([-5, 0, 100, 100, 250, 3_000_000_000]),
        takings=rng.choice([-3, 0, 10, 10, 400]),
        rank=rng.randint(0, 3),
        rank_last_week=rng.choice([None, 1, 2]),
        screens_diff=rng.choice([None, 0, 1]),
        takings_diff_pct=rng.choice([None, 0.0, -97.5]),
        n_weeks=rng.randint(0, 4),
        screens=rng.choice([None, 0, *range(1, 12)]),
        distributor=rng.choice([None, "N/A", "Inconnu", "Acme", "acme", "Acme "]),
        title=rng.choice(TITLES),
    )
    if rng.random() < 0.1:
        return base_doc
    return base_doc | {
        "rating": rng.choice([None, float("nan"), 0.0, 6.5, 7.25]),
        "release_date": rng.choice(DATES),
        "running_time": rng.choice([None, -1, 5, 120]),
        "genres": rng.choice(GENRES),
        "total_domestic": rng.choice([None, -1234, 29, 100, 4_000_000_000]),
        "total_world": rng.choice([None, 0, 100, 100, 5_000_000_000]),
        "budget": rng.choice([*MONEY_STRINGS, "$0", "$100"]),
        "country_origin": rng.choice([None, "Inconnu", "Arland"]),
        "summary": rng.choice([None, "", "a war story", "a love story"]),
        "poster": rng.choice([None] * 30 + ["", "p1", "p2"]),
        "director": build.director(rng.choice(PEOPLE), rng.choice(NAMES)),
        "full_cast": rng.choice([None, _random_cast(rng, 2), _random_cast(rng, 4)]),
        "main_cast": rng.choice([None, _random_cast(rng, 1), _random_cast(rng, 3)]),
    }


def _build_cross_year_runs() -> list[dict]:
    """Build well-formed releases covering each pattern of run across year boundaries, chained by shared actors."""
    runs = [(2007, 2008), (2009, 2010), (2008, 2010), (2008, 2009, 2010), (2020, 2021)]
    rows = []
    for i, years in enumerate(runs):
        cast = [build.actor(f"chain{i}" if i else "star"), build.actor(f"chain{i + 1}")]
        credit_fields = {
            "director": build.director(),
            "main_cast": cast,
            "full_cast": cast[1:],
        }
        for year in years:
            takings_cumul = year * 10 + i
            rows.append(
                build.doc(
                    f"run{i}",
                    year,
                    53,
                    takings_cumul,
                    title=f"Run {i}",
                    **credit_fields,
                )
            )
    return rows


def _random_chart_item(rng: random.Random) -> dict:
    optional_ints = ["-", None, "12", "1,024", "+3", " -4 "] * 6 + [
        "",
        "n/a",
        "2,147,483,648",
    ]
    return build.chart_item(
        rng.choice([*RELEASES, "new"]),
        rng.choice(["2021", "2022", " 2022", "+2023", "0"] * 6 + [None, "Charts"]),
        rng.choice(["01", " 1", "2", "40", "41"] * 6 + [None, "nd"]),
        fetched_at=rng.choice(TIMESTAMPS[:6]),
        rank=rng.choice(["1", "-"] * 12 + [None, "1,000"]),
        rank_last_week=rng.choice(optional_ints),
        screens=rng.choice(optional_ints),
        screens_diff=rng.choice(optional_ints),
        takings_diff_pct=rng.choice(
            ["-", None, "+12.5%", "-3%", "+1,234%", "7"] * 4 + ["<0.1%"]
        ),
        takings=rng.choice(MONEY_STRINGS),
        takings_cumul=rng.choice(MONEY_STRINGS),
        title=rng.choice(TITLES),
        distributor=rng.choice([None, "-", "Acme"]),
    )


def _random_release_item(rng: random.Random) -> dict:
    return build.release_item(
        rng.choice([*RELEASES[:14], "unknown"]),
        fetched_at=rng.choice(TIMESTAMPS[:5]),
        title=rng.choice([None, "Val", "Val", "Val"]),
        rating=rng.choice([None, " 7.5", "7.50"] * 5 + ["7,5", ""]),
        running_time=rng.choice(
            [None, "1 hr 45 min", "2 hr", "45 min"] * 4 + ["about 2 hr", ""]
        ),
        genres=rng.choice([None, "", "Drama\n   \n  Film Noir\nDrama"]),
        total_domestic=rng.choice(["$500"] * 60 + MONEY_STRINGS),
        poster=rng.choice(LINKS),
        director=build.director(
            rng.choice(PEOPLE), rng.choice([None, "  Dee \n\n", "\tDee"])
        ),
        full_cast=_random_cast(rng, 4),
        main_cast=_random_cast(rng, 2),
    )


def _random_report(rng: random.Random) -> dict:
    shown_at = rng.choice(TIMESTAMPS) - timedelta(microseconds=rng.randint(0, 1))
    return build.report(
        rng.choice([shown_at] * 15 + [None]),
        rng.choice([None, -10, 0, 10, 10, 25]),
        received_at=shown_at
        + timedelta(hours=rng.choice([1, 168]), microseconds=rng.randint(0, 1)),
        release_id=rng.choice([None, "unknown", *RELEASES[:12]]),
        cinema_id=rng.choice([None, 1, 2]),
    )


def _build_requests() -> list[dict]:
    patterns = [
        None,
        "",
        "Val",
        "Val",
        "^V.l$",
        "é",
        "our|Mo[lr]",
        "nothing",
        "Vall",
        "(",
        "[a",
        "*al",
    ]
    years = [
        None,
        "",
        "abc",
        "-4",
        "2006",
        " 2008 ",
        "+2009",
        "2010",
        "2022",
        "2031",
        "9" * 12,
    ]
    arguments_by_route = {
        "title_search": patterns,
        "cast_search": patterns,
        "director_search": patterns,
        "release_detail": [None, "", "hot", "hot", "rl1", "unknown"],
        "release_ranking": years,
    }
    return [
        {"requested_at": build.FETCHED_AT, "route": route, "argument": argument}
        for route, arguments in arguments_by_route.items()
        for argument in arguments
    ]


def _build_backups(rng: random.Random, docs: list[dict]) -> dict[str, list[dict]]:
    def to_json_line(row: dict) -> str:
        return json.dumps(row).replace("NaN", '"NaN"')

    new_docs = [
        _random_document(rng) | {"doc_id": 10**10 + rng.randint(0, 15)}
        for _ in range(30)
    ]
    changes = [
        {"takings": 1},
        {"title": None, "genres": ["Noir"]},
        {"main_cast": [build.actor("pn0", "X")]},
    ]
    updated_docs = [row | change for row in docs[:2] for change in changes]
    invalid_overrides = [
        {"year": "n/a"},
        {"title": 7},
        {"takings": None},
        {"week": 2**31},
    ]
    corrupt_lines = [
        None,
        "",
        "[]",
        to_json_line(new_docs[0])[:-9],
        *(to_json_line(new_docs[0] | override) for override in invalid_overrides),
    ]
    counts = [
        ("9\n", None),
        (None, None),
        ("10", "9"),
        ("9", "10"),
        ("4", "oops"),
        ("<h1>", "3"),
        ("0", "0"),
    ]
    return {
        "backup_files": [
            build.backup_file(backup_id, *pair) for backup_id, pair in enumerate(counts)
        ],
        "backup_lines": [
            build.backup_line(rng.choice([0, 0, 1, 2, 3, 4, 5, 99]), line)
            for line in [
                *map(to_json_line, new_docs + updated_docs + docs[:15]),
                *corrupt_lines,
            ]
        ],
    }


def _build_pages() -> dict[str, list[dict]]:
    row = build.chart_row
    chart_pages = [
        build.chart_page("2022W40", row("rl1")),
        build.chart_page("2022W41", row("rl1"), row("rl2"), row("rl3")),
        build.chart_page(
            "2022W41",
            row("rl1", "€100", "A & B", note="Re-release"),
            row("new", "$1.5"),
        ),
        build.chart_page("2022W41", row("rl1"), row("new"), sheet=2),
        build.chart_page("2022W42", row("unlinked")),
        build.chart_page("2023W01", row("new"), "<tr><td>Advertisement</td></tr>"),
    ]
    title_id_by_release = {
        "hot": "ft1",
        "new": "ft1",
        "rl2": "ft2",
        "rl3": "ft3",
        "rl4": "ft4",
        "run0": "ft1",
    }
    return {
        "index_pages": [
            build.index_page(
                "2022W40", "2022W41", "2022W41", "special", "2023W1", "2008W7"
            )
        ],
        "chart_pages": [*chart_pages, build.failed_fetch(chart_pages[-1])],
        "archive_index_pages": [
            build.index_page("2022W40", "2022W41", "2021W07", "1990W1", "2021W8")
        ],
        "archive_chart_pages": [
            *(
                build.chart_page(label, row("rl1"))
                for label in ("2022W40", "2022W41", "2021W07", "2021W09")
            ),
            build.chart_page("2021W07", row("rl2"), row("new", "$1.5")),
            build.chart_page("2021W07", row("rl2"), sheet=2),
            build.chart_page("1990W01", row("old")),
        ],
        "release_pages": [
            *(
                build.release_page(release_id, title_id)
                for release_id, title_id in title_id_by_release.items()
            ),
            build.release_page("rl2", "ft2", domestic="-"),
        ],
        "title_pages": [
            build.title_page("ft1", "Old"),
            build.title_page("ft1", "<New>", '{"description": null}'),
            build.title_page("ft1", "Cut off", '{"descr'),
            build.title_page("ft2", linked_data="{}"),
            build.title_page("ft3"),
        ],
        "credit_pages": [
            build.credits_page(title_id) for title_id in ("ft1", "ft2", "ft4")
        ],
    }
