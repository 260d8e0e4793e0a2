"""Table-driven tests for column functions. The malformed values are synthetic."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marquee.functions import formatting, parsing, periods, urls
from marquee.functions.sql import register_sql_functions

TEXT_EXAMPLES = {
    parsing.parse_whole: {
        "05": 5,
        " +5 ": 5,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1,000": None,
        "5\n": None,
        "\t5": None,
        "5.0": None,
        "٥": None,
        "": None,
        None: None,
    },
    parsing.parse_count: {"1,024": 1024, "+12": 12, "-": None, ",": None, "n/a": None},
    parsing.parse_rank: {"-": 0, "7": 7, " - ": None, None: None},
    parsing.parse_percent: {
        "+12.5%": 12.5,
        "-3%": -3.0,
        "+1,234%": 1234.0,
        "8": 8.0,
        "<0.1%": None,
        "1e3%": None,
        "NaN": None,
        "9" * 400: None,
    },
    parsing.parse_money: {
        "$1,234": 1234,
        "€100": 112,
        "€-100": -112,
        "100€": 100,
        "€60,000 (estimated)": 67800,
        "$9,007,199,254,740,993": 2**53 + 1,
        "€9,000,000,000,000,000,000": None,
        "£5": None,
        "CA$5": None,
        " $5": None,
        "$1.50": None,
        "$": None,
        "": None,
        None: None,
    },
    parsing.parse_running_time: {
        "1 hr 45 min": 105,
        "2 hr": 120,
        "45 min": 45,
        "1hr5min": 65,
        "about 2 hr": None,
        "1 hr 5": None,
        "12345 min": None,
        " ": None,
        None: None,
    },
    parsing.parse_release_date: {
        "Jan 5, 2021": date(2021, 1, 5),
        "dEC 05, 2021": date(2021, 12, 5),
        "Feb 29, 2020": date(2020, 2, 29),
        "Feb 29, 2021": None,
        "January 5, 2021": None,
        "Foo 5, 2021": None,
        "Jan 5, 2021 ": None,
        "Jan 5, 0000": None,
        "2021": None,
        None: None,
    },
    parsing.parse_count_file: {
        "81\r\n": 81,
        "\t007 ": 7,
        "+1": None,
        "8 1": None,
        "1" * 19: None,
        "": None,
    },
    parsing.split_genres: {
        "War\n  \n  Film Noir\nWar": ["War", "FilmNoir", "War"],
        " ": [],
        None: None,
    },
    parsing.clean_name: {
        "  Ann Lee \n\n": "Ann Lee ",
        "\n Ann\t": "\n Ann\t",
        None: None,
    },
    parsing.clean_distributor: {"-": "Inconnu", "N/A": "N/A", None: None},
    parsing.image_url: {
        "a._V1_x.V1.jpg": "a._V1.png",
        "a.jpg": "a.jpgV1.png",
        None: None,
    },
    parsing.portrait_url: {
        "a._V1_x.jpg": "a._V1.png",
        None: parsing.DEFAULT_PORTRAIT_URL,
    },
    periods.parse_period: {
        None: 0,
        "2006": 0,
        "-3": 0,
        " 2010 ": 2010,
        "": None,
        "abc": None,
    },
    urls.person_id: {
        "/name/pn1/?ref=x": "pn1",
        "/name/pn1?ref=a/b": "pn1",
        "/name": None,
        None: None,
    },
    urls.chart_year: {
        "https://charts.example/weekend/2022W41/": "2022",
        "https://charts.example/": None,
    },
}


def apply_column_function(spark, function, inputs, element_type="string") -> list:
    input_array = F.lit(list(inputs)).cast(f"array<{element_type}>")
    return (
        spark.range(1)
        .select(F.transform(input_array, lambda x: function(x)))
        .first()[0]
    )


@pytest.mark.parametrize(
    "function", TEXT_EXAMPLES, ids=lambda function: function.__name__
)
def test_text_parsing(spark, function):
    examples = TEXT_EXAMPLES[function]
    assert (
        dict(zip(examples, apply_column_function(spark, function, examples)))
        == examples
    )


def test_parse_rating_returns_nan_for_missing_and_null_for_malformed(spark):
    missing, *others = apply_column_function(
        spark, parsing.parse_rating, [None, " 7.5", "7,5"]
    )
    assert math.isnan(missing)
    assert others == [7.5, None]


@pytest.mark.parametrize(
    ("name", "arguments", "expected"),
    [
        ("format_money", [1234], "$1,234.00"),
        ("format_money", [-(2**53) - 1], "$-9,007,199,254,740,993.00"),
        ("format_duration", [105], "1 h 45 mins"),
        ("format_duration", [5], "0 h 5 mins"),
        ("format_duration", [-1], None),
        ("share_pct", [29, 100], 28),
        ("share_pct", [-1, 3], -33),
        ("share_pct", [1, 0], None),
    ],
)
def test_formatting_matches_in_column_api_and_sql(spark, name, arguments, expected):
    register_sql_functions(spark)
    column_expr = getattr(formatting, name)(*map(F.lit, arguments))
    sql_expr = F.expr(f"{name}({', '.join(map(str, arguments))})")
    assert tuple(spark.range(1).select(column_expr, sql_expr).first()) == (
        expected,
        expected,
    )


def test_iso_weeks_match_standard_library(spark):
    days = [date(2019, 12, 20) + timedelta(offset) for offset in range(0, 400, 3)]

    def get_week_start(day):
        return periods.iso_week_start(periods.iso_year(day), F.weekofyear(day))

    mondays = [day - timedelta(day.weekday()) for day in days]
    assert apply_column_function(spark, get_week_start, days, "date") == mondays


def test_iso_week_start_is_null_for_nonexistent_week_53(spark):
    mondays = apply_column_function(
        spark,
        lambda year: periods.iso_week_start(year, F.lit(53)),
        [2020, 2021, -5],
        "int",
    )
    assert mondays == [date(2020, 12, 28), None, None]


def test_period_parameters_are_normalized_and_validated():
    assert [
        periods.normalize_period(value) for value in (2022, " 2007 ", 2006, "-1")
    ] == [2022, 2007, 0, 0]
    for value in ("abc", "", None, 20.5, 2**31):
        with pytest.raises(ValueError, match="a period is a year"):
            periods.normalize_period(value)
