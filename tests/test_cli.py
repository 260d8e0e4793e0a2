"""Tests for the command-line interface."""

import pytest

from marquee import cli
from marquee.queries import discover_queries
from tests.builders import doc, values, write_tables


def test_help_describes_every_query():
    assert all(query.__doc__ for query in discover_queries().values())
    assert set(discover_queries()) <= set(cli.build_parser().format_help().split())


def test_accepts_query_parameters_as_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", week_docs=[doc("old", 2010), doc("new", 2022)]
    )
    cli.main(
        [
            "release_ranking_year",
            data_dir,
            "--year",
            "2010",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/out"), "release_id", "takings_text"
    ) == [("old", "$100.00")]


@pytest.mark.parametrize(
    ("query", "arguments", "shown"),
    [
        ("release_page", ["run1", "--section", "cast"], "chain2"),
        ("person_page", ["director", "pn9", "Dee", "--section", "films"], "Run 4"),
        ("person_ranking", ["actor", "2010"], "chain3"),
    ],
)
def test_prints_single_page(spark, awkward_dir, capsys, query, arguments, shown):
    cli.main([query, awkward_dir, *arguments])
    assert shown in capsys.readouterr().out


def test_unknown_section_error_lists_valid_sections(spark, awkward_dir):
    with pytest.raises(ValueError, match="the sections are headers, series, cast"):
        cli.main(["release_page", awkward_dir, "run1", "--section", "trailer"])


def test_refreshed_store_supports_ranking_and_search(spark, awkward_dir, tmp_path):
    store_dir = f"{tmp_path}/store"
    cli.main(["refresh_store", awkward_dir, "--output", store_dir])
    cli.main(
        [
            "release_ranking_year",
            store_dir,
            "--year",
            "2023",
            "--save",
            f"{tmp_path}/ranking",
        ]
    )
    cli.main(
        [
            "search_titles",
            store_dir,
            "--pattern",
            "^<New",
            "--save",
            f"{tmp_path}/found",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/ranking"), "release_id", "title") == [
        ("new", "<New>")
    ]
    assert "new" in values(spark.read.parquet(f"{tmp_path}/found"), "release_id")
