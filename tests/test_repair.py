"""Store repair tests with hand-computed expected results."""

import pytest

from marquee.jobs.repair import read_repair_log, repair_store
from marquee.operators.repair import repair
from marquee.queries import rankings
from marquee.schemas import WEEK_DOCS
from marquee.sources.tables import read_docs
from tests.builders import actor, director, doc, create_docs_df, values
from tests.comparison import assert_same_rows


def test_repair_deduplicates_weeks_and_standardizes_details_and_names(
    spark, tmp_path, stop_at_commit
):
    def build_film_doc(
        release_id: str,
        week: int,
        name: str | None,
        distributor: str | None,
        total: int,
    ) -> dict:
        cast = [actor("pn1", name), actor(None, "ANN"), actor("pn1", name)]
        people = {"director": director("pn1", name), "main_cast": cast}
        return doc(
            release_id,
            week=week,
            distributor=distributor,
            total_domestic=total,
            **people,
        )

    docs = create_docs_df(
        spark,
        build_film_doc("rl1", 1, "Ann", " ÉCRAN", 1),
        build_film_doc("rl1", 1, "ANN", " ÉCRAN", 2),
        doc("rl1", week=2, distributor="Écran"),
        build_film_doc("rl2", 1, "Ann", None, 10),
        build_film_doc("rl3", 1, None, "Ecran", 100),
        doc("rl4", full_cast=[actor("pn1", "Anne")]),
    )
    stop_at_commit("store/documents")
    with pytest.raises(InterruptedError):
        repair_store(docs, f"{tmp_path}/store")
    store = repair_store(docs, f"{tmp_path}/store")

    assert values(
        store.read(),
        "release_id",
        "week",
        "distributor",
        "total_domestic",
        "main_cast.name",
    ) == [
        ("rl1", 1, " ÉCRAN", 2, ["Ann", "ANN", "Ann"]),
        ("rl1", 2, " ÉCRAN", 2, ["Ann", "ANN", "Ann"]),
        ("rl2", 1, None, 10, ["Ann", "ANN", "Ann"]),
        ("rl3", 1, "Ecran", 100, ["Ann", "ANN", "Ann"]),
        ("rl4", 1, None, None, None),
    ]
    assert values(read_repair_log(store, "people")) == [
        ("pn1", None, "Ann"),
        ("pn1", "ANN", "Ann"),
        ("pn1", "Anne", "Ann"),
    ]
    assert values(read_repair_log(store, "distributors")) == [("Écran", " ÉCRAN")]
    assert values(read_repair_log(store, "documents"), "n_renamed") == [1, 3, 3, 3]
    directors = rankings.director_ranking_all_time(spark, store.folder)
    assert values(directors, "name", "takings") == [(None, 0), ("Ann", 112)]


def test_repair_is_idempotent(spark, awkward_dir, tmp_path):
    repaired = (
        repair_store(read_docs(spark, awkward_dir), str(tmp_path))
        .read()
        .select(*WEEK_DOCS.names)
    )
    documents, people, distributors = repair(repaired)
    assert_same_rows(documents.drop("n_renamed").collect(), repaired.collect())
    assert people.isEmpty() and distributors.isEmpty()
