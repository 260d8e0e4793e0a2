"""Check the Parquet scans in query plans for inefficiencies that results on small inputs would not reveal."""

import re

import pytest

from marquee.jobs.store import Store
from marquee.operators import breakdowns, cleaning, rankings, search
from marquee.plans import ordering
from marquee.sources.tables import read_docs, read_table
from tests.builders import plan_of
from tests.comparison import assert_same_rows


@pytest.fixture
def docs(spark, awkward_dir, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    return read_docs(spark, awkward_dir)


def get_scanned_fields(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of(df))
    return set(re.findall(r"(\w+):", " ".join(schemas)))


def test_single_year_ranking_prunes_store_to_two_partitions(
    docs, tmp_path, monkeypatch
):
    sorted_plans = []
    materialize = ordering.materialize

    def materialize_spy(df):
        sorted_plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    rankings.release_ranking(Store.holding(docs, str(tmp_path)).read(), 2022)
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ >= 2021.*year#\d+ <= 2022", sorted_plans[0]
    )


def test_cleaning_parses_each_field_once_and_never_shuffles(spark, awkward_dir, docs):
    plan = plan_of(
        cleaning.clean_chart_items(read_table(spark, awkward_dir, "chart_items")).valid
    )
    assert len(re.findall(r"n_weeks#\d+ RLIKE|RLIKE\(n_weeks#", plan)) == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("period", [None, 0, 2022, 2031])
def test_all_breakdowns_share_single_scan(docs, monkeypatch, period):
    plans, materialize = [], breakdowns.materialize

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(breakdowns, "materialize", materialize_spy)
    results = breakdowns.compute_all_breakdowns(docs, period)
    assert "".join([*plans, *map(plan_of, results.values())]).count("FileScan") == 1
    for name, breakdown in results.items():
        assert_same_rows(
            breakdown.collect(),
            getattr(breakdowns, f"takings_by_{name}")(docs, period).collect(),
        )
