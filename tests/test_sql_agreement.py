"""Every query with reference SQL must return the same rows as DuckDB and use a scalable plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from marquee.plans.components import MAX_TASK_EDGES_KEY
from marquee.plans.keyed import MAX_BROADCAST_ROWS_KEY
from marquee.plans.ordering import MAX_GROUP_ROWS_KEY
from marquee.queries import discover_queries, has_sql, lookups
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()

# Lower every size threshold so that small inputs use the plans intended for large inputs.
LARGE_DATA_CONF = {
    MAX_GROUP_ROWS_KEY: "1",
    MAX_BROADCAST_ROWS_KEY: "0",
    MAX_TASK_EDGES_KEY: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Matches cross joins, row-at-a-time Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def assert_scalable(df) -> None:
    assert not UNSCALABLE_PLAN_PATTERN.findall(
        df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module")
def guarded_steps(spark):
    """Check the plan at every checkpoint and write too, since a result's lineage starts after the last one."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = DataFrameWriter.parquet

    def guarded_checkpoint(df):
        assert_scalable(df)
        return checkpoint(df)

    def guarded_write(writer, path):
        assert_scalable(writer._df)
        write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", guarded_checkpoint)
        patch.setattr(DataFrameWriter, "parquet", guarded_write)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, awkward_dir, guarded_steps):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    large_data_session = spark.newSession()
    for key, value in (
        LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ).items():
        large_data_session.conf.set(key, value)
    settings = {
        "sample": (spark, f"{samples}/sf0.01"),
        "awkward_as_if_large": (large_data_session, awkward_dir),
    }

    def compare(name: str, setting: str) -> None:
        session, data_dir = settings[setting]
        result = QUERIES[name](session, data_dir)
        assert_scalable(result)
        if has_sql(name):
            assert_matches_sql(result, name, data_dir)
        else:
            result.collect()

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["setting"]): pool.submit(compare, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if not has_sql(name) and not hasattr(lookups, name)],
)
@pytest.mark.parametrize("setting", ["awkward_as_if_large"])
def test_query_without_sql_uses_scalable_plan(comparisons, setting, name):
    comparisons[name, setting].result()
