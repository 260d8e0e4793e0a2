"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from marquee.session import build_session
from marquee.sources import pointers
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[..., None]:
    """Inject a one-time job failure just before or just after the next commit to a table."""
    original_create_text = pointers.create_text

    def inject_failure(table: str, committed: bool = False) -> None:
        def fail_on_commit(spark, path: str, text: str) -> None:
            if f"/{table}/versions/" not in path:
                return original_create_text(spark, path, text)
            monkeypatch.setattr(pointers, "create_text", original_create_text)
            if committed:
                original_create_text(spark, path, text)
            raise InterruptedError("simulated stop")

        monkeypatch.setattr(pointers, "create_text", fail_on_commit)

    return inject_failure


@pytest.fixture
def stop_after_write(monkeypatch) -> Callable[[str], None]:
    """Inject a one-time job failure just after the next call to the given DataFrameWriter method."""

    def inject_failure(method: str) -> None:
        original_write = getattr(DataFrameWriter, method)

        def write_then_fail(writer: DataFrameWriter, target: str) -> None:
            monkeypatch.setattr(DataFrameWriter, method, original_write)
            original_write(writer, target)
            raise InterruptedError("simulated stop")

        monkeypatch.setattr(DataFrameWriter, method, write_then_fail)

    return inject_failure
