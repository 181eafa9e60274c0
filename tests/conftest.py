import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.compare import run_sql_definition, to_sorted_rows
from tests.releases import Release, build_edge_case_release
from tests.side_by_side import ConcurrentTestPlugin
from tripleloom.operators import skew
from tripleloom.session import build_session, clone_session


def pytest_configure(config: pytest.Config) -> None:
    config.pluginmanager.register(ConcurrentTestPlugin())


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tripleloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs: no auto-broadcast and low skew thresholds.

    Its time zone has a half-hour UTC offset and a DST transition during the change feed.
    """
    return clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            skew.ROWS_PER_TILE: "20",
            skew.MIN_INPUT_BYTES: "0",
        },
    )


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return build_edge_case_release().write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def next_dir(awkward_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case release, with its change feed applied, as tables of N-Triples lines."""
    release = Release()
    for dump, s, p, o, kind, lang, datatype, _ in to_sorted_rows(
        run_sql_definition("merged_triples", awkward_dir)
    ):
        suffix = f"@{lang}" if lang else f"^^<{datatype}>" if datatype else ""
        term = f"<{o}>" if kind == "iri" else f'"{o}"{suffix}'
        release.lines[dump].append(f"<{s}> <{p}> {term} .")
    return release.write_tables(tmp_path_factory.mktemp("next"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return Release().write_tables(tmp_path_factory.mktemp("empty"))
