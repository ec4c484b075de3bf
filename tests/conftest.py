from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from growthwatch.session import build_session, configured
from tests.awkward_books import generate_edge_case_tables
from tests.builders import write_source_tables

LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def lower_slicing_threshold(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr("growthwatch.operators.ordering.MAX_UNSLICED_ROWS", 3)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "growthwatch tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, which are fastest with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Let all sessions share generated classes.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def like_a_cluster(
    configure: Callable[[dict[str, str]], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-data code paths on small inputs: many partitions, shuffle joins and sliced groups."""
    configure(LARGE_DATA_SETTINGS)
    lower_slicing_threshold(monkeypatch)


@pytest.fixture
def many_small_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable partition coalescing so that even small groups merge partial aggregates. Broadcasts stay enabled."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_books() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def make_books(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new source directory and returns its path."""
    return lambda **tables: write_source_tables(
        tmp_path_factory.mktemp("books"), **tables
    )


@pytest.fixture
def workspace(tmp_path: Path) -> str:
    return str(tmp_path / "workspace")
