import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelgauge.session import build_session, session_settings
from reelgauge.sources.warehouse import Warehouse
from tests.building import make_dirty_tables, write_tables
from tests.scorers import RecordingScorer


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a small local session that retries a failed task once.

    The session time zone is far from UTC to catch code that depends on it.
    """
    session = build_session(
        "local[4,2]",
        {
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.driver.memory": "4g",
            # Reduce overhead across thousands of tiny jobs. The ``as_in_production`` fixture re-enables the first two.
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "128k",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_in_production(spark: SparkSession) -> Iterator[None]:
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "true", "spark.sql.codegen.wholeStage": "true"},
    ):
        yield


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide a directory of small tables containing nulls, ties, duplicates and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scorer(tmp_path: Path) -> RecordingScorer:
    return RecordingScorer(tmp_path / "calls")
