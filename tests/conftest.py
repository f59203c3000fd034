"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests import builders
from tickloom.plans.medallion import Medallion
from tickloom.session import build_session
from tickloom.sources.store import Store

# Each Hypothesis example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a small session with task retries and a non-UTC time zone to catch UTC assumptions."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4, 2]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark: SparkSession) -> Store:
    return Store.scratch(spark)


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def medallion(store: Store, landing: Path) -> Medallion:
    return Medallion(store, str(landing))


@pytest.fixture(scope="session")
def market() -> list[builders.Tick]:
    """Return a few days of synthetic ticks, including edge cases."""
    return builders.generate_market_ticks() + builders.build_edge_case_ticks()


@pytest.fixture(scope="session")
def market_dir(
    market: list[builders.Tick], tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a data directory with `market` written as its `replay_ticks` dataset."""
    return builders.write_datasets(
        tmp_path_factory.mktemp("market"), replay_ticks=market
    )
