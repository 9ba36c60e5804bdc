"""Fixtures: a shared Spark session, sample snapshots, and an empty lake and warehouse per test."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from ordermart.session import build_session
from ordermart.sources.lake import Lake
from ordermart.sources.warehouse import Warehouse
from tests import shops

# Tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing off, to simulate large tables.

    Its time zone is far from UTC, which must not change any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory) -> str:
    return shops.write_snapshot(
        tmp_path_factory.mktemp("awkward"), shops.make_edge_case_shop()
    )


@pytest.fixture(scope="session")
def spotless_snapshot(tmp_path_factory) -> str:
    return shops.write_snapshot(
        tmp_path_factory.mktemp("spotless"), shops.make_valid_shop()
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory) -> str:
    return shops.write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_snapshot() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_snapshot() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="module")
def start() -> Iterator[Callable[..., Future]]:
    """Submit calls to a thread pool, since a single job on a small table cannot use all cores."""
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool.submit
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(spark, str(tmp_path / "warehouse"))
