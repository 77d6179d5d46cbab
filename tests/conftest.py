"""Shared pytest fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from siloweave.operators import joins
from siloweave.session import build_session
from siloweave.sinks.warehouse import FolderWarehouse
from siloweave.sources.fleet import FolderFleet
from tests.datasets import make_edge_case_tables, write_exports
from tests.installations import FakeInstallations

pytest.register_assert_rewrite("tests.comparison")

# Test data is tiny, so JVM startup and compilation dominate the run time.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"
    f" -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={os.devnull}"
)


@pytest.fixture(scope="session")
def spark():
    """A local SparkSession in a time zone with DST. No result may depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the medium-sized sample exports."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small edge-case exports with nulls, duplicates, boundary timestamps and unusual strings."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to exports with no rows."""
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample exports."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark settings, and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(session_settings, monkeypatch):
    """Force large-scale code paths on small data: disable auto-broadcast joins and trigger key salting."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 6)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def sites(tmp_path) -> FakeInstallations:
    """Fake sources for the master catalogue and three installations."""
    return FakeInstallations(tmp_path / "sites", [0, 1, 2, 3])


@pytest.fixture
def fleet(spark, sites) -> FolderFleet:
    """A ``FolderFleet`` backed by the ``sites`` fixture."""
    return FolderFleet(spark, str(sites.root))


@pytest.fixture
def warehouse(spark, tmp_path) -> FolderWarehouse:
    """An empty warehouse."""
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))
