"""Shared pytest fixtures: a session-scoped SparkSession and source data directories."""

import pytest

from marketlens.plans.build import build_warehouse
from marketlens.session import session_builder
from tests.builders import messy_marketplace, write_source_folder
from tests.support import get_sample_data_path

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("marketlens-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # Tests run many short queries, so the optimising JIT compiler would only compete for CPU.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use neither UTC nor the business time zone, to expose reliance on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory):
    return write_source_folder(tmp_path_factory.mktemp("messy"), **messy_marketplace())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_source_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def messy_warehouse(spark, messy, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, messy, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def any_source(request):
    """Parametrize a test over the sample, messy and empty source directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def source_with(spark, tmp_path_factory):
    """Return a factory that writes the given tables to a temporary source directory."""
    return lambda **tables: write_source_folder(
        tmp_path_factory.mktemp("source"), **tables
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
