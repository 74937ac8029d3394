import os
from pathlib import Path

import pytest

from duebook.session import build_session
from tests import sample_tables
from tests.support import settings, write_tables

# Thousands of small queries generate enough code to fill the JVM's default code cache.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **sample_tables.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in sample_tables.EDGE_CASE_ROWS}
    )


@pytest.fixture
def as_on_a_cluster(spark):
    """Force the large-data code paths by disabling automatic broadcast joins and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def any_data(request) -> str:
    """Parametrise over generated tables (on the large-data code paths), hand-written edge cases and empty tables."""
    if request.param == "medium_data":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)
