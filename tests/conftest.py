import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_captures
from tests.odd_market import generate_edge_case_market

# For small local tests, on-heap state and rename-based checkpoints start up much faster than the defaults.
LIGHTWEIGHT_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession, deliberately far from UTC to catch results that depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4,2]")
        .appName("crosstick-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config(map=LIGHTWEIGHT_STREAMING_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Edge-case captures: a few minutes of dense data with ties, boundary values, duplicates and malformed records."""
    return write_captures(tmp_path_factory.mktemp("odd"), **generate_edge_case_market())


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, sample_dir) -> str:
    """The sample tables with the edge-case rows appended."""
    return write_captures(
        tmp_path_factory.mktemp("mixed"),
        on_top_of=sample_dir,
        **generate_edge_case_market()
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
