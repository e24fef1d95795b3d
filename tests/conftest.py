import os
from pathlib import Path

import pytest

from tapewatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Disable AQE coalescing so that small inputs still exercise the code for groups that span partitions.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # A zone with daylight saving time and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Local renames are already atomic. The default Hadoop-based manager spawns several processes per rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("tapewatch-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds the generated data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
