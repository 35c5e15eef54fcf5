import os
from pathlib import Path

import pytest

from clinlake import settings
from clinlake.session import build_session
from clinlake.sources.lake import Lake
from tests import awkward
from tests.support import configured, write_inputs


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one whose DST transitions occur at midnight.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("clinlake tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def large_data_plans(spark):
    """Lower the limits so small inputs use the query plans for data too large to broadcast or fit in one task."""
    limits = {
        settings.HOT_KEY_ROWS: 3,
        settings.MAX_MATRIX_ROWS: 5,
        settings.MAX_EDGES_PER_TASK: 4,
        settings.MAX_NAMES_PER_BUCKET: 4,
    }
    limits |= {
        settings.BROADCAST_KEYS: 4,
        settings.TASK_ROWS: 200,
        settings.PLAN_TABLES: 2,
        settings.MAX_SOURCES_PER_BATCH: 3,
    }
    conf = {limit.key: value for limit, value in limits.items()} | {
        "spark.sql.autoBroadcastJoinThreshold": -1
    }
    with configured(spark, conf):
        yield
