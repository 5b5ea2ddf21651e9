import os
from pathlib import Path

import pytest

from tests.support import make_input_dfs
from vouchline import Tables
from vouchline.plans.store import ProgramStore
from vouchline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time to expose time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.driver.memory": "2g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> ProgramStore:
    return ProgramStore(spark, tmp_path / "store")


@pytest.fixture
def source(spark):
    """Return a factory that builds input DataFrames from lists of rows."""
    return lambda **rows_by_table: make_input_dfs(spark, **rows_by_table)


@pytest.fixture
def tables(spark, source):
    return lambda **rows_by_table: Tables(spark, source(**rows_by_table))


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
