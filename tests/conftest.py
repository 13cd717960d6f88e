import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import DataFrameWriter

from stockflow.session import build_session
from stockflow.sources.extracts import Extracts
from stockflow.sources.store import Store
from tests.awkward import write_extracts
from tests.builders import configured, get_query_plan

settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Listing local directories is faster on the driver than in a Spark job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Use a time zone with daylight saving time to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def scattered(spark):
    """Disable AQE coalescing so that small data spans many partitions, as large data would."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def shuffled_joins(spark, scattered):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def salted(monkeypatch):
    """Lower the skew and broadcast thresholds so that joins on small data use salting."""
    monkeypatch.setattr("stockflow.operators.joins.HEAVY_ROWS", 4)
    monkeypatch.setattr("stockflow.operators.joins.BROADCAST_ROWS", 2)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every subsequent ``parquet`` or ``saveAsTable`` write."""
    plans = []

    def with_plan_capture(write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(get_query_plan(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), seed=1, rows=0)


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_folder(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("scattered")
        request.getfixturevalue("salted")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def sample(spark, sample_folder) -> Extracts:
    return Extracts(spark, sample_folder)


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder) -> Extracts:
    return Extracts(spark, awkward_folder)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
