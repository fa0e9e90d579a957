from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.java_gateway import ensure_callback_server_started

from footfall.session import build_session
from tests import made_up_exports
from tests.support import StreamHarness

# Each example runs a Spark job, so property-based tests use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset and DST exposes any calculation that is not done in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster with small memory pages and the parallel garbage collector.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("footfall-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def no_outside_services():
    """Unset environment variables that could point jobs at a real broker, database or data lake."""
    with pytest.MonkeyPatch.context() as patch:
        for name in (
            "KAFKA_BOOTSTRAP_SERVERS",
            "DB_URL",
            "DB_NAME",
            "LAKE_PATH",
            "FOOTFALL_HOME",
        ):
            patch.delenv(name, raising=False)
        yield


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return made_up_exports.write(
        tmp_path_factory.mktemp("odd"), made_up_exports.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up_exports.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def unusable_data(tmp_path_factory) -> str:
    return made_up_exports.write(
        tmp_path_factory.mktemp("unusable"), made_up_exports.generate_invalid_tables()
    )


@pytest.fixture(params=["sample_data", "odd_data", "empty_data", "unusable_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_job(spark, sample_data, odd_data, empty_data, unusable_data):
    """Provide a function that returns a job's result for one of the four datasets as an Arrow table.

    Spark scheduling overhead dominates on data this small, so each job runs on all four datasets concurrently.
    """
    sessions = {
        path: spark.newSession()
        for path in (sample_data, odd_data, empty_data, unusable_data)
    }
    # PySpark starts the `foreachBatch` callback server lazily, and that initialisation is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)

    def run(job, path):
        return job(sessions[path], path).toArrow()

    @cache
    def run_on_all_datasets(job):
        with ThreadPoolExecutor() as pool:
            return {path: pool.submit(run, job, path) for path in sessions}

    return lambda job, path: run_on_all_datasets(job)[path].result()


@pytest.fixture
def feed(spark, tmp_path):
    yield StreamHarness(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()
