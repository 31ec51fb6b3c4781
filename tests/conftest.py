import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from sigmatide.runtime import build_session
from tests.awkward_market import write_edge_case_market
from tests.support import to_pandas


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Path to a dataset of about 20 tickers with 18 months of realistic price bars."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_market() -> str:
    """Path to a dataset of about 200 tickers."""
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    """Path to a small market dataset built from edge cases."""
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_market", "awkward_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


class Results:
    """Run jobs with default settings, caching the pandas result per job and dataset for the test session."""

    def __init__(self, spark):
        self.spark = spark
        self.pool = ThreadPoolExecutor(4)
        self.runs = {}

    def start(self, job, data_dir: str) -> Future:
        if (job, data_dir) not in self.runs:
            self.runs[job, data_dir] = self.pool.submit(
                lambda: to_pandas(job(self.spark, data_dir))
            )
        return self.runs[job, data_dir]

    def __call__(self, job, data_dir: str):
        return self.start(job, data_dir).result().copy()


@pytest.fixture(scope="session")
def run(spark):
    results = Results(spark)
    yield results
    results.pool.shutdown(cancel_futures=True)


@pytest.fixture
def run_ahead(request, run):
    """Like ``run``, but submit the ``job`` of every parametrized case up front, as small jobs leave most cores idle."""

    def run_with_prefetch(job, data_dir: str):
        for item in request.session.items:
            if item.function is request.function:
                run.start(item.callspec.params["job"], data_dir)
        return run(job, data_dir)

    return run_with_prefetch


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_query_plan
