"""Shared fixtures. A test marked `query(name)` receives that query's output for its `data_dir` as `result`.

On small tables, query time is mostly Spark overhead. Marked tests are therefore ordered last, and their queries run
concurrently in the background while the other tests execute.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from snapledger.queries import get_named_queries
from snapledger.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("query") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Short jobs finish faster without the optimizing JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "snapledger-tests",
        {
            # Allow two attempts per task so tests can inject a failure into the first.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.stream.error.file={scratch_dir}/derby.log",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one that has daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark):
    def run_query(name, input_dir):
        return (
            get_named_queries()[name](spark.newSession(), input_dir)
            .toArrow()
            .to_pylist()
        )

    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        item: pool.submit(
            run_query,
            *marker.args,
            request.getfixturevalue(item.callspec.params["data_dir"]),
        )
        for item in request.session.items
        for marker in item.iter_markers("query")
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, query_runs, data_dir):
    return query_runs[request.node].result()
