import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from sitewarden.queries import discover_queries
from sitewarden.schemas import TABLE_SCHEMAS
from sitewarden.session import build_session
from sitewarden.workspace import materialize, get_shared_folder
from tests.awkward_tables import write_edge_case_tables
from tests.support import fill_missing_columns


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    get_shared_folder(session)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return edge_case_dir


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> Path:
    """Parametrize tests over the realistic sample and edge-case data directories."""
    return data_root / "sf0.01" if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def query_results(request, spark, data_dir) -> dict[str, Future]:
    """Run the queries for a module's selected tests concurrently, as each is mostly idle."""

    def run_query(name):
        return materialize(discover_queries()[name](spark, str(data_dir)))

    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.fixture
def result(query_results, name) -> DataFrame:
    """Return the query result for the test's ``name`` parameter after validating its schema."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    df = query_results[name].result()
    assert (
        ", ".join(map(" ".join, df.dtypes))
        == dict(line.split(": ") for line in lines)[name]
    )
    return df


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame with a table's declared schema from partial rows."""
    return lambda name, *rows: spark.createDataFrame(
        fill_missing_columns(name, rows), TABLE_SCHEMAS[name]
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
