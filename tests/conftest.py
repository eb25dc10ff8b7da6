"""Fixtures shared by all tests."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import SparkSession

from tests.odd_dataset import write_edge_case_dataset
from tests.support import dataset_path
from tickloom.plans.index import discover_queries
from tickloom.session import session_settings
from tickloom.sources.stores import FolderStore
from tickloom.sources.topics import FolderTopics
from tickloom.streaming.runner import StreamRun

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="module")
def sweep(spark):
    """Yield a function that returns a query's columns and rows and prefetches upcoming `names`.

    A query on small data leaves most cores idle, so running several at once reduces total runtime.
    """

    def run_query(name, dataset_dir):
        result_df = discover_queries()[name](spark, dataset_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        submit_query = cache(
            lambda name, dataset_dir: pool.submit(run_query, name, dataset_dir)
        )

        def get_result(name, dataset_dir, names):
            upcoming = names[names.index(name) :][: 2 * MAX_CONCURRENT_QUERIES]
            return [submit_query(query_name, dataset_dir) for query_name in upcoming][
                0
            ].result()

        yield get_result


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else dataset_path("sf0.01")


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that nearly every series or graph spans multiple batches."""
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))
