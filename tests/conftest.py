import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meadowgrid.folders import Folder
from meadowgrid.session import get_local_session
from tests.made_up import make_edge_case_tables, make_invalid_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_local_session()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("barren"), make_invalid_tables(), files=1
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session options for one test and restore them afterwards."""
    original_values = {}

    def set_option(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def _started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started_cases) -> Callable:
    """Provide a helper that runs ``func(**params)`` concurrently for a test's cases and returns this case's result.

    Small Spark queries spend most of their time waiting, so a thread pool makes the suite several times faster.
    """
    pool, futures = _started_cases

    def run_concurrently(func: Callable):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(func, **item.callspec.params)
        return futures[request.node.nodeid].result()

    return run_concurrently
