from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import create_session
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import literal_table
from tests.odd_tables import write_dirty_tables
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = create_session(
        "tablewright-tests", "local[*]", {"spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    return write_dirty_tables(small_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Provide a factory that creates a DataFrame from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def store(spark, tmp_path) -> VersionedStore:
    return VersionedStore(spark, str(tmp_path / "out"))


@pytest.fixture(params=["small", "as if huge"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test twice: with the default config, and with every group and lookup treated as too large for one task."""
    with settings(spark, LARGE_DATA_CONF if request.param == "as if huge" else {}):
        yield
