"""Shared Spark session and data source fixtures."""

import pytest

from almanac.session import build_session, get_local_settings
from almanac.sources.schemas import SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    append_file,
    get_sample_source,
    make_session,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        **get_local_settings(8),
        "spark.log.level": "ERROR",
        # The tests run thousands of Spark jobs that are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session(conf) as session:
        yield session


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a session that forces the code paths for large, skewed tables, in a time zone far from UTC."""
    return make_session(
        spark, {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "America/Los_Angeles"}
    )


@pytest.fixture(params=["spark", "as_if_huge"])
def either_route(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample():
    return get_sample_source("sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    return get_sample_source("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write each edge-case table as a folder of three files and return the root path."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        for part in range(3):
            append_file(folder, name, rows[part::3])
    return str(folder)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))
