import os

import pytest

from paytally.session import build_session
from tests.support.odd_shop import generate_edge_case_tables
from tests.support.tables import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_root(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_root():
    return _data_root("sf0.001")


@pytest.fixture(scope="session")
def shop_root():
    return _data_root("sf0.01")


@pytest.fixture(scope="session")
def large_root():
    return _data_root("sf0.1")


@pytest.fixture(scope="session")
def odd_root(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_root", "odd_root"])
def filled_root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["shop_root", "odd_root", "empty_root"])
def any_root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths by disabling size-based broadcasts and lowering the hot-key threshold to ten rows."""
    large_input_conf = {
        "spark.paytally.hotKeyRows": "10",
        "spark.paytally.smallInputBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_either_scale(request):
    if request.param == "as_if_large":
        request.getfixturevalue(request.param)


@pytest.fixture
def small_blocks(spark):
    """Make Spark split even small files into many input partitions."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        yield
