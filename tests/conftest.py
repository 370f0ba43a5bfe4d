import os

import pytest

from quillmeter.operators import skew
from quillmeter.scratch import create_scratch_database
from quillmeter.session import get_local_session
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose results that depend on the zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_local_session(3, "6g", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.001")
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request, monkeypatch):
    if request.param == "odd_tables":
        # Run the edge-case rows through the join strategies for data too large to broadcast.
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    return request.getfixturevalue(request.param)


@pytest.fixture
def catalog(spark):
    return create_scratch_database(spark, "test")
