import os

import pytest

from millrace.session import build_session, temporary_settings
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with cross joins disabled and a non-UTC time zone to catch time zone dependence."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("millrace-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["small_data", "large_data"])
def any_scale(request, spark):
    """Yield the session with default settings, then with low size thresholds to exercise large-data code paths."""
    with temporary_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large_data" else {}
    ):
        yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def pytest_make_parametrize_id(argname):
    return "sql" if argname == "statement" else None
