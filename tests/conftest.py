import pytest
from coilyard.session import build_session
from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST, which must not affect the plant's wall-clock timestamps.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def plant(tmp_path_factory) -> str:
    """Return a directory containing every table, with the shared data plus edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("plant"), **build_edge_case_tables())
