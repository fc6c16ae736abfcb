"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import duckdb
import pytest

from tests import odd_tables
from tests.support import TableFolder
from understory import limits, plans
from understory.session import build_session
from understory.sources.tables import SCHEMAS


def pytest_addoption(parser):
    parser.addoption("--tables", help="test the jobs on this folder of tables instead")
    parser.addoption(
        "--as-if-huge", action="store_true", help="use the large-table plans only"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return ``--tables`` if set, else a directory of the smallest sample tables plus edge cases."""
    if custom_dir := request.config.getoption("--tables", None):
        return custom_dir
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_tables.write(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def data(data_dir):
    return TableFolder(data_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        yield connection


@pytest.fixture
def run_job(spark, data_dir):
    """Run a job by name and return its rows as dictionaries."""
    return (
        lambda name, *output: plans.get_jobs()[name](spark, data_dir, *output)
        .toArrow()
        .to_pylist()
    )


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that a few hundred rows trigger the large-table plans."""
    overrides = {
        "BROADCAST_ROWS": 30,
        "INLINE_VALUES": 0,
        "MIN_TASK_ROWS": 60,
        "MAX_TASK_ROWS": 150,
        "MERGED_ROWS": 100,
        "FIRST_WAVE_ROWS": 40,
        "MIN_TILE_ROWS": 50,
        "HOT_KEY_ROWS": 30,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(limits, name, value)


@pytest.fixture(autouse=True)
def requested_size(request):
    if request.config.getoption("--as-if-huge", False):
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with both the small-table and the large-table plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
