"""Shared fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from leadloom.session import build_session
from tests import odd_tables
from tests.helpers import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a half-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    return build_session(local_cores=4, options=options)


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a dataset with a few hundred visitors."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a dataset with a few thousand visitors and enough leads for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to a handwritten dataset in which nearly every row is an edge case."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def folder(request) -> str:
    """Path to one of the datasets above, selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        capsys.readouterr()
        with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain
