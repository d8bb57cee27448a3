"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from forecourt.session import build_session
from forecourt.sources.inputs import InputTables
from forecourt.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC that observes DST to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            # Tests run many short jobs, for which the optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Query plans repeat across tests, so cache generated code and share it across sessions.
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _LazyDataDirs(dict):
    """Resolves the sample data path lazily, so tests on synthetic data can run without it."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"], {"sample": "sf0.01"}[name]))


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the sample, synthetic edge-case and empty datasets."""
    tables = awkward.tables(seed=7)
    return _LazyDataDirs(
        awkward=awkward.write(tables, tmp_path_factory.mktemp("awkward")),
        empty=awkward.write(
            {name: [] for name in tables}, tmp_path_factory.mktemp("empty")
        ),
    )


@pytest.fixture(scope="session")
def sample(spark, folders) -> InputTables:
    return InputTables(spark, folders["sample"])


@pytest.fixture(scope="session")
def awkward_inputs(spark, folders) -> InputTables:
    return InputTables(spark, folders["awkward"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
