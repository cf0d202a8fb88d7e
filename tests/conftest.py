import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cloud_estate.session import build_session
from cloud_estate.sources.folders import Folder
from tests.awkward import EdgeCaseEstateGenerator
from tests.support import add_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cloud-estate-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseEstateGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_tables, tmp_path_factory) -> str:
    return add_files(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a context manager that crashes a job between writing and publishing a commit."""

    def raise_interrupted(*_):
        raise InterruptedError("stopped for the test")

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "rename", raise_interrupted)
            yield

    return simulate_crash
