import os
from pathlib import Path

import pytest

from cardledger.session import build_session
from cardledger.sources.files import Folder
from cardledger.sources.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import with_failure_injection, write_bank_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        # The suite's many small queries run faster without the optimising JIT compiler.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
    ]
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_jobs():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            Folder, "create_text", with_failure_injection(Folder.create_text)
        )
        yield


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample banks sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_bank(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_bank(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_bank(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory):
    return write_bank_inputs(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory):
    return write_bank_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def location(tmp_path):
    """Return the warehouse path for the current test."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def store(spark, location):
    return Warehouse(spark, location)
