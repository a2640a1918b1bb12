import os

import pytest

from tests import awkward
from wardwave.session import local_session, settings
from wardwave.sources import files
from wardwave.sources.database import JDBC_CONF_PREFIX


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with an unusual time zone and an ASCII default charset, as results must not depend on either."""
    session = local_session(
        cores=4,
        memory="4g",
        extra={
            "spark.driver.defaultJavaOptions": "-Dfile.encoding=US-ASCII",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def database(spark, tmp_path):
    """Configure an in-memory Derby database, which is embedded in the driver JVM and opens no port."""
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    with settings(
        spark,
        {f"{JDBC_CONF_PREFIX}url": f"jdbc:derby:memory:{tmp_path.name};create=true"},
    ):
        yield


@pytest.fixture
def restart(monkeypatch):
    """Return a callable that simulates a process restart, so all existing files appear to belong to another run."""
    return lambda: monkeypatch.setattr(files, "THIS_RUN", files.Run())


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def ward_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_data_dir(tmp_path_factory.mktemp("empty"), {})
