import os

import pytest

from tests.support import odd_tables
from tests.support.records import write_table
from wardbeat import storage
from wardbeat.schemas import TABLE_SCHEMAS
from wardbeat.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with a half-hour offset and DST, since results must be time zone independent."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Input directories for the recorded, small edge-case and empty datasets."""
    dataset_dirs = {"recorded": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")}
    for name, tables in (
        ("odd", odd_tables.build_tables()),
        ("empty", dict.fromkeys(TABLE_SCHEMAS, [])),
    ):
        dataset_dirs[name] = str(tmp_path_factory.mktemp(name))
        for table, rows in tables.items():
            write_table(dataset_dirs[name], table, rows)
    return dataset_dirs


@pytest.fixture(params=["recorded", "odd", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def no_folder_renames(monkeypatch):
    """Simulate an object store by making directory renames fail in the storage layer."""
    original_locate = storage._locate

    class ObjectStore:
        def __init__(self, fs):
            self._system = fs

        def __getattr__(self, name):
            return getattr(self._system, name)

        def rename(self, source, target):
            return self._system.isFile(source) and self._system.rename(source, target)

    def locate_in_store(spark, path):
        fs, location = original_locate(spark, path)
        return ObjectStore(fs), location

    monkeypatch.setattr(storage, "_locate", locate_in_store)
