import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="accesslens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("accesslens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", root)
        # A zone with a half-hour offset and no daylight saving: results must
        # not depend on the session zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="accesslens-test-run-")


def duck(base_dir: str):
    con = duckdb.connect()
    for table in ("access_lines", "csv_exports", "live_datagrams", "log_sources", "events"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{base_dir}/{table}.parquet'")
    con.execute("SET TimeZone='UTC'")
    return con
