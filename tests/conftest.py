import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from audiolake.session import SESSION_DEFAULTS

DATA_DIR = os.environ.get("TEST_DATA_DIR")

# The service's own tables, registered as DuckDB views by their names.
SERVICE_TABLES = ["clips", "source_audio", "source_datasets", "source_files", "request_files",
                  "manifest_entries", "manifest_history", "stored_files", "progress_events",
                  "audit_lines"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="audiolake-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("audiolake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SERVICE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{name}.parquet')")
    return con


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="audiolake-run-")
