"""Every job over tables that have their columns but no rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from audiolake import jobs

from .conftest import SERVICE_TABLES
from .test_odd_tables import KEYS

# Jobs that report one row even when nothing is stored.
ONE_ROW = {"storage_usage": 1, "space_freed": 1}


@pytest.fixture(scope="module")
def empty_root(data_root):
    root = tempfile.mkdtemp(prefix="audiolake-empty-")
    for name in SERVICE_TABLES:
        schema = pq.read_schema(f"{data_root}/{name}.parquet")
        pq.write_table(schema.empty_table(), os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", sorted({*KEYS, "space_freed", "empty_extractions",
                                         "transcode_audio", "batch_sync"}))
def test_job_on_empty_tables(spark, empty_root, name):
    assert getattr(jobs, name)(spark, empty_root).count() == ONE_ROW.get(name, 0)
