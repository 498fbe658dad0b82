"""Every job runs on empty tables: counts are 0, reports list every column, nothing fails."""

import inspect
import os

import pyarrow.parquet as pq
import pytest

from terralens import jobs
from tests.helpers import data_dir

TABLES = ["profile_feed", "geography_feed", "feed_responses", "country_data", "territory_feed"]
ALL_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "register_views")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{t}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", ALL_JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name.endswith("_count"):
        assert [tuple(r) for r in rows] == [(0,)]
    elif name in ("profile_nulls", "profile_duplicates", "approx_column_distinct"):
        assert len(rows) == 17 and all(r[1] == 0 for r in rows)
    elif name in ("warehouse_load", "load_from_responses"):
        assert all(r.rows_written == 0 and r.null_count == 0 and r.duplicate_count == 0 for r in rows)
    else:
        assert rows == []
