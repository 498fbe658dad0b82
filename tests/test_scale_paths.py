"""The paths that only matter on large inputs give the same tables on the test data.

Small widths split every run, and every display name in it, into many position
buckets. The results must not change.
"""

import pytest

from terralens.plans import build
from terralens.reference import reference_sql
from terralens.sources.tables import read_table
from tests.helpers import _norm, data_dir, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flat_table_with_small_buckets_and_split_names(spark, scale):
    folder = data_dir(scale)
    profile = read_table(spark, folder, "profile_feed")
    geography = read_table(spark, folder, "geography_feed")
    got = build.build_country_data(profile, geography, width=16, join_width=8)
    _, expected = duck_rows(reference_sql("build_country_data"), folder)
    assert sorted(spark_rows(got), key=repr) == sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
