"""Every job with reference SQL returns exactly the rows the SQL states.

Runs on the smallest scale and on the copy with NULLs, repeated rows and
repeated keys. JSON elements are compared as parsed JSON with key order kept.
"""

import json

import pytest

from terralens import jobs
from terralens.reference import reference_sql, reference_sql_names
from tests.helpers import _norm, data_dir, duck_rows, duck_types, spark_rows

ORDERED = {"countries_per_continent", "largest_by_area", "smallest_by_area"}
APPROXIMATE = {"exact_column_distinct": "approx_column_distinct",
               "exact_distinct_names_per_run": "approx_distinct_names_per_run"}


def _json_norm(rows, cols):
    if "element" not in cols:
        return rows
    i = cols.index("element")
    return [tuple(json.dumps(json.loads(v, object_pairs_hook=list)) if j == i and v is not None else v
                  for j, v in enumerate(r)) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in APPROXIMATE])
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(reference_sql(name), folder)
    assert df.columns == cols
    for field, want in zip(df.schema.fields, duck_types(reference_sql(name), folder)):
        assert want is None or field.dataType.simpleString() == want, (field.name, want)
    got = _json_norm(spark_rows(df), cols)
    exp = _json_norm([tuple(_norm(x) for x in r) for r in expected], cols)
    if name in ORDERED:
        assert got == exp
    else:
        assert sorted(got, key=repr) == sorted(exp, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("exact_name", sorted(APPROXIMATE))
def test_approximate_distinct_within_five_percent(spark, exact_name, scale):
    folder = data_dir(scale)
    name = APPROXIMATE[exact_name]
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(reference_sql(exact_name), folder)
    assert df.columns == cols
    exact = {tuple(r[:-1]): r[-1] for r in expected}
    got = {tuple(r[:-1]): r[-1] for r in spark_rows(df)}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
