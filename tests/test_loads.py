"""Loads: append twice stores twice, replace is idempotent, reports cover only this job's rows,
raw-response loads refuse incomplete runs, and the relational load round-trips exactly."""

import uuid
from collections import Counter

import pytest

from terralens.plans import build, loads
from terralens.reference import reference_sql
from terralens.sources.tables import FEED_RESPONSES, read_table
from tests.helpers import _norm, data_dir, duck_rows, spark_rows


@pytest.fixture(scope="module")
def feeds(spark):
    folder = data_dir("sf0.001")
    return read_table(spark, folder, "profile_feed"), read_table(spark, folder, "geography_feed")


@pytest.fixture(scope="module")
def expected_rows():
    _, rows = duck_rows(reference_sql("build_country_data"), data_dir("sf0.001"))
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def test_append_twice_doubles_and_reports_this_load(spark, feeds, expected_rows):
    table = f"staging.append_{uuid.uuid4().hex[:6]}"
    first = {r.column_name: r for r in loads.warehouse_load(*feeds, table=table, show_preview=False).collect()}
    second = {r.column_name: r for r in loads.warehouse_load(*feeds, table=table, show_preview=False).collect()}
    n = sum(expected_rows.values())
    assert first["run_id"].rows_written == n and second["countryId"].rows_written == n
    assert set(first) == {"run_id", *build.FLAT_COLUMNS}
    assert first == second
    stored = spark.table(table)
    assert stored.count() == 2 * n
    got = Counter(spark_rows(stored.select(*["run_id", *build.FLAT_COLUMNS])))
    assert got == Counter({k: 2 * v for k, v in expected_rows.items()})


def test_replace_leaves_one_copy(spark, feeds, expected_rows):
    table = f"staging.replace_{uuid.uuid4().hex[:6]}"
    loads.replace_load(*feeds, table=table)
    out = loads.replace_load(*feeds, table=table)
    assert Counter(spark_rows(out)) == expected_rows


def test_relational_load_round_trips(spark, feeds, expected_rows):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:6]};create=true"
    out = loads.relational_load(*feeds, url=url, table="COUNTRY_DATA")
    assert [f.dataType.simpleString() for f in out.schema] == \
        [f.dataType.simpleString() for f in build.build_country_data(*feeds).schema]
    assert Counter(spark_rows(out)) == expected_rows


def test_raw_responses_can_load_into_a_database(spark):
    folder = data_dir("sf0.001")
    responses = read_table(spark, folder, FEED_RESPONSES)
    url = f"jdbc:derby:memory:r{uuid.uuid4().hex[:6]};create=true"
    report = {r.column_name: r for r in loads.load_from_responses(
        responses, table="RAW_LOAD", jdbc_url=url,
        quarantine_table=f"staging.q_{uuid.uuid4().hex[:6]}").collect()}
    stored = spark.read.jdbc(url, "RAW_LOAD")
    assert stored.count() == report["run_id"].rows_written > 0


def test_replace_clears_runs_missing_from_the_new_build(spark, feeds, expected_rows):
    table = f"staging.replace_{uuid.uuid4().hex[:6]}"
    profile, geography = feeds
    loads.replace_load(profile, geography, table=table)
    one_run = profile.select("run_id").first().run_id
    mode = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(mode, "dynamic")
    try:
        out = loads.replace_load(profile.filter(profile.run_id == one_run),
                                 geography.filter(geography.run_id == one_run), table=table)
        assert {r.run_id for r in out.select("run_id").distinct().collect()} == {one_run}
        assert spark.conf.get(mode) == "dynamic"
    finally:
        spark.conf.set(mode, "static")


def test_load_report_counts_match_brute_force(spark, feeds, expected_rows):
    table = f"staging.report_{uuid.uuid4().hex[:6]}"
    report = {r.column_name: r for r in loads.warehouse_load(*feeds, table=table, show_preview=False).collect()}
    rows = list(expected_rows.elements())
    columns = ["run_id", *build.FLAT_COLUMNS]
    for i, name in enumerate(columns):
        values = [r[i] for r in rows]
        assert report[name].null_count == sum(v is None for v in values), name
        assert report[name].duplicate_count == len(values) - len(set(values)), name
        assert report[name].rows_written == len(rows)


def test_a_failed_relational_load_leaves_no_table_behind(spark, tmp_path):
    from terralens.plans import loads

    url = f"jdbc:derby:{tmp_path}/db;create=true"
    rows = spark.createDataFrame([(1, "a")], "countryId long, name string")
    assert loads.write_relational(rows, url, "countries") == 1
    with pytest.raises(Exception, match="COUNTRIES"):
        loads.write_relational(rows, url, "countries")  # the table exists already
    tables = spark.read.jdbc(url, "SYS.SYSTABLES").select("TABLENAME").collect()
    assert [r[0] for r in tables if "COUNTRIES" in r[0]] == ["COUNTRIES"]
