"""Plan shape: filters and columns reach the scan, rankings use group limits and top-k,
and no job runs Python per row or pairs rows without a key."""

import contextlib
import io
import re

import pytest

from terralens import jobs
from tests.helpers import data_dir

BATCH_JOBS = [
    "flatten_profile", "flatten_geography", "join_feeds", "build_country_data", "build_countries",
    "unmatched_feed_records", "name_collisions", "run_match_summary", "carried_values_report",
    "run_null_profile", "approx_distinct_names_per_run", "typed_language_counts",
    "typed_countries_per_continent", "typed_largest_per_continent", "language_country_counts",
    "language_destinations", "dialling_codes", "capital_cities", "multi_continent_countries",
    "run_region_distribution", "decode_feed_responses", "response_health", "check_required_fields",
    "parse_profile_responses", "parse_geography_responses", "english_speaking_count",
    "euro_country_count", "countries_per_continent", "largest_by_area", "largest_per_continent",
    "least_populous_per_continent", "top_currencies_per_region", "region_distribution",
    "currency_share", "profile_nulls", "profile_duplicates", "approx_column_distinct",
    "distinct_country_rows", "destination_recommender",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_and_no_keyless_pairs(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_filter_and_columns_reach_the_scan(spark):
    text = plan(jobs.euro_country_count(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(currencyName), EqualTo(currencyName,Euro)]" in text
    assert "ReadSchema: struct<officialName:string,currencyName:string>" in text


def test_rank_limit_runs_before_the_shuffle(spark):
    text = plan(jobs.largest_per_continent(spark, data_dir("sf0.001")))
    assert text.count("WindowGroupLimit") >= 2


def test_top_k_without_full_sort(spark):
    assert "TakeOrderedAndProject" in plan(jobs.largest_by_area(spark, data_dir("sf0.001")))


def test_name_join_reads_name_positions_from_a_narrow_scan_and_limits_nothing(spark):
    text = plan(jobs.build_country_data(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<run_id:bigint,pos:bigint,name:struct<common:string>>" in text
    assert "TakeOrderedAndProject" not in text and "GlobalLimit" not in text


@pytest.mark.parametrize("name", ["build_country_data", "build_countries"])
def test_numbered_builds_shuffle_whole_records_once(spark, name):
    assert whole_record_shuffles(getattr(jobs, name)(spark, data_dir("sf0.001"))) == 1


@pytest.mark.parametrize("name", ["build_country_data", "build_countries"])
def test_numbered_builds_share_the_shuffles_of_names(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Profile records: whole, their names, and where names occur. Geography records: once.
    assert final.count("FileScan parquet") == 4


def whole_record_shuffles(df) -> int:
    """Shuffles whose rows hold more of a profile record than its name and its carried values."""
    rows = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan(df))
    return sum("startOfWeek#" in columns or "record#" in columns for columns in rows)


def test_views_answer_sql(spark, tmp_path):
    names = jobs.register_views(spark, data_dir("sf0.001"))
    assert {"profile_feed", "country_data", "built_country_data", "countries"} <= set(names)
    n = spark.sql("SELECT count(*) FROM built_country_data").first()[0]
    assert n == jobs.build_country_data(spark, data_dir("sf0.001")).count()
    assert jobs.register_views(spark, str(tmp_path)) == []
