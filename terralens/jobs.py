"""Every job as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as ``<table>.parquet``:
``profile_feed``, ``geography_feed``, ``feed_responses``, ``territory_feed`` and
``country_data``.
Each function reads what it needs and returns a lazy DataFrame, except the
load jobs, which write before they return their report.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from terralens.plans import (
    alternatives,
    build,
    destinations,
    loads,
    percentiles,
    recommend,
    repair,
    runs,
    spelling,
    territories,
    typed,
    warehouse,
)
from terralens.session import checkpoint_root, warehouse_root
from terralens.sources import responses as resp
from terralens.sources import shapes
from terralens.sources.tables import (
    COUNTRY_DATA,
    FEED_RESPONSES,
    GEOGRAPHY_FEED,
    PROFILE_FEED,
    TERRITORY_FEED,
    read_table,
    stream_table,
)
from terralens.streaming import alerts
from terralens.streaming import feeds as stream_feeds
from terralens.streaming import responses as stream_responses


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, PROFILE_FEED), read_table(spark, data_dir, GEOGRAPHY_FEED)


def _warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTRY_DATA)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_RESPONSES)


# Building the country tables from the decoded feeds.

def flatten_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each first-landed profile record as the fourteen profile columns, values carried within its run."""
    return build.flatten_profile(read_table(spark, data_dir, PROFILE_FEED))


def flatten_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each first-landed geography record: name, area, population, continents."""
    return build.flatten_geography(read_table(spark, data_dir, GEOGRAPHY_FEED))


def join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-run profile and geography positions paired on the display name."""
    return build.join_feeds(*_feeds(spark, data_dir))


def build_country_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat 17-column country table of every run, with run_id."""
    return build.build_country_data(*_feeds(spark, data_dir))


def build_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed country table of every run, with real lists and nothing carried."""
    return build.build_countries(*_feeds(spark, data_dir))


# Per-run feed quality.

def unmatched_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of either feed that the name join drops."""
    return runs.unmatched_feed_records(*_feeds(spark, data_dir))


def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For records that the name join drops, names of the other feed at most two edits away."""
    return spelling.suggest_name_matches(*_feeds(spark, data_dir))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names carried by two or more records of a run and feed."""
    return runs.name_collisions(*_feeds(spark, data_dir))


def run_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: records of each feed, join rows, and records dropped on each side."""
    return runs.run_match_summary(*_feeds(spark, data_dir))


def carried_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: flat rows and how many show carried currency or language values."""
    return runs.carried_values_report(*_feeds(spark, data_dir))


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and flat-table column: NULL values."""
    return runs.run_null_profile(*_feeds(spark, data_dir))


def approx_distinct_names_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feed: estimated distinct display names."""
    return runs.approx_distinct_names_per_run(*_feeds(spark, data_dir))


def territory_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: display names added or removed since the previous run."""
    return runs.territory_churn(read_table(spark, data_dir, PROFILE_FEED))


# Territories followed across runs.

def population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population of each territory per run, and its change since the last known figure."""
    return territories.population_trend(read_table(spark, data_dir, TERRITORY_FEED))


def currency_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories whose first currency differs from the one they had before."""
    return territories.currency_switches(read_table(spark, data_dir, TERRITORY_FEED))


def territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dated history of every territory to staging.territory_history; return the table."""
    return territories.territory_history(read_table(spark, data_dir, TERRITORY_FEED))


def link_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile records with the territory key that both their names point to."""
    return territories.link_territories(read_table(spark, data_dir, PROFILE_FEED),
                                        read_table(spark, data_dir, TERRITORY_FEED))


def profile_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked profile records beside the territory version that was valid when they were fetched."""
    return territories.profile_version_check(read_table(spark, data_dir, PROFILE_FEED),
                                             read_table(spark, data_dir, TERRITORY_FEED))


def emerging_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories ranked by yearly population growth, with the start of new independence."""
    return territories.emerging_markets(read_table(spark, data_dir, TERRITORY_FEED))


def size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and area percentiles per run and over all runs so far, from summaries stored in a new table."""
    summaries = percentiles.store_summaries(read_table(spark, data_dir, GEOGRAPHY_FEED),
                                            f"{percentiles.SUMMARY_TABLE}_{uuid.uuid4().hex[:8]}")
    return percentiles.size_percentiles(summaries)


# The destination catalogue.

def _destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return destinations.destinations(*_feeds(spark, data_dir), read_table(spark, data_dir, TERRITORY_FEED))


def destination_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current row per territory to staging.destination_catalogue; return the table."""
    return destinations.destination_catalogue(*_feeds(spark, data_dir), read_table(spark, data_dir, TERRITORY_FEED))


def regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories, population and area of each subregion, each region and the world."""
    return destinations.regional_totals(_destinations(spark, data_dir))


def similar_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every destination, the five most like it by language, region, currency and population."""
    return alternatives.similar_destinations(loads.stage(_destinations(spark, data_dir)))


def language_currency_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages and currencies that at least a hundredth of all destinations have together."""
    return destinations.language_currency_sets(_destinations(spark, data_dir))


def shared_currency_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring territories and the periods in which both used the same currency."""
    versions = territories.territory_versions(read_table(spark, data_dir, TERRITORY_FEED))
    return territories.shared_currency_periods(versions, _destinations(spark, data_dir))


# Per-run questions on the typed table.

def typed_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: countries listing English, French, or several languages anywhere."""
    return typed.typed_language_counts(*_feeds(spark, data_dir))


def typed_countries_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and continent: countries, counted on every continent they span."""
    return typed.typed_countries_per_continent(*_feeds(spark, data_dir))


def typed_largest_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and continent: the two largest countries by area, ties kept."""
    return typed.typed_largest_per_continent(*_feeds(spark, data_dir))


def language_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and language: countries listing it."""
    return typed.language_country_counts(*_feeds(spark, data_dir))


def language_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries listing French at any position, with region and first currency."""
    return typed.language_destinations(*_feeds(spark, data_dir))


def dialling_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per full dialling code of each country."""
    return typed.dialling_codes(*_feeds(spark, data_dir))


def capital_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per capital of each country."""
    return typed.capital_cities(*_feeds(spark, data_dir))


def multi_continent_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries spanning more than one continent."""
    return typed.multi_continent_countries(*_feeds(spark, data_dir))


def run_region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and region: countries and their share of the run."""
    return typed.run_region_distribution(*_feeds(spark, data_dir))


# Raw responses.

def decode_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of the accepted run feeds of the raw responses, in document order.

    Rejected run feeds are written to staging.rejected_run_feeds.
    """
    return loads.decode_and_quarantine(_responses(spark, data_dir))


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run feed: responses, errors, invalid bodies, pages, elements, rejected."""
    return resp.response_health(_responses(spark, data_dir))


def feed_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths and JSON types of the decoded elements, with how many elements have them."""
    return shapes.feed_schema_report(resp.decode_feed_responses(_responses(spark, data_dir)))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded elements lacking a required key, with the missing path."""
    return resp.check_required_fields(resp.decode_feed_responses(_responses(spark, data_dir)))


def parse_profile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded profile elements as typed profile records."""
    return resp.parse_profile_elements(resp.decode_feed_responses(_responses(spark, data_dir)))


def parse_geography_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded geography elements as typed geography records."""
    return resp.parse_geography_elements(resp.decode_feed_responses(_responses(spark, data_dir)))


# Questions asked of the warehouse table.

def english_speaking_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows whose language text lists English first."""
    return warehouse.english_speaking_count(_warehouse(spark, data_dir))


def french_speaking_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows whose language text lists French first."""
    return warehouse.french_speaking_count(_warehouse(spark, data_dir))


def multilingual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows whose language text names two or more languages."""
    return warehouse.multilingual_count(_warehouse(spark, data_dir))


def euro_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows whose first currency is the euro."""
    return warehouse.euro_country_count(_warehouse(spark, data_dir))


def un_member_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows of UN members."""
    return warehouse.un_member_count(_warehouse(spark, data_dir))


def non_un_member_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows of territories that are not UN members."""
    return warehouse.non_un_member_count(_warehouse(spark, data_dir))


def non_independent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows of territories that are not independent."""
    return warehouse.non_independent_count(_warehouse(spark, data_dir))


def non_monday_week_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows whose week does not start on exactly monday."""
    return warehouse.non_monday_week_count(_warehouse(spark, data_dir))


def western_europe_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows in Western Europe, counted by row id."""
    return warehouse.western_europe_count(_warehouse(spark, data_dir))


def continent_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct continent texts of the warehouse."""
    return warehouse.continent_group_count(_warehouse(spark, data_dir))


def countries_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows per continent text, in continent order."""
    return warehouse.countries_per_continent(_warehouse(spark, data_dir))


def largest_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest warehouse rows by area."""
    return warehouse.largest_by_area(_warehouse(spark, data_dir))


def smallest_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five smallest warehouse rows by area."""
    return warehouse.smallest_by_area(_warehouse(spark, data_dir))


def largest_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two largest warehouse rows by area per continent text, ties kept."""
    return warehouse.largest_per_continent(_warehouse(spark, data_dir))


def least_populous_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two least populous warehouse rows per continent text, ties kept."""
    return warehouse.least_populous_per_continent(_warehouse(spark, data_dir))


def top_currencies_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most used currencies of each region."""
    return warehouse.top_currencies_per_region(_warehouse(spark, data_dir))


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows per region and their share."""
    return warehouse.region_distribution(_warehouse(spark, data_dir))


def currency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows per first currency and their share."""
    return warehouse.currency_share(_warehouse(spark, data_dir))


def subregion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows per region and subregion."""
    return warehouse.subregion_counts(_warehouse(spark, data_dir))


def week_start_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows per start-of-week value."""
    return warehouse.week_start_distribution(_warehouse(spark, data_dir))


def membership_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: rows, UN members, non-members, non-independent territories."""
    return warehouse.membership_by_region(_warehouse(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every warehouse column."""
    return warehouse.warehouse_profile_nulls(_warehouse(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat count of every warehouse column."""
    return warehouse.warehouse_profile_duplicates(_warehouse(spark, data_dir))


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every warehouse column."""
    return warehouse.approx_column_distinct(_warehouse(spark, data_dir))


def distinct_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct warehouse record with its number of stored copies."""
    return warehouse.distinct_country_rows(_warehouse(spark, data_dir))


# A traveller who speaks French, likes Europe and Africa, holds euros and
# looks for small independent markets.
SAMPLE_PREFERENCES = recommend.Preferences(language="French", regions=("Europe", "Africa"),
                                           currency="Euro", max_population=5_000_000,
                                           independent_only=True)


def destination_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best destinations for a sample traveller's preferences."""
    return recommend.recommend_destinations(_warehouse(spark, data_dir), SAMPLE_PREFERENCES, k=10)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired warehouse rows to staging.country_data_repaired; return the table."""
    return repair.repair_warehouse(_warehouse(spark, data_dir))


def destination_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All destinations by how many of a French-speaking traveller's preferences they meet."""
    return recommend.destination_ranking(_warehouse(spark, data_dir))


# Loads. They write before returning their report.

def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the flat rows to staging.country_data; report on the rows written."""
    return loads.warehouse_load(*_feeds(spark, data_dir), table=loads.DEFAULT_TABLE)


def replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace staging.country_data_replaced with the flat rows; return the table."""
    return loads.replace_load(*_feeds(spark, data_dir), table="staging.country_data_replaced")


def load_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted runs of the raw responses; report on the rows written."""
    return loads.load_from_responses(_responses(spark, data_dir),
                                     table="staging.country_data_from_responses")


# An in-process database only this Spark process sees; point ``url`` at a
# shared database on a cluster.
RELATIONAL_URL = "jdbc:derby:memory:terralens;create=true"


def relational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat rows to a new relational table; return it read back."""
    table = f"country_data_{uuid.uuid4().hex[:8]}"
    return loads.relational_load(*_feeds(spark, data_dir), url=RELATIONAL_URL, table=table)


# Streams. Each call is a fresh deployment: it gets its own checkpoint and
# output folders, processes everything available, and returns the resulting
# table. Restarting with the same folders resumes where a stopped run left off.

def _stream_folders(spark: SparkSession, name: str) -> dict[str, str]:
    tag = f"{name}-{uuid.uuid4().hex[:8]}"
    return {"checkpoint": f"{checkpoint_root(spark)}/streams/{tag}",
            "target": f"{warehouse_root(spark)}/streams/{tag}/target",
            "landed": f"{warehouse_root(spark)}/streams/{tag}/landed"}


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the profile feed: first delivery and deliveries per run position."""
    f = _stream_folders(spark, "feed_dedup")
    stream_feeds.stream_feed_dedup(stream_table(spark, data_dir, PROFILE_FEED),
                                   f["landed"], f["target"], f["checkpoint"]).awaitTermination()
    return stream_feeds.read_first_deliveries(spark, f["target"])


def stream_current_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the keyed feed into a table with one current row per territory."""
    f = _stream_folders(spark, "current_territories")
    stream_feeds.stream_current_territories(stream_table(spark, data_dir, TERRITORY_FEED),
                                            f["target"], f["checkpoint"]).awaitTermination()
    return stream_feeds.read_current_territories(spark, f["target"])


def stalled_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw responses into alerts for run feeds still incomplete after an hour."""
    f = _stream_folders(spark, "stalled_runs")
    alerts.stream_stalled_runs(stream_table(spark, data_dir, FEED_RESPONSES), f["target"], f["checkpoint"]).awaitTermination()
    return alerts.read_alerts(spark, f["target"])


def stream_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds: records, late records and the largest delay per run and feed."""
    f = _stream_folders(spark, "landing_lag")
    stream_feeds.stream_landing_lag(stream_table(spark, data_dir, PROFILE_FEED),
                                    stream_table(spark, data_dir, GEOGRAPHY_FEED),
                                    f["target"], f["checkpoint"]).awaitTermination()
    return stream_feeds.read_landing_lag(spark, f["target"])


def stream_country_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into the flat country table."""
    f = _stream_folders(spark, "country_build")
    stream_feeds.stream_country_build(stream_table(spark, data_dir, PROFILE_FEED),
                                      stream_table(spark, data_dir, GEOGRAPHY_FEED),
                                      f["landed"], f["target"], f["checkpoint"]).awaitTermination()
    return stream_feeds.read_country_build(spark, f["target"])


def stream_response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw responses into decoded elements."""
    f = _stream_folders(spark, "response_decode")
    stream_responses.stream_response_decode(stream_table(spark, data_dir, FEED_RESPONSES),
                                            f["landed"], f["target"], f["checkpoint"]).awaitTermination()
    return stream_responses.read_decoded(spark, f["target"])


# SQL access.

def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the landed tables and the built tables as temporary views; returns their names.

    Views: ``profile_feed``, ``geography_feed``, ``feed_responses``,
    ``country_data`` (the warehouse table), ``built_country_data`` (the flat
    table built from the feeds, with ``run_id``) and ``countries`` (the typed
    table). Views are lazy: a query reads only what it uses.
    """
    views = {}
    for name in (PROFILE_FEED, GEOGRAPHY_FEED, FEED_RESPONSES, COUNTRY_DATA):
        try:
            views[name] = read_table(spark, data_dir, name)
        except AnalysisException as err:  # a folder may hold only some of the tables
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
    if PROFILE_FEED in views and GEOGRAPHY_FEED in views:
        views["built_country_data"] = build.build_country_data(views[PROFILE_FEED], views[GEOGRAPHY_FEED])
        views["countries"] = build.build_countries(views[PROFILE_FEED], views[GEOGRAPHY_FEED])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
