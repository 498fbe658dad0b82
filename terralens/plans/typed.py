"""Per-run questions answered from the typed country table.

The typed table keeps real lists, so these jobs look at every listed
language, continent, capital and dialling code rather than at the first one
the flat text exposes. Lists are exploded on executors; a country spanning two
continents counts on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.operators.aggregates import share_by_group
from terralens.operators.joins import JOIN_WIDTH
from terralens.operators.ranking import top_values_per_group
from terralens.plans.build import RUN, typed_rows


def _rows(profile: DataFrame, geography: DataFrame, with_ids: bool, join_width: int) -> DataFrame:
    return typed_rows(profile, geography, with_ids=with_ids, join_width=join_width)


def typed_language_counts(profile: DataFrame, geography: DataFrame,
                          join_width: int = JOIN_WIDTH) -> DataFrame:
    """Per run: named countries listing English, French, or more than one language anywhere."""
    t = _rows(profile, geography, False, join_width)
    named = F.col("officialName").isNotNull()
    return t.groupBy(RUN).agg(
        F.count_if(named & F.array_contains("languages", "English")).cast("long").alias("english"),
        F.count_if(named & F.array_contains("languages", "French")).cast("long").alias("french"),
        F.count_if(named & (F.size("languages") > 1)).cast("long").alias("multilingual"))


def typed_countries_per_continent(profile: DataFrame, geography: DataFrame,
                                  join_width: int = JOIN_WIDTH) -> DataFrame:
    """Per run and continent: named countries on it, counting a country on every continent it spans."""
    t = _rows(profile, geography, False, join_width)
    return t.select(RUN, "commonName", F.explode("continents").alias("continent")) \
        .groupBy(RUN, "continent").agg(F.count("commonName").cast("long").alias("n_countries"))


def typed_largest_per_continent(profile: DataFrame, geography: DataFrame, n: int = 2,
                                join_width: int = JOIN_WIDTH) -> DataFrame:
    """Per run and continent: the ``n`` largest countries by whole area, keeping ties."""
    t = _rows(profile, geography, False, join_width)
    spread = t.select(RUN, F.explode("continents").alias("continent"), "commonName", "area")
    return top_values_per_group(spread, [RUN, "continent"], "area", F.desc_nulls_last("area"), n)


def language_country_counts(profile: DataFrame, geography: DataFrame,
                            join_width: int = JOIN_WIDTH) -> DataFrame:
    """Per run and language name: countries listing it (a name listed twice counts once)."""
    t = _rows(profile, geography, False, join_width)
    return t.select(RUN, F.explode(F.array_distinct("languages")).alias("language")) \
        .filter(F.col("language").isNotNull()) \
        .groupBy(RUN, "language").agg(F.count(F.lit(1)).cast("long").alias("n_countries"))


def language_destinations(profile: DataFrame, geography: DataFrame, language: str = "French",
                          join_width: int = JOIN_WIDTH) -> DataFrame:
    """Countries where ``language`` is listed at any position, with region and first currency."""
    t = _rows(profile, geography, True, join_width)
    return t.filter(F.array_contains("languages", language)) \
        .select(RUN, "countryId", "commonName", "region", "subregion", "currencyName")


def dialling_codes(profile: DataFrame, geography: DataFrame,
                   join_width: int = JOIN_WIDTH) -> DataFrame:
    """One row per full dialling code of each country, numbered from 1 in list order."""
    t = _rows(profile, geography, True, join_width)
    return t.select(RUN, "countryId", "commonName", F.posexplode("idd").alias("_i", "code")) \
        .select(RUN, "countryId", "commonName", (F.col("_i") + 1).cast("int").alias("code_no"), "code")


def capital_cities(profile: DataFrame, geography: DataFrame,
                   join_width: int = JOIN_WIDTH) -> DataFrame:
    """One row per capital of each country, numbered from 1 in list order, text kept exactly."""
    t = _rows(profile, geography, True, join_width)
    return t.select(RUN, "countryId", "commonName", F.posexplode("capital").alias("_i", "capital")) \
        .select(RUN, "countryId", "commonName", (F.col("_i") + 1).cast("int").alias("capital_no"),
                "capital")


def multi_continent_countries(profile: DataFrame, geography: DataFrame,
                              join_width: int = JOIN_WIDTH) -> DataFrame:
    """Countries spanning more than one continent, with their continents joined by ', '."""
    t = _rows(profile, geography, True, join_width)
    return t.filter(F.size("continents") > 1).select(
        RUN, "countryId", "commonName", F.size("continents").cast("int").alias("n_continents"),
        F.array_join("continents", ", ").alias("continents"))


def run_region_distribution(profile: DataFrame, geography: DataFrame,
                            join_width: int = JOIN_WIDTH) -> DataFrame:
    """Per run and region: countries and their percentage of the run's countries."""
    t = _rows(profile, geography, False, join_width)
    return share_by_group(t.select(RUN, "region"), ["region"], "n_countries", "pct", per=[RUN])
