"""Questions asked of the warehouse table ``country_data``.

The table holds every appended load, so a territory loaded many times counts
many times; that is how the warehouse answers and these jobs keep it. Counts
follow SQL ``COUNT(column)``: a row whose counted column is NULL does not
count, and a NULL flag is neither true nor false. The language questions
split the flat text at every comma without trimming, so only the first listed
language can match a name exactly (later tokens start with a space).

Every job is one aggregation, sort or ranking over the scan; filters and the
few columns each job reads are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.functions.lists import list_length, split_list
from terralens.operators.aggregates import (
    approx_distinct,
    count_by_group,
    count_distinct_values,
    count_non_null,
    profile_duplicates,
    profile_nulls,
    share_by_group,
)
from terralens.operators.ranking import top_k, top_n_per_group, top_values_per_group

WAREHOUSE_COLUMNS = ["startOfWeek", "commonName", "officialName", "independent", "unNumber",
                     "currencyCode", "currencyName", "currencySymbol", "capital", "region",
                     "subregion", "languages", "area", "population", "continents", "idd",
                     "countryId"]


def _lists_language(language: str):
    return F.array_contains(split_list("languages", ","), language)


def english_speaking_count(cd: DataFrame, language: str = "English") -> DataFrame:
    """Rows whose flat language text starts with English (or is split to a token equal to it)."""
    return count_non_null(cd.filter(_lists_language(language)), "officialName", "English_Speakers")


def french_speaking_count(cd: DataFrame, language: str = "French") -> DataFrame:
    """Rows whose flat language text lists French as a whole comma-separated token."""
    return count_non_null(cd.filter(_lists_language(language)), "officialName",
                          "No_French_Speaking_Country")


def multilingual_count(cd: DataFrame) -> DataFrame:
    """Rows whose language text names two or more languages (holds a comma)."""
    return count_non_null(cd.filter(list_length(split_list("languages", ",")) > 1),
                          "officialName", "Multilingual_Countries")


def euro_country_count(cd: DataFrame, currency: str = "Euro") -> DataFrame:
    """Rows whose first listed currency is the euro."""
    return count_non_null(cd.filter(F.col("currencyName") == currency), "officialName", "Euro_Country")


def un_member_count(cd: DataFrame) -> DataFrame:
    """Rows of UN members."""
    return count_non_null(cd.filter(F.col("unNumber") == F.lit(True)), "officialName", "UN_Members")


def non_un_member_count(cd: DataFrame) -> DataFrame:
    """Rows of territories that are not UN members (a NULL flag counts in neither)."""
    return count_non_null(cd.filter(F.col("unNumber") == F.lit(False)), "officialName", "Non_UN_Members")


def non_independent_count(cd: DataFrame) -> DataFrame:
    """Rows of territories that are not independent."""
    return count_non_null(cd.filter(F.col("independent") == F.lit(False)), "officialName",
                          "Non_Independent")


def non_monday_week_count(cd: DataFrame, day: str = "monday") -> DataFrame:
    """Rows whose week does not start on exactly ``monday`` (case and spaces matter)."""
    return count_non_null(cd.filter(F.col("startOfWeek") != day), "officialName", "startOfWeek")


def western_europe_count(cd: DataFrame, subregion: str = "Western Europe") -> DataFrame:
    """Rows in Western Europe, counted by row id."""
    return count_non_null(cd.filter(F.col("subregion") == subregion), "countryId",
                          "countryInWesternEurope")


def continent_group_count(cd: DataFrame) -> DataFrame:
    """Number of distinct continent texts, NULL counting as one."""
    return count_distinct_values(cd, "continents", "n_groups")


def countries_per_continent(cd: DataFrame) -> DataFrame:
    """Named rows per continent text, in continent order (NULL first, byte order)."""
    return count_by_group(cd, ["continents"], "commonName", "No_of_Countries") \
        .orderBy(F.asc_nulls_first("continents"))


def largest_by_area(cd: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest rows by area (NULL last), ties by name."""
    return top_k(cd.select("commonName", "area"),
                 [F.desc_nulls_last("area"), F.asc_nulls_first("commonName")], k)


def smallest_by_area(cd: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` smallest rows by area (NULL first), ties by name."""
    return top_k(cd.select("commonName", "area"),
                 [F.asc_nulls_first("area"), F.asc_nulls_first("commonName")], k)


def largest_per_continent(cd: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` largest rows by area of each continent text, keeping ties."""
    return top_values_per_group(cd.select("continents", "commonName", "area"), ["continents"], "area",
                                F.desc_nulls_last("area"), n)


def least_populous_per_continent(cd: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` least populous rows of each continent text (NULL first), keeping ties and zeros."""
    return top_values_per_group(cd.select("continents", "commonName", "population"), ["continents"], "population",
                                F.asc_nulls_first("population"), n)


def top_currencies_per_region(cd: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` most used currency names of each region; ties cut by currency name."""
    counts = count_by_group(cd.filter(F.col("currencyName").isNotNull()),
                            ["region", "currencyName"], None, "n_countries")
    return top_n_per_group(counts, ["region"],
                           [F.desc("n_countries"), F.asc("currencyName")], n, ties=False)


def region_distribution(cd: DataFrame) -> DataFrame:
    """Rows per region and their percentage of all rows."""
    return share_by_group(cd.select("region"), ["region"], "n_countries", "pct")


def currency_share(cd: DataFrame) -> DataFrame:
    """Rows per first-currency name and their percentage of all rows."""
    return share_by_group(cd.select("currencyName"), ["currencyName"], "n_rows", "pct")


def subregion_counts(cd: DataFrame) -> DataFrame:
    """Rows per (region, subregion) pair."""
    return count_by_group(cd, ["region", "subregion"], None, "n_rows")


def week_start_distribution(cd: DataFrame) -> DataFrame:
    """Rows per start-of-week value, exposing case and space variants."""
    return count_by_group(cd, ["startOfWeek"], None, "n_rows")


def membership_by_region(cd: DataFrame) -> DataFrame:
    """Per region: rows, UN members, non-members and non-independent territories."""
    return cd.groupBy("region").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("unNumber") == F.lit(True)).cast("long").alias("un_members"),
        F.count_if(F.col("unNumber") == F.lit(False)).cast("long").alias("non_members"),
        F.count_if(F.col("independent") == F.lit(False)).cast("long").alias("not_independent"))


def warehouse_profile_nulls(cd: DataFrame) -> DataFrame:
    """NULL count of every column."""
    return profile_nulls(cd, [c for c in WAREHOUSE_COLUMNS if c in cd.columns])


def warehouse_profile_duplicates(cd: DataFrame) -> DataFrame:
    """Rows minus distinct values of every column, NULL counting as a value."""
    return profile_duplicates(cd, [c for c in WAREHOUSE_COLUMNS if c in cd.columns])


def approx_column_distinct(cd: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values of every column (HyperLogLog++)."""
    return approx_distinct(cd, [c for c in WAREHOUSE_COLUMNS if c in cd.columns], rsd)


def distinct_country_rows(cd: DataFrame) -> DataFrame:
    """One row per distinct record (all columns but the row id) with the number of stored copies."""
    keys = [c for c in WAREHOUSE_COLUMNS if c != "countryId"]
    return count_by_group(cd, keys, None, "n_rows")
