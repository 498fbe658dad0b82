"""Per-run quality reports over the decoded feeds.

They show what the name join does to each feed run: records it drops, names
that multiply rows, values carried between records, and NULLs per column.
Records delivered twice count once, as their first landed copy. Counting
reports work on per-(run, name) aggregates, which map-side combining keeps
small even when one name covers a large share of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terralens.operators.joins import JOIN_WIDTH, null_safe_condition, split_join
from terralens.operators.ordered import first_delivery
from terralens.plans.build import (
    FIRST_LANDED,
    RUN,
    flat_columns,
    unnumbered_pairs,
)

PROFILE = "profile"
GEOGRAPHY = "geography"


def first_landed_names(feed: DataFrame, label: str) -> DataFrame:
    """run_id, feed, pos, commonName of each first-landed record of one feed."""
    rows = feed.select(RUN, "pos", "landed_at", "record_id", F.col("name.common").alias("commonName"))
    return first_delivery(rows, [RUN, "pos"], FIRST_LANDED) \
        .select(RUN, F.lit(label).alias("feed"), "pos", "commonName")


def _raw_names(feed: DataFrame) -> DataFrame:
    return feed.select(RUN, "pos", F.col("name.common").alias("commonName"))


def _unmatched_side(records: DataFrame, raw: DataFrame, other: DataFrame,
                    join_width: int) -> DataFrame:
    other_keys = other.select(F.col(RUN).alias("o_run_id"), F.col("commonName").alias("o_name")) \
        .distinct()
    return split_join(records, other_keys, [RUN, "commonName"], ["o_run_id", "o_name"], "left_anti", "pos", join_width,
                      raw)


def unmatched_feed_records(profile: DataFrame, geography: DataFrame,
                           join_width: int = JOIN_WIDTH) -> DataFrame:
    """Records of either feed whose name has no partner in the other feed of the same run."""
    p = first_landed_names(profile, PROFILE)
    g = first_landed_names(geography, GEOGRAPHY)
    return _unmatched_side(p, _raw_names(profile), g, join_width) \
        .unionByName(_unmatched_side(g, _raw_names(geography), p, join_width))


def name_collisions(profile: DataFrame, geography: DataFrame) -> DataFrame:
    """(run, feed, name) carried by two or more records, with their number."""
    names = first_landed_names(profile, PROFILE).unionByName(first_landed_names(geography, GEOGRAPHY))
    return names.groupBy(RUN, "feed", "commonName") \
        .agg(F.count(F.lit(1)).cast("long").alias("n_records")) \
        .filter(F.col("n_records") >= 2)


def _name_counts(feed: DataFrame, label: str, prefix: str) -> DataFrame:
    return first_landed_names(feed, label).groupBy(RUN, "commonName") \
        .agg(F.count(F.lit(1)).alias("n")) \
        .select(F.col(RUN).alias(f"{prefix}run"), F.col("commonName").alias(f"{prefix}name"),
                F.col("n").alias(f"{prefix}n"))


def run_match_summary(profile: DataFrame, geography: DataFrame) -> DataFrame:
    """Per run: records of each feed, join rows, and records the join drops on each side.

    Works on one row per (run, name) and feed, so the join of the two sides
    is a key-to-key join and the row counts are products of key counts.
    """
    p = _name_counts(profile, PROFILE, "p_")
    g = _name_counts(geography, GEOGRAPHY, "g_")
    both = p.join(g, null_safe_condition(p, g, [("p_run", "g_run"), ("p_name", "g_name")]), "full")
    pn = F.coalesce(F.col("p_n"), F.lit(0))
    gn = F.coalesce(F.col("g_n"), F.lit(0))
    return both.groupBy(F.coalesce("p_run", "g_run").alias(RUN)).agg(
        F.sum(pn).cast("long").alias("profile_records"),
        F.sum(gn).cast("long").alias("geography_records"),
        F.sum(pn * gn).cast("long").alias("joined_rows"),
        F.sum(F.when(gn == 0, pn).otherwise(0)).cast("long").alias("profile_unmatched"),
        F.sum(F.when(pn == 0, gn).otherwise(0)).cast("long").alias("geography_unmatched"))


def carried_values_report(profile: DataFrame, geography: DataFrame,
                          join_width: int = JOIN_WIDTH) -> DataFrame:
    """Per run: flat rows, and how many show a currency or language value carried from an earlier record."""
    pairs = unnumbered_pairs(profile, geography, join_width=join_width)
    no_currency = F.col("currency").isNull()
    no_languages = F.col("languageNames").isNull() | (F.size("languageNames") == 0)
    carried_code = F.col("codeSymbol_carried.code")
    return pairs.groupBy(RUN).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(no_currency & carried_code.isNotNull()).cast("long").alias("currency_carried"),
        F.count_if(no_languages & F.col("languageText_carried").isNotNull())
        .cast("long").alias("languages_carried"),
        F.count_if(no_currency & carried_code.isNull()).cast("long").alias("currency_missing"))


def run_null_profile(profile: DataFrame, geography: DataFrame,
                     join_width: int = JOIN_WIDTH) -> DataFrame:
    """Per run and flat-table column: the number of NULL values.

    Every pair gets a ``countryId``, so that column has no NULLs; the pairs
    are therefore counted without the numbering pass.
    """
    pairs = unnumbered_pairs(profile, geography, join_width=join_width)
    flat = pairs.select(*flat_columns(pairs, with_ids=False))
    columns = [c for c in flat.columns if c != RUN]
    wide = flat.groupBy(RUN).agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns],
                                 F.lit(0).cast("long").alias("countryId"))
    return wide.unpivot([RUN], [*columns, "countryId"], "column_name", "null_count")


def approx_distinct_names_per_run(profile: DataFrame, geography: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """Per run and feed: estimated distinct non-NULL display names (HyperLogLog++).

    Repeated deliveries do not change a distinct count, so the raw records
    are read without de-duplication.
    """
    names = _raw_names(profile).withColumn("feed", F.lit(PROFILE)) \
        .unionByName(_raw_names(geography).withColumn("feed", F.lit(GEOGRAPHY)))
    return names.groupBy(RUN, "feed") \
        .agg(F.approx_count_distinct("commonName", rsd).cast("long").alias("approx_names"))


def territory_churn(profile: DataFrame) -> DataFrame:
    """Per run: display names new since the previous run, and names the previous run had but this one lacks.

    Runs are ordered by their first fetch time. Names are compared exactly,
    NULL as a name of its own. Each run's names are first reduced to distinct
    (run, name) keys, so a name repeated many times in a run costs one row.
    Columns: run_id, previous_run_id, commonName, change ('added' or 'removed').
    """
    names = first_landed_names(profile, PROFILE).select(RUN, "commonName").distinct()
    order = profile.groupBy(RUN).agg(F.min("fetched_at").alias("_first_fetch"))
    w = Window.orderBy("_first_fetch", RUN)
    pairs = order.select(RUN, F.lag(RUN).over(w).alias("previous_run_id")) \
        .filter(F.col("previous_run_id").isNotNull())
    current = names.join(pairs, RUN)
    previous = names.select(F.col(RUN).alias("previous_run_id"), F.col("commonName").alias("_prev_name"))
    cond_cur = (current["previous_run_id"] == previous["previous_run_id"]) & \
        current["commonName"].eqNullSafe(previous["_prev_name"])
    added = current.join(previous, cond_cur, "left_anti") \
        .select(RUN, "previous_run_id", "commonName", F.lit("added").alias("change"))
    prev_of = pairs.join(previous, "previous_run_id")
    now = names.select(F.col(RUN).alias("_now_run"), F.col("commonName").alias("_now_name"))
    cond_prev = (prev_of[RUN] == now["_now_run"]) & prev_of["_prev_name"].eqNullSafe(now["_now_name"])
    removed = prev_of.join(now, cond_prev, "left_anti") \
        .select(RUN, "previous_run_id", F.col("_prev_name").alias("commonName"),
                F.lit("removed").alias("change"))
    return added.unionByName(removed)
