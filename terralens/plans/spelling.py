"""Finding the names that misspelled records were meant to have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralens.functions.names import comparable
from terralens.plans.build import RUN
from terralens.plans.loads import stage
from terralens.plans.runs import GEOGRAPHY, PROFILE, first_landed_names, unmatched_feed_records


def _segments(name: Column, parts: int) -> Column:
    """A name cut into ``parts`` stretches of nearly equal length: (length of the name, number of the stretch, text)."""
    n = F.length(name)
    cuts = [F.floor(n * i / parts).cast("int") for i in range(parts + 1)]
    return F.array(*[F.struct(n.alias("length"), F.lit(i).alias("part"),
                              F.substring(name, cuts[i] + 1, cuts[i + 1] - cuts[i]).alias("text")) for i in range(parts)])


def _stretches_met(name: Column, max_distance: int) -> Column:
    """Every stretch that ``_segments`` may give for a name within ``max_distance`` and that this name holds unchanged.

    The lengths of the two names differ by at most the number of edits. With at
    most ``max_distance`` edits, some stretch ``i`` (from 0) is unchanged, has
    ``i`` edits before it and no more than ``max_distance - i`` after it: the first up
    to whose end there are no more than ``i``. So only shifts that so few edits
    on either side can cause are looked at.
    """
    parts, shifts = max_distance + 1, range(-max_distance, max_distance + 1)
    out = []
    for longer in shifts:
        n = F.length(name) + longer
        for i in range(parts):
            start, end = F.floor(n * i / parts).cast("int"), F.floor(n * (i + 1) / parts).cast("int")
            out += [F.when((n >= 0) & (start + shift >= 0) & (end + shift <= F.length(name)), F.struct(
                n.alias("length"), F.lit(i).alias("part"), F.substring(name, start + shift + 1, end - start).alias("text")))
                for shift in shifts if abs(shift) <= i and abs(shift + longer) <= max_distance - i]
    return F.array_distinct(F.array_compact(F.array(*out)))


def similar_names(left: DataFrame, right: DataFrame, keys: list[str], max_distance: int) -> DataFrame:
    """Pairs of names of equal ``keys`` that at most ``max_distance`` edits tell apart.

    Both sides have the keys and ``name``, without repeats. An edit inserts,
    deletes or replaces one character. Returns the keys, ``name``, ``other`` and
    ``distance``. If a name is cut into one stretch more than there are edits,
    at least one stretch is left unchanged, so only names that share such a
    stretch at a fitting place are compared, and no pair is missed.
    """
    mine = left.select(*keys, "name", F.explode(_stretches_met(F.col("name"), max_distance)).alias("stretch"))
    theirs = right.select(*keys, F.col("name").alias("other"),
                          F.explode(_segments(F.col("name"), max_distance + 1)).alias("stretch"))
    met = mine.join(theirs, [*keys, "stretch"]).select(*keys, "name", "other").distinct()
    return met.withColumn("distance", F.levenshtein("name", "other", max_distance)).filter("distance >= 0")


def suggest_name_matches(profile: DataFrame, geography: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each record that the name join drops, names of the run's other feed that are spelled much alike.

    Case and surplus white space make no difference. ``free`` tells whether no
    record of the dropped record's own feed has the suggested name already.
    Names are compared once per run, however many records carry them. The
    dropped records and the names given are each written down once, as several
    steps read them.
    """
    records = stage(unmatched_feed_records(profile, geography).withColumn("name", comparable("commonName")))
    given = stage(first_landed_names(profile, PROFILE).unionByName(first_landed_names(geography, GEOGRAPHY))
                  .select(RUN, "feed", "commonName").distinct())
    other_feed = F.when(F.col("feed") == PROFILE, GEOGRAPHY).otherwise(PROFILE)
    offered = given.select(RUN, other_feed.alias("feed"), F.col("commonName").alias("suggestion"),
                           comparable("commonName").alias("other")).filter("other IS NOT NULL")
    keys = [RUN, "feed"]
    alike = similar_names(records.filter("name IS NOT NULL").select(*keys, "name").distinct(),
                          offered.select(*keys, F.col("other").alias("name")).distinct(), keys, max_distance)
    taken = given.select(*keys, F.col("commonName").alias("suggestion"), F.lit(False).alias("_free"))
    named = alike.join(offered, [*keys, "other"]).join(taken, [*keys, "suggestion"], "left")
    return records.join(named, [*keys, "name"]).select(
        RUN, "feed", "pos", "commonName", "suggestion", "distance", F.coalesce("_free", F.lit(True)).alias("free"))
