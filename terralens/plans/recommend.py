"""Recommending travel destinations from the warehouse table.

A traveller states preferences: a language they speak, regions they like,
the currency they hold, a population band (small emerging markets or large
established ones) and whether only independent countries qualify. Each
distinct territory record of the warehouse (repeated loads collapsed) gets a
score from those preferences; the best ``k`` are the recommendation.

Languages are matched at any position of the language text (split at commas
and trimmed), unlike the warehouse's own language counts, because a traveller
who speaks French is served in a country that lists French second.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terralens.functions.lists import split_list


@dataclass(frozen=True)
class Preferences:
    """What a traveller asks for; every criterion is optional."""

    language: str | None = "English"
    regions: Sequence[str] = field(default_factory=tuple)
    currency: str | None = None
    min_population: int | None = None
    max_population: int | None = None
    independent_only: bool = False


# Points each satisfied preference adds to a destination's score.
LANGUAGE_POINTS = 4
REGION_POINTS = 2
CURRENCY_POINTS = 2
POPULATION_POINTS = 1
INDEPENDENT_POINTS = 1

DESTINATION_COLUMNS = ["commonName", "officialName", "region", "subregion", "languages",
                       "currencyName", "population", "independent", "unNumber"]


def _in_band(prefs: Preferences):
    cond = F.col("population").isNotNull()
    if prefs.min_population is not None:
        cond = cond & (F.col("population") >= prefs.min_population)
    if prefs.max_population is not None:
        cond = cond & (F.col("population") <= prefs.max_population)
    return cond


IDENTITY = ["commonName", "officialName", "region"]


def destinations(cd: DataFrame) -> DataFrame:
    """One row per destination (name, official name, region): its most often loaded record.

    Repeated loads are first counted per record variant (map-side combined),
    then each destination keeps the variant loaded most often, the larger
    population and then the other columns breaking ties.
    """
    variants = cd.groupBy(*DESTINATION_COLUMNS).agg(F.count(F.lit(1)).alias("_loads"))
    rest = [c for c in DESTINATION_COLUMNS if c not in IDENTITY]
    best = F.max_by(F.struct(*rest), F.struct("_loads", "population", *rest)).alias("_v")
    return variants.groupBy(*IDENTITY).agg(best) \
        .select(*IDENTITY, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*DESTINATION_COLUMNS)


def score_destinations(cd: DataFrame, prefs: Preferences) -> DataFrame:
    """Every destination with its ``score`` and the reasons that made it."""
    places = destinations(cd)
    speaks = F.array_contains(split_list("languages", ",", trim=True), prefs.language) \
        if prefs.language else F.lit(False)
    region = F.col("region").isin(list(prefs.regions)) if prefs.regions else F.lit(False)
    currency = (F.col("currencyName") == prefs.currency) if prefs.currency else F.lit(False)
    band = _in_band(prefs) if (prefs.min_population is not None or prefs.max_population is not None) \
        else F.lit(False)
    independent = F.col("independent") == F.lit(True)
    points = (F.when(speaks, LANGUAGE_POINTS).otherwise(0)
              + F.when(region, REGION_POINTS).otherwise(0)
              + F.when(currency, CURRENCY_POINTS).otherwise(0)
              + F.when(band, POPULATION_POINTS).otherwise(0)
              + F.when(independent, INDEPENDENT_POINTS).otherwise(0))
    reasons = F.array_compact(F.array(
        F.when(speaks, F.lit("language")), F.when(region, F.lit("region")),
        F.when(currency, F.lit("currency")), F.when(band, F.lit("population")),
        F.when(independent, F.lit("independent"))))
    scored = places.select(*DESTINATION_COLUMNS, points.cast("int").alias("score"),
                           F.array_join(reasons, ", ").alias("reasons"))
    if prefs.independent_only:
        scored = scored.filter(independent)
    return scored


def destination_ranking(cd: DataFrame, language: str = "French", region: str = "Europe", currency: str = "Euro",
                        min_population: int = 100_000, max_population: int = 10_000_000, independent: bool = True) -> DataFrame:
    """All destinations (common and official name) ranked by how many of five preferences their best record meets.

    Equal scores share a rank. Destinations are counted per score, and the few
    counts give the ranks, so no task sorts all destinations.
    """
    met = [F.array_contains(split_list("languages", ",", trim=True), language), F.col("region") == region,
           F.col("currencyName") == currency, F.col("population").between(min_population, max_population),
           F.col("independent") == independent]
    points = sum((F.coalesce(m.cast("long"), F.lit(0)) for m in met), F.lit(0).cast("long"))
    best = cd.groupBy("commonName", "officialName").agg(F.max(points).alias("score"))
    better = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)  # over six scores at most
    ranks = best.groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("n")).select(
        "_score", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("rank"))
    return best.join(F.broadcast(ranks), F.col("score") == F.col("_score")).drop("_score")


def recommend_destinations(cd: DataFrame, prefs: Preferences = Preferences(), k: int = 10) -> DataFrame:
    """The ``k`` best destinations: score, then population, then name."""
    scored = score_destinations(cd, prefs)
    return scored.orderBy(F.desc("score"), F.desc_nulls_last("population"),
                          F.asc_nulls_last("commonName"), F.asc_nulls_last("officialName")).limit(k)
