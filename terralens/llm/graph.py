"""Connected components of a link table, computed by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: columns ``id`` and ``component_id``.

    ``links`` has two long columns ``a`` and ``b``, in any direction, repeats
    allowed. Nulls and links of an id to itself are ignored; ids without a
    link do not appear in the result.

    Alternating star contraction: each round hangs the larger neighbours of an
    id, then its smaller ones, below the smallest id it knows. Rounds grow with
    the logarithm of the longest chain. A hub's links are only ever reduced to
    a minimum and joined, never gathered, and each round is written to the
    shared folder.
    """
    edges = staged(links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = staged(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    lower = edges.join(least, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return lower.union(least.select("hi", F.col("m").alias("lo"))).distinct()
