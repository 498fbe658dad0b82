"""Ranking, top-k and ordered output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int, ties: bool = True) -> DataFrame:
    """Rows ranked at most ``n`` within each group.

    With ``ties`` the SQL ``RANK`` is used, so equal rows share a rank and a
    group can return more than ``n`` rows; otherwise ``ROW_NUMBER``. Spark
    pushes the limit into a per-partition group limit before the shuffle, so
    a huge group sends only its leading rows across the network.
    """
    fn = F.rank() if ties else F.row_number()
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_group_rank", fn.over(w)) \
        .filter(F.col("_group_rank") <= n).drop("_group_rank")


def top_values_per_group(df: DataFrame, keys: Sequence[str], value: str, order: Column, n: int) -> DataFrame:
    """Rows whose ``value`` ranks at most ``n`` within their group (SQL ``RANK``), so all ties are kept.

    Returns what ``top_n_per_group`` does with ties, but tied rows never meet
    in one task: equal rows are merged and counted, the leading values of each
    group are ranked by these counts, and the few that qualify select the rows
    by a semi-join, whose skewed keys adaptive execution can split. Both steps
    start from the merged rows, whose shuffle Spark runs once.
    """
    rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    counts = rows.groupBy(*keys, value).agg(F.sum("_copies").alias("_rows"))
    w = Window.partitionBy(*keys).orderBy(order)
    leading = counts.withColumn("_place", F.row_number().over(w)).filter(F.col("_place") <= n)
    ahead = F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    top = leading.withColumn("_ahead", ahead).filter(F.col("_ahead") < n) \
        .select(*[F.col(c).alias(f"_top_{i}") for i, c in enumerate([*keys, value])])
    same = F.lit(True)
    for i, c in enumerate([*keys, value]):
        same = same & rows[c].eqNullSafe(top[f"_top_{i}"])
    return rows.join(top, same, "left_semi") \
        .select(*df.columns, F.explode(F.sequence(F.lit(1), "_copies"))).drop("col")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-partition top-k."""
    return df.orderBy(*order).limit(k)


def rank_all(df: DataFrame, value: str, name: str = "rank", ranges: int = 1000) -> DataFrame:
    """Add to every row 1 plus the number of rows with a larger ``value``; NULL where the value is.

    Values are cut into ranges of about equal size at approximate percentiles.
    The ranges' sizes, summed from the top, say how many rows lie above each;
    inside a range, distinct values are ranked by their counts.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_rows"))
    cuts = df.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10 * ranges)).scalar()
    placed = counts.withColumn("_cuts", cuts).select(
        "_value", "_rows", F.size(F.filter("_cuts", lambda cut: cut <= F.col("_value"))).alias("_range"))
    above = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = placed.groupBy("_range").agg(F.sum("_rows").alias("_size")) \
        .select("_range", F.coalesce(F.sum("_size").over(above), F.lit(0)).alias("_above"))
    larger = Window.partitionBy("_range").orderBy(F.desc("_value")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = placed.withColumn("_larger", F.coalesce(F.sum("_rows").over(larger), F.lit(0))).join(F.broadcast(offsets), "_range") \
        .select("_value", (F.col("_above") + F.col("_larger") + 1).alias(name))
    return df.join(ranks, F.col(value) == F.col("_value"), "left").drop("_value")
