"""Null-safe equi-joins that stay balanced when one key holds a large share of rows.

A display name can cover a third of a feed. A plain shuffle join sends all of
that key's rows to one task. ``split_join`` divides every key's left rows by
their position, so a key spreads over as many tasks as its rows need, and
copies the right side's rows to just those parts. No key is singled out, and
the result is the same as the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions of a key's left rows that one task joins.
JOIN_WIDTH = 1 << 16


def null_safe_condition(left: DataFrame, right: DataFrame,
                        pairs: Sequence[tuple[str, str]]) -> Column:
    """``left.a <=> right.b AND ...`` for each (a, b) pair: NULL matches NULL."""
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def split_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
               how: str = "inner", position: str = "pos", width: int = JOIN_WIDTH,
               positions: DataFrame | None = None) -> DataFrame:
    """Null-safe equi-join of ``left`` and ``right`` that splits each left key by ``position``.

    ``how`` is one of inner, left, left_semi, left_anti: joins in which every
    left row meets each matching right row exactly once, through its own part.
    ``positions`` may be any cheap projection that holds the keys and positions
    of all left rows, such as the raw scan before de-duplication; ``left`` is
    used when it is omitted. Parts without left rows do no harm. Column names of
    the two sides must not overlap.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"split_join does not support how={how!r}")
    part = F.floor(F.col(position) / F.lit(width))
    names = [f"_key_{i}" for i in range(len(left_keys))]
    parts = (left if positions is None else positions).select(
        *[F.col(k).alias(n) for k, n in zip(left_keys, names)], part.alias("_rpart")).distinct()
    copies = right.join(parts, null_safe_condition(right, parts, list(zip(right_keys, names)))) \
        .select(*[right[c] for c in right.columns], "_rpart")
    rows = left.withColumn("_lpart", part)
    cond = null_safe_condition(rows, copies, list(zip(left_keys, right_keys))) & rows["_lpart"].eqNullSafe(copies["_rpart"])
    return rows.join(copies, cond, how).drop("_lpart", "_rpart")


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
               value: str) -> DataFrame:
    """Add to every left row the ``value`` of the latest right row of its key that is not later; NULL if there is none.

    Rows of equal key and time ask the same question, so it is answered once
    per distinct pair: questions and right rows are ordered together, and each
    question takes the last value before it. However many left rows a key has,
    no task orders more than its distinct times. Among right rows of one time,
    the largest value counts. Keys and times are matched when not NULL.
    """
    asked = left.select(*keys, F.col(left_time).alias("_time")).distinct()
    known = right.select(*keys, F.col(right_time).alias("_time"), F.col(value).alias("_value")) \
        .groupBy(*keys, "_time").agg(F.max("_value").alias("_value"))
    so_far = Window.partitionBy(*keys).orderBy("_time", F.col("_asked")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True) \
        .withColumn(value, F.last("_value", ignorenulls=True).over(so_far)).filter("_asked").drop("_asked", "_value")
    return left.join(answers.withColumnRenamed("_time", left_time), [*keys, left_time], "left")
