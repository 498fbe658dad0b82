"""Counting, distribution and column-profiling operators.

All of them are single aggregations with map-side partial aggregation, so a
value shared by a third of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralens.functions.lists import half_up_percent


def count_non_null(df: DataFrame, col: str, alias: str) -> DataFrame:
    """``COUNT(col)``: one row, 0 on empty input."""
    return df.agg(F.count(F.col(col)).cast("long").alias(alias))


def count_by_group(df: DataFrame, keys: Sequence[str], col: str | None, alias: str) -> DataFrame:
    """``COUNT(col)`` (or ``COUNT(*)`` when ``col`` is None) per key; NULL keys form one group."""
    measure = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.cast("long").alias(alias))


def count_distinct_values(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Number of distinct values, NULL counting as one value when present."""
    has_null = F.max(F.when(F.col(col).isNull(), 1).otherwise(0))
    return df.agg((F.count_distinct(F.col(col)) + F.coalesce(has_null, F.lit(0)))
                  .cast("long").alias(alias))


def share_by_group(df: DataFrame, keys: Sequence[str], count_alias: str, pct_alias: str,
                   per: Sequence[str] = ()) -> DataFrame:
    """Rows per key and their percentage of all rows (of the ``per`` group), half up to 2 places.

    The total is a scalar subquery when ``per`` is empty, and a window over
    the already aggregated counts of each ``per`` group otherwise.
    """
    counts = df.groupBy(*per, *keys).agg(F.count(F.lit(1)).cast("long").alias(count_alias))
    if per:
        total: Column = F.sum(count_alias).over(Window.partitionBy(*per))
    else:
        total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn(pct_alias, half_up_percent(F.col(count_alias), total))


def _unpivot(wide: DataFrame, ids: Sequence[str], columns: Sequence[str], value_name: str) -> DataFrame:
    out = wide.unpivot(list(ids), list(columns), "column_name", value_name)
    return out


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None,
                  per: Sequence[str] = ()) -> DataFrame:
    """``(column_name, null_count)`` for every column, optionally per ``per`` group.

    One pass computes every count; empty strings are not NULL.
    """
    columns = list(columns or [c for c in df.columns if c not in per])
    aggs = [F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns]
    wide = df.groupBy(*per).agg(*aggs) if per else df.agg(*aggs)
    if not per:
        wide = wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])
    return _unpivot(wide, per, columns, "null_count")


def profile_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, duplicate_count)``: rows minus distinct values, NULL counting as a value."""
    columns = list(columns or df.columns)
    n = F.count(F.lit(1))
    aggs = []
    for c in columns:
        has_null = F.coalesce(F.max(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0))
        aggs.append((n - F.count_distinct(F.col(c)) - has_null).cast("long").alias(c))
    return _unpivot(df.agg(*aggs), [], columns, "duplicate_count")


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """``(column_name, approx_distinct)``: HyperLogLog++ estimate of distinct non-NULL values.

    Each value is hashed to 64 bits and the columns are unpivoted into one
    ``(column_name, hash)`` stream, so a single grouped estimator serves every
    column; map-side partial aggregation ships one sketch per column and task.
    ``rsd`` is the relative standard deviation; 0.01 keeps every estimate well
    inside a 5% error bound.
    """
    columns = list(columns or df.columns)
    hashed = df.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias(c) for c in columns])
    stream = hashed.unpivot([], columns, "column_name", "_hash")
    sketches = stream.groupBy("column_name").agg(
        F.approx_count_distinct("_hash", rsd).cast("long").alias("approx_distinct"))
    # Every column gets a row, also when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(sketches), "column_name", "left") \
        .select("column_name", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))
