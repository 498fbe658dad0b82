"""Order-dependent operators that stay parallel inside one huge group.

A window ordered over a whole group (say, every record of one feed run) sends
that group to a single task. The operators here split the order column into
fixed-width buckets instead: each bucket is handled by its own task, and only a
one-row summary per bucket goes through a small second window that turns the
summaries into per-bucket offsets or seeds. The result equals the global
window, while no task ever holds more than one bucket.

Group and order columns must not be NULL (run ids and feed positions never
are). The per-bucket summaries are re-derived from the same input; Spark
prunes that branch to the key and value columns it needs, which costs far
less than materialising the full rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group that share a bucket: the order value divided by this width.
DEFAULT_BUCKET_WIDTH = 1 << 16

BUCKET = "_bucket"


def with_order_bucket(df: DataFrame, group_cols: Sequence[str], order_col: str,
                      width: int = DEFAULT_BUCKET_WIDTH, bucket_col: str = BUCKET) -> DataFrame:
    """Add ``bucket_col = floor(order_col / width)`` and hash-partition on group and bucket.

    Later windows and aggregations keyed by (group, bucket[, ...]) reuse this
    one exchange.
    """
    out = df.withColumn(bucket_col, F.floor(F.col(order_col) / F.lit(width)))
    return out.repartition(*[F.col(c) for c in group_cols], F.col(bucket_col))


def first_delivery(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first by ``order_cols``.

    Plans as a window with a group limit of one row; when ``df`` is already
    hash-partitioned on a subset of ``key_cols`` no new exchange is added.
    """
    w = Window.partitionBy(*key_cols).orderBy(*order_cols)
    return (df.withColumn("_delivery_rank", F.row_number().over(w))
            .filter(F.col("_delivery_rank") == 1)
            .drop("_delivery_rank"))


def _equal_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Plain equality on non-NULL keys; it lets Spark drop the summary join where no
    summary column is used (the right side is unique on the keys)."""
    cond = None
    for lc, rc in pairs:
        c = left[lc] == right[rc]
        cond = c if cond is None else cond & c
    return cond


def values_before_buckets(df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str],
                          bucket_col: str = BUCKET) -> DataFrame:
    """For every bucket, the last non-NULL value of each column in the group's earlier buckets.

    Columns: ``_s_<key>`` for the group columns and the bucket, ``_seed_<col>`` for the values.
    """
    part = [*group_cols, bucket_col]
    summary = df.groupBy(*part).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"_last_{c}")
        for c in value_cols])
    w_seed = Window.partitionBy(*group_cols).orderBy(bucket_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        *[F.col(c).alias(f"_s_{c}") for c in part],
        *[F.last(F.col(f"_last_{c}"), ignorenulls=True).over(w_seed).alias(f"_seed_{c}")
          for c in value_cols])


def rows_before_buckets(sizes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For every bucket, the rows in the group's earlier buckets, from the group columns, ``_bucket`` and ``_size``.

    Columns: ``_o_<key>`` for the group columns and the bucket, and ``_offset``.
    """
    w_off = Window.partitionBy(*group_cols).orderBy(BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*[F.col(c).alias(f"_o_{c}") for c in [*group_cols, BUCKET]],
                        F.coalesce(F.sum("_size").over(w_off), F.lit(0)).alias("_offset"))


def carry_forward(df: DataFrame, group_cols: Sequence[str], order_col: str,
                  value_cols: Sequence[str], width: int = DEFAULT_BUCKET_WIDTH,
                  bucket_col: str | None = None, suffix: str = "_carried") -> DataFrame:
    """For each value column add ``<col><suffix>``: the last non-NULL value up to this row.

    Rows are ordered by ``order_col`` within ``group_cols``. The row's own
    value wins; otherwise the latest earlier non-NULL value of the group;
    otherwise NULL. Pass ``bucket_col`` when ``df`` already carries a bucket
    column from ``with_order_bucket``; the operator then adds no exchange of
    the rows themselves.
    """
    own_bucket = bucket_col is None
    if own_bucket:
        df = with_order_bucket(df, group_cols, order_col, width)
        bucket_col = BUCKET
    part = [*group_cols, bucket_col]

    # 1. Within each bucket: a running "last non-NULL" window.
    w_in = Window.partitionBy(*part).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = df
    for c in value_cols:
        filled = filled.withColumn(f"_in_{c}", F.last(F.col(c), ignorenulls=True).over(w_in))

    # 2. Seed of a bucket: the last non-NULL value of the preceding buckets.
    seeds = values_before_buckets(df, group_cols, order_col, value_cols, bucket_col)

    joined = filled.join(seeds, _equal_on(filled, seeds, [(c, f"_s_{c}") for c in part]), "left")
    out = joined.select(
        *[filled[c] for c in df.columns],
        *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_seed_{c}")).alias(f"{c}{suffix}") for c in value_cols])
    return out.drop(BUCKET) if own_bucket else out


def assign_row_ids(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   name: str = "row_id", width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order_cols``, without gaps.

    The first order column must be numeric; buckets are cut from it, so the
    bucket order agrees with the row order. Each bucket numbers its own rows,
    and a running sum of bucket sizes gives its offset.
    """
    b = with_order_bucket(df, group_cols, order_cols[0], width)
    part = [*group_cols, BUCKET]
    w_in = Window.partitionBy(*part).orderBy(*order_cols)
    numbered = b.withColumn("_in_rank", F.row_number().over(w_in))

    offsets = rows_before_buckets(b.groupBy(*part).agg(F.count(F.lit(1)).alias("_size")), group_cols)
    joined = numbered.join(offsets, _equal_on(numbered, offsets, [(c, f"_o_{c}") for c in part]), "left")
    return joined.select(*[numbered[c] for c in df.columns],
                         (F.col("_offset") + F.col("_in_rank")).cast("long").alias(name))


def running_total(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str,
                  name: str = "running_total", width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over the group's earlier rows (0 for the first).

    Rows are ordered by ``order_col``, which must be unique within a group.
    Each bucket sums its own rows; a running sum over the per-bucket totals
    gives every bucket its offset.
    """
    b = with_order_bucket(df, group_cols, order_col, width)
    part = [*group_cols, BUCKET]
    w_in = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_in_total", F.coalesce(F.sum(value_col).over(w_in), F.lit(0)))
    totals = b.groupBy(*part).agg(F.sum(value_col).alias("_bucket_total"))
    w_off = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"_o_{c}") for c in part],
                            F.coalesce(F.sum("_bucket_total").over(w_off), F.lit(0)).alias("_offset"))
    joined = inner.join(offsets, _equal_on(inner, offsets, [(c, f"_o_{c}") for c in part]), "left")
    return joined.select(*[inner[c] for c in df.columns],
                         (F.col("_offset") + F.col("_in_total")).alias(name))
