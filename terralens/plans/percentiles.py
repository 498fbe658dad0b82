"""Population and area percentiles from summaries that are stored once per run.

A summary is a quantile sketch: a few kilobytes that stand for any number of
values, and that merge. Percentiles over many runs come from merging their
stored sketches; no old record is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralens.operators.ordered import first_delivery
from terralens.plans.build import FIRST_LANDED, RUN
from terralens.plans.loads import ensure_table, stage, write_rows

SUMMARY_TABLE = "staging.size_summaries"
MEASURES = ("population", "area")
PERCENTILES = (5, 25, 50, 75, 95)
# Sketch size; a percentile is then off by a fraction of a percent of the values.
ACCURACY = 2000


def run_summaries(geography: DataFrame) -> DataFrame:
    """One row per run: when it began, and for each measure its number of values and their sketch."""
    rows = first_delivery(geography.select(RUN, "pos", "fetched_at", *FIRST_LANDED, *MEASURES), [RUN, "pos"], FIRST_LANDED)
    sketches = [c for m in MEASURES for c in (
        F.count(m).alias(f"{m}_n"), F.kll_sketch_agg_double(F.col(m).cast("double"), ACCURACY).alias(f"{m}_sketch"))]
    return rows.groupBy(RUN).agg(F.min("fetched_at").alias("began_at"), *sketches)


def store_summaries(geography: DataFrame, table: str = SUMMARY_TABLE, location: str | None = None) -> DataFrame:
    """Append the summaries of runs that ``table`` lacks; returns the table."""
    spark = geography.sparkSession
    ensure_table(spark, table, run_summaries(geography.limit(0)), location, partition_by=())
    new = geography.join(spark.table(table).select(RUN), RUN, "left_anti")
    write_rows(stage(run_summaries(new)), table, location=location, partition_by=())
    return spark.table(table)


def size_percentiles(summaries: DataFrame) -> DataFrame:
    """Per run, measure and percentile: the value in the run, and in all runs up to it.

    Runs are few and their sketches small, so one task merges them in order.
    """
    so_far = Window.partitionBy("measure").orderBy("began_at", RUN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_n").alias("n_values"), F.col(f"{m}_sketch").alias("sketch"))
                         for m in MEASURES])
    rows = summaries.select(RUN, "began_at", F.inline(measures))
    merged = rows.withColumns({"n_so_far": F.sum("n_values").over(so_far),
                               "sketch_so_far": F.kll_merge_agg_double("sketch", ACCURACY).over(so_far)})

    def value(sketch: str, n: str, percentile: int) -> Column:
        return F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(percentile / 100)))

    each = F.array(*[F.struct(F.lit(p).alias("percentile"), value("sketch", "n_values", p).alias("run_value"),
                              value("sketch_so_far", "n_so_far", p).alias("value_so_far")) for p in PERCENTILES])
    return merged.select("*", F.inline(each)).select(
        RUN, "measure", "percentile", "n_values", "run_value", "n_so_far", "value_so_far")
