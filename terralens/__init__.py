"""terralens: country-data ingestion and analytics on Apache Spark.

The library turns paged JSON country feeds into flat and typed country tables,
checks their quality, loads them into catalog tables, and answers counting,
distribution and ranking questions on them. Every job is a Spark DataFrame
plan: columns are pruned and filters pushed to the Parquet scan, ordered
numbering and carry-forward run in bounded buckets instead of one task per
run, and join keys are split by position.

Sub-packages:

- ``sources``: read the landed feed tables, decode raw feed responses, fetch
  feeds over HTTP on executors.
- ``functions``: column expressions (list rendering, first map entry, ...).
- ``operators``: reusable DataFrame operators (first delivery, carry-forward,
  gap-free row ids, skew-safe joins, ranking, counting, profiling).
- ``plans``: the country jobs built from those operators.
- ``streaming``: Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
