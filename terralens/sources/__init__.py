"""Sources.

- ``tables``: batch and streaming reads of the landed Parquet tables.
- ``responses``: decoding raw paged feed responses into elements, checking
  required keys, and parsing elements into the decoded feed types.
- ``rest``: a Spark data source that fetches feed pages over HTTP on executors.
"""
