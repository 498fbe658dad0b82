"""Reading the landed tables.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a data
folder. Readers return lazy DataFrames, so Spark prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PROFILE_FEED = "profile_feed"
GEOGRAPHY_FEED = "geography_feed"
FEED_RESPONSES = "feed_responses"
COUNTRY_DATA = "country_data"
TERRITORY_FEED = "territory_feed"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The streaming file source lists a folder or a glob; a single landed file
    is turned into a glob that matches only itself.
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table; new files are picked up as they land."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
