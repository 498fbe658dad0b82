"""Loading the flat country table into a catalog table or a relational database.

A load builds the flat rows once, cuts their lineage with ``checkpoint()``
(written to the shared folder named by ``spark.checkpoint.dir``, so a lost
executor costs a re-read, not a rebuild), writes them, and profiles exactly
the rows it wrote. The catalog table is Parquet, partitioned by ``run_id``:
each feed run is one load, and later jobs prune to the runs they read.

- ``warehouse_load`` appends: running it twice stores every row twice, as the
  warehouse always has.
- ``replace_load`` replaces the table's contents, so reruns are idempotent.
- ``load_from_responses`` starts from the raw paged responses, quarantines
  rejected runs with their reasons, and appends only accepted runs.
- ``fetch_and_load`` does the same from the requests on, and reports per run.
- ``relational_load`` writes through JDBC: executors insert in parallel into a
  staging table, then one database transaction creates the target table from
  the staging table's schema and moves every row, so a failure leaves the
  target without rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from terralens.operators.aggregates import profile_duplicates, profile_nulls
from terralens.plans.build import RUN, build_country_data
from terralens.session import checkpoint_root
from terralens.sources import responses as resp
from terralens.sources.rest import fetch_pages

DEFAULT_TABLE = "staging.country_data"
REJECTED_TABLE = "staging.rejected_run_feeds"
PARTITION_BY = (RUN,)


def _namespace(table: str) -> str | None:
    return table.rsplit(".", 1)[0] if "." in table else None


def default_location(spark: SparkSession, table: str) -> str:
    """Where a table lives under the session's warehouse folder (``<db>.db/<name>``)."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    db = _namespace(table)
    name = table.rsplit(".", 1)[-1]
    return f"{root}/{db}.db/{name}" if db else f"{root}/{name}"


def ensure_table(spark: SparkSession, table: str, like: DataFrame, location: str | None = None,
                 partition_by: tuple[str, ...] = PARTITION_BY) -> None:
    """Create the namespace and the Parquet table if absent.

    The table is external at ``location`` (the warehouse path by default), so
    data written by an earlier session is picked up again instead of blocking
    the creation; its partitions are recovered from the folder.
    """
    db = _namespace(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if spark.catalog.tableExists(table):
        return
    location = location or default_location(spark, table)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{parts} LOCATION '{location}'")
    if partition_by:
        try:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        except Exception as err:
            # A new table has no folder yet, so there is nothing to recover.
            if "does not exist" not in str(err):
                raise


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and return the cut-lineage frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _whole_table_overwrite(spark: SparkSession):
    """Make an overwrite replace every partition, whatever the session's overwrite mode."""
    previous = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "static")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, previous)


def write_rows(staged: DataFrame, table: str, overwrite: bool = False, location: str | None = None,
               partition_by: tuple[str, ...] = PARTITION_BY) -> int:
    """Append ``staged`` to ``table``, or replace the whole table; returns the rows this write stored."""
    spark = staged.sparkSession
    ensure_table(spark, table, staged, location, partition_by)
    target_cols = spark.table(table).columns
    obs = Observation("rows_written")
    observed = staged.select(*target_cols).observe(obs, F.count(F.lit(1)).alias("rows"))
    if overwrite:
        with _whole_table_overwrite(spark):
            observed.write.insertInto(table, overwrite=True)
    else:
        observed.write.insertInto(table, overwrite=False)
    return int(obs.get.get("rows", 0) or 0)


def load_report(staged: DataFrame, rows_written: int) -> DataFrame:
    """Per column of the written rows: NULLs, repeats (NULL counting as a value) and rows written."""
    cols = staged.columns
    nulls = profile_nulls(staged, cols)
    dups = profile_duplicates(staged, cols).withColumnRenamed("column_name", "_c")
    return nulls.join(dups, nulls["column_name"] == dups["_c"]).select(
        "column_name", "null_count", "duplicate_count",
        F.lit(rows_written).cast("long").alias("rows_written"))


def preview(staged: DataFrame, n: int = 5) -> None:
    """Print the first ``n`` rows in countryId order."""
    staged.orderBy("countryId", RUN).show(n, truncate=40)


def warehouse_load(profile: DataFrame, geography: DataFrame, table: str = DEFAULT_TABLE,
                   location: str | None = None, show_preview: bool = True) -> DataFrame:
    """Build the flat rows of every run, append them to ``table``, and report on them."""
    staged = stage(build_country_data(profile, geography))
    if show_preview:
        preview(staged)
    written = write_rows(staged, table, overwrite=False, location=location)
    print(f"{table}: {written} rows appended")
    return load_report(staged, written)


def replace_load(profile: DataFrame, geography: DataFrame, table: str = DEFAULT_TABLE,
                 location: str | None = None) -> DataFrame:
    """Replace ``table``'s contents with the flat rows of every run; returns the table afterwards."""
    staged = stage(build_country_data(profile, geography))
    written = write_rows(staged, table, overwrite=True, location=location)
    print(f"Replaced {table} with {written} rows.")
    spark = staged.sparkSession
    return spark.table(table).select(*staged.columns)


def accepted_runs(status: DataFrame, missing: DataFrame) -> DataFrame:
    """Runs whose two feeds were both decoded and whose elements carry every required path."""
    per_run = status.groupBy(RUN).agg(
        F.count_if((F.col("feed") == resp.PROFILE) & ~F.col("rejected")).alias("_p"),
        F.count_if((F.col("feed") == resp.GEOGRAPHY) & ~F.col("rejected")).alias("_g"))
    complete = per_run.filter((F.col("_p") > 0) & (F.col("_g") > 0)).select(RUN)
    return complete.join(missing.select(RUN).distinct(), RUN, "left_anti")


def quarantine_rows(status: DataFrame, missing: DataFrame) -> DataFrame:
    """Why each refused run was refused: a rejected feed, an absent feed, or a missing path."""
    rejected = status.filter(F.col("rejected")).select(
        RUN, "feed", F.lit("rejected feed: a page has no valid response").alias("reason"),
        F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("missing_path"))
    paths = missing.select(RUN, "feed", F.lit("missing required path").alias("reason"),
                           "pos", "missing_path")
    present = status.groupBy(RUN).agg(
        F.max(F.when(F.col("feed") == resp.PROFILE, 1)).alias("_p"),
        F.max(F.when(F.col("feed") == resp.GEOGRAPHY, 1)).alias("_g"))
    absent_feeds = F.array_compact(F.array(F.when(F.col("_p").isNull(), F.lit(resp.PROFILE)),
                                           F.when(F.col("_g").isNull(), F.lit(resp.GEOGRAPHY))))
    absent = present.select(RUN, F.explode(absent_feeds).alias("feed")).select(
        RUN, "feed", F.lit("feed absent").alias("reason"),
        F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("missing_path"))
    return rejected.unionByName(paths).unionByName(absent)


def decode_and_quarantine(responses: DataFrame, quarantine_table: str = REJECTED_TABLE,
                          location: str | None = None) -> DataFrame:
    """Elements of the accepted run feeds; the rejected ones replace the contents of ``quarantine_table``.

    The quarantine says per rejected run feed how many of its responses were
    errors or had an invalid body. Each body is measured once for both results.
    """
    pages = stage(resp.page_summary(resp.response_metadata(responses)))
    rejected = resp.run_feed_status(pages).filter("rejected").drop("rejected")
    write_rows(stage(rejected), quarantine_table, overwrite=True, location=location, partition_by=())
    return resp.decode_pages(responses, pages)


def _split_runs(responses: DataFrame, quarantine_table: str,
                quarantine_location: str | None) -> tuple[DataFrame, DataFrame]:
    """The accepted runs of raw responses, and their flat rows; reasons against the others are quarantined."""
    pages = stage(resp.page_summary(resp.response_metadata(responses)))  # one row per page
    status = resp.run_feed_status(pages)
    decoded = stage(resp.decode_pages(responses, pages))
    missing = resp.check_required_fields(decoded)
    accepted = stage(accepted_runs(status, missing))
    write_rows(stage(quarantine_rows(status, missing)), quarantine_table, location=quarantine_location)
    good = decoded.join(accepted, RUN, "left_semi")
    return accepted, stage(build_country_data(resp.parse_profile_elements(good), resp.parse_geography_elements(good),
                                              deduplicate=False))


def load_from_responses(responses: DataFrame, table: str = DEFAULT_TABLE,
                        quarantine_table: str | None = None, location: str | None = None,
                        quarantine_location: str | None = None, jdbc_url: str | None = None,
                        jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Decode, validate, build and load the accepted runs of raw feed responses.

    Refused runs load nothing; their reasons are appended to
    ``quarantine_table`` (``<table>_quarantine`` by default). The accepted
    rows are appended to the catalog table ``table``, or, with ``jdbc_url``,
    written to a new relational table ``table`` in one transaction. Returns
    the report of ``warehouse_load`` over the rows this job wrote.
    """
    _, staged = _split_runs(responses, quarantine_table or f"{table}_quarantine", quarantine_location)
    preview(staged)
    if jdbc_url:
        written = write_relational(staged, jdbc_url, table, jdbc_properties)
    else:
        written = write_rows(staged, table, overwrite=False, location=location)
    print(f"{table}: {written} rows appended")
    return load_report(staged, written)


def fetch_and_load(requests: DataFrame, table: str = DEFAULT_TABLE, timeout: float = 30.0,
                   open_url: Callable | None = None) -> DataFrame:
    """Fetch every page of both feeds, then load the accepted runs and report on each run.

    ``requests`` has one row per request, as ``fetch_pages`` takes them. A
    request that fails does not stop the job; its run is refused unless another
    request for the page succeeds. Accepted runs are appended to ``table``, the
    reasons against the others to ``<table>_quarantine``. Returns per run:
    ``requests``, ``failed_requests``, ``loaded`` and ``rows_written``.
    """
    responses = stage(fetch_pages(requests, timeout, fail_on_error=False, open_url=open_url))
    accepted, rows = _split_runs(responses, f"{table}_quarantine", None)
    write_rows(rows, table)
    asked = responses.groupBy(RUN).agg(F.count("*").alias("requests"),
                                       F.count_if(F.col("http_status") != 200).alias("failed_requests"))
    written = rows.groupBy(RUN).agg(F.count("*").alias("rows_written"))
    return asked.join(accepted.withColumn("loaded", F.lit(True)), RUN, "left").join(written, RUN, "left").select(
        RUN, "requests", "failed_requests", F.coalesce("loaded", F.lit(False)).alias("loaded"),
        F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))


def write_relational(staged: DataFrame, url: str, table: str,
                     properties: dict[str, str] | None = None, num_partitions: int = 8) -> int:
    """Write ``staged`` to a new relational table in one transaction; returns the rows written.

    Executors insert into a staging table in parallel; then the Spark driver
    opens one connection and, in a single transaction, creates ``table`` from
    the staging table's schema and moves every row. The staging table is
    dropped afterwards, also after a failure, which leaves no rows in ``table``.
    """
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    try:
        (staged.write.mode("errorifexists").option("numPartitions", str(num_partitions))
         .option("batchsize", "10000").jdbc(url, staging, properties=props))
        return _move_rows(staged.sparkSession, url, props, staging, table)
    finally:
        _drop_table(staged.sparkSession, url, props, staging)


def relational_load(profile: DataFrame, geography: DataFrame, url: str, table: str,
                    properties: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Write the flat rows to a new relational table in one transaction; returns the table read back.

    NULL and repeat counts per column are printed first.
    """
    props = dict(properties or {})
    staged = stage(build_country_data(profile, geography))
    for row in load_report(staged, 0).collect():
        print(f"{row.column_name}: {row.null_count} nulls, {row.duplicate_count} repeats")
    write_relational(staged, url, table, props, num_partitions)
    last = staged.agg(F.max("countryId")).first()[0] or 1
    return staged.sparkSession.read.jdbc(url, table, column="countryId", lowerBound=1, upperBound=last + 1,
                                         numPartitions=num_partitions, properties=props).select(*staged.columns)


def _connect(spark: SparkSession, url: str, props: dict[str, str]):
    """A database connection of the Spark driver."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def _drop_table(spark: SparkSession, url: str, props: dict[str, str], table: str) -> None:
    """Drop ``table`` if it was created."""
    conn = _connect(spark, url, props)
    try:
        name = table.split(".")[-1]  # databases store unquoted names in upper or lower case
        if any(conn.getMetaData().getTables(None, None, n, None).next() for n in {name.upper(), name.lower(), name}):
            conn.createStatement().execute(f"DROP TABLE {table}")
    finally:
        conn.close()


def _move_rows(spark: SparkSession, url: str, props: dict[str, str], staging: str, table: str) -> int:
    """One database transaction: create ``table`` like ``staging`` and copy its rows.

    Returns the number of rows the database reports as inserted.
    """
    conn = _connect(spark, url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.execute(f"CREATE TABLE {table} AS SELECT * FROM {staging} WITH NO DATA")
            inserted = stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
    return int(inserted)
