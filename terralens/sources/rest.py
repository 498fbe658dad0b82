"""Fetching the country feeds over HTTP on executors.

``fetch_pages`` answers a table of requests of any size. ``RestFeedSource`` is a Python data source (``spark.read.format("rest_feed")``)
with one input partition per request URL, so pages are fetched in parallel by
executors, never by the Spark driver. Each request asks only for the selected
fields (``?fields=a,b``), stops after a timeout, and fails the task on an HTTP
error status unless ``fail_on_error`` is ``false``, in which case the status is
kept as a row for the decoder to refuse. A fetched page is one row shaped like
the landed responses: feed, request number, status, fetch time and body.

``file://`` URLs are read as well, which serves landed bodies and tests.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from terralens.session import checkpoint_root

# Fields each feed is asked for.
PROFILE_FIELDS = ["name", "independent", "unMember", "startOfWeek", "currencies", "idd", "capital",
                  "languages", "region", "subregion"]
GEOGRAPHY_FIELDS = ["name", "area", "population", "continents"]
FIELDS = {"profile": PROFILE_FIELDS, "geography": GEOGRAPHY_FIELDS}

# Status of a request that got no answer in time, or none at all.
NO_ANSWER = 0

SCHEMA = "feed string, request_no int, url string, http_status int, fetched_at timestamp, body string"


def with_fields(url: str, fields: Sequence[str]) -> str:
    """Add the field selection to an HTTP(S) URL; other schemes are left as they are."""
    if not fields or not url.startswith(("http://", "https://")):
        return url
    sep = "&" if "?" in url else "?"
    return f"{url}{sep}fields={','.join(fields)}"


def answer(url: str, timeout: float, fail_on_error: bool, open_url: Callable | None = None) -> tuple[int, str | None]:
    """Status and text of one request's answer.

    Unless ``fail_on_error``, nothing a service does raises: an error status is
    returned with what could be read of its body, and ``NO_ANSWER`` stands for a
    request that was refused, broken off, timed out or answered with bytes that
    are not UTF-8.
    """
    try:
        with (open_url or urllib.request.urlopen)(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        if fail_on_error:
            raise RuntimeError(f"{url[:200]} answered HTTP {err.code}") from err
        try:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            return err.code, None
    except (OSError, http.client.HTTPException, UnicodeDecodeError):
        if fail_on_error:
            raise
        return NO_ANSWER, None


def fetch_pages(requests: DataFrame, timeout: float = 30.0, fail_on_error: bool = True, tasks: int = 64,
                open_url: Callable | None = None) -> DataFrame:
    """Answer a table of requests on executors, shaped like the landed responses table.

    ``requests`` has ``response_id``, ``run_id``, ``feed``, ``request_no``,
    ``fetched_at`` (which orders repeated requests for a page) and ``url``. Each
    request asks for its feed's fields only. With ``fail_on_error`` an HTTP
    error status or a missing answer fails the job; otherwise the row keeps the
    status (0 without an answer) and the body, if any. Requests are spread over
    ``tasks`` tasks. ``open_url`` stands in for ``urllib.request.urlopen``.

    A lost executor repeats its requests, so write the result down before using
    it twice.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    columns = "response_id long, run_id long, feed string, request_no int, fetched_at timestamp"
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches):
        for rows in batches:
            for i in range(rows.num_rows):  # one page in memory at a time
                row = rows.slice(i, 1)
                url = with_fields(row["url"][0].as_py(), FIELDS.get(row["feed"][0].as_py(), ()))
                status, body = answer(url, timeout, fail_on_error, open_url)
                yield pa.record_batch({**{name: row[name] for name in names},
                                       "http_status": pa.array([status], pa.int32()),
                                       "body": pa.array([body], pa.string())})

    return requests.select(*names, "url").repartition(tasks, "response_id") \
        .mapInArrow(run, f"{columns}, http_status int, body string")


class RestFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = json.loads(options["urls"])
        self.feed = options.get("feed", "")
        self.fields = [f for f in options.get("fields", "").split(",") if f]
        self.timeout = float(options.get("timeout", "30"))
        self.fail_on_error = options.get("fail_on_error", "true").lower() == "true"

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(i) for i in range(len(self.urls))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition is None:  # no URLs: Spark asks for one empty partition
            return
        request_no = partition.value
        url = with_fields(self.urls[request_no], self.fields)
        status, body = answer(url, self.timeout, self.fail_on_error)
        yield (self.feed, request_no, url, status, dt.datetime.now(dt.timezone.utc), body)


class RestFeedSource(DataSource):
    """Options: ``urls`` (JSON list, one request each), ``feed``, ``fields`` (comma list),
    ``timeout`` (seconds), ``fail_on_error`` (default true)."""

    @classmethod
    def name(cls) -> str:
        return "rest_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RestFeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("rest_feed")`` available in this session.

    The reader runs in executor Python workers. Its module is shipped with the
    source itself (pickled by value), so workers need no installed copy of
    this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RestFeedSource)


def fetch_feed(spark: SparkSession, urls: Sequence[str], feed: str, fields: Sequence[str] = (),
               timeout: float = 30.0, fail_on_error: bool = True) -> DataFrame:
    """Fetch the pages of one feed on executors: one row per request."""
    register(spark)
    return (spark.read.format("rest_feed").option("urls", json.dumps(list(urls)))
            .option("feed", feed).option("fields", ",".join(fields))
            .option("timeout", str(timeout)).option("fail_on_error", str(fail_on_error).lower())
            .load())


def fetch_run(spark: SparkSession, run_id: int, profile_urls: Sequence[str],
              geography_urls: Sequence[str], timeout: float = 30.0,
              fail_on_error: bool = True) -> DataFrame:
    """Fetch both feeds of one run once, shaped like the landed responses table.

    The pages are landed in the shared checkpoint folder before they are
    returned: the decoder reads its input twice, and a second fetch could
    see other bodies. ``response_id`` hashes run, feed and page number.
    """
    pages = fetch_feed(spark, profile_urls, "profile", PROFILE_FIELDS, timeout, fail_on_error) \
        .unionByName(fetch_feed(spark, geography_urls, "geography", GEOGRAPHY_FIELDS, timeout,
                                fail_on_error))
    shaped = pages.select(
        F.xxhash64(F.lit(run_id), "feed", "request_no").alias("response_id"),
        F.lit(run_id).cast("long").alias("run_id"), "feed", "request_no", "fetched_at",
        "http_status", "body")
    checkpoint_root(spark)
    return shaped.checkpoint(eager=True)
