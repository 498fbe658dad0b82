"""Fetching a table of requests; the service that answers them is made up for the test."""

import io
import json
import urllib.error
from urllib.response import addinfourl

import pytest

from terralens.plans.loads import fetch_and_load
from terralens.sources.rest import fetch_pages
from tests.helpers import spark_rows

COLUMNS = "response_id long, run_id long, feed string, request_no int, fetched_at timestamp, url string"


class BrokenOff(io.BytesIO):
    """An error body whose connection breaks while it is read."""

    def read(self, *size):
        raise ConnectionResetError("reset")


def service(bodies):
    """Opens URLs that end in a name of ``bodies`` or of a made-up failure; checks the fields asked for."""

    def open_url(url, timeout):
        assert timeout == 5
        name, fields = url.rsplit("/", 1)[1].split("?fields=")
        assert "population" in fields or "startOfWeek" in fields
        if name == "slow":
            raise TimeoutError("timed out")
        if name == "cut":
            raise urllib.error.HTTPError(url, 500, "broken", {}, BrokenOff())
        if name == "latin":
            return addinfourl(io.BytesIO("[é]".encode("latin-1")), {}, url, 200)
        if name == "error":
            raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(b"busy"))
        return addinfourl(io.BytesIO(bodies[name].encode()), {}, url, 200)

    return open_url


def requests(spark, *rows):
    return spark.createDataFrame([(i, run, feed, page, None, f"https://service.invalid/{name}")
                                  for i, (run, feed, page, name) in enumerate(rows)], COLUMNS) \
        .selectExpr("response_id", "run_id", "feed", "request_no", "timestamp_seconds(response_id) AS fetched_at", "url")


def test_failed_requests_keep_their_status(spark):
    asked = requests(spark, (1, "profile", 0, "a"), (1, "profile", 1, "error"), (1, "geography", 0, "slow"),
                     (1, "geography", 1, "latin"), (1, "geography", 2, "cut"))
    got = fetch_pages(asked, 5, fail_on_error=False, open_url=service({"a": "[é]"}))
    assert sorted((r.response_id, r.http_status, r.body) for r in got.collect()) == [
        (0, 200, "[é]"), (1, 503, "busy"), (2, 0, None), (3, 0, None), (4, 500, None)]
    for name in ("error", "slow", "latin"):
        with pytest.raises(Exception, match="503|timed out|decode"):
            fetch_pages(requests(spark, (1, "profile", 0, name)), 5, open_url=service({})).collect()


def test_fetch_and_load_reports_every_run(spark):
    profile = {"name": {"common": "Land", "official": "The Land"}, "independent": True, "unMember": True,
               "startOfWeek": "monday", "idd": {"root": "+1", "suffixes": ["2"]}, "capital": ["Town"],
               "region": "Europe", "subregion": "North"}
    geography = {"name": {"common": "Land"}, "area": 5.5, "population": 7, "continents": ["Europe"]}
    bodies = {"p": json.dumps([profile]), "g": json.dumps([geography]), "null": "[null]"}
    asked = requests(spark, (1, "profile", 0, "error"), (1, "profile", 0, "p"), (1, "geography", 0, "g"),
                     (2, "profile", 0, "p"), (2, "geography", 0, "slow"),
                     (3, "profile", 0, "null"), (3, "geography", 0, "g"))
    got = fetch_and_load(asked, "staging.fetched", 5, open_url=service(bodies))
    assert got.columns == ["run_id", "requests", "failed_requests", "loaded", "rows_written"]
    assert sorted(spark_rows(got)) == [(1, 3, 1, True, 1), (2, 2, 1, False, 0), (3, 2, 0, False, 0)]
    assert [r.run_id for r in spark.table("staging.fetched").collect()] == [1]
    assert {r.run_id for r in spark.table("staging.fetched_quarantine").collect()} == {2, 3}
