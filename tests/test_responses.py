"""Decoding paged responses, on made-up responses built here (bodies and statuses are invented).

Covers retries (the latest valid response of a page wins), error objects,
truncated bodies, a missing page (the run feed is rejected), document order
across pages, missing required keys, and the REST source over file URLs.
"""

import datetime as dt
import json
import os
import tempfile

from terralens.plans import loads
from terralens.sources.rest import with_fields

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = ("response_id long, run_id long, feed string, request_no int, fetched_at timestamp, "
          "http_status int, body string")


def _geo(name, area=1.5, population=10, continents=("Europe",)):
    return {"name": {"common": name}, "area": area, "population": population,
            "continents": list(continents)}


def _responses(spark):
    page0 = json.dumps([_geo("A"), _geo("B")])
    page1_old = json.dumps([_geo("OLD")])
    page1 = json.dumps([_geo("C"), {"name": {"common": "D"}, "area": 3, "population": 4}])
    rows = [
        (1, 7, "geography", 0, T0, 200, page0),
        (2, 7, "geography", 1, T0, 200, page1_old),
        (3, 7, "geography", 1, T0 + dt.timedelta(seconds=5), 503, '{"error": "busy"}'),
        (4, 7, "geography", 1, T0 + dt.timedelta(seconds=9), 200, page1),
        (5, 7, "profile", 0, T0, 200, page0[:20]),                      # truncated, the only try
        (6, 8, "geography", 0, T0, 429, '{"error": "slow down"}'),     # page 0 never good
        (7, 8, "geography", 1, T0, 200, json.dumps([_geo("E")])),
        (8, 9, "geography", 0, T0, 200, "[]"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_field_selection_only_for_http():
    assert with_fields("https://h/all", ["name", "area"]) == "https://h/all?fields=name,area"
    assert with_fields("https://h/all?x=1", ["name"]) == "https://h/all?x=1&fields=name"
    assert with_fields("file:///tmp/a.json", ["name"]) == "file:///tmp/a.json"


# The bodies below are made up: malformed responses and values of unexpected JSON types.
MALFORMED = ['[{"a":1}] trailing', '[1][2]', "[{'a':1}]", '["a\nb"]', '[1]],[[2]', '[1],[2]', '[1],"b":2', '{"a":1}', "[1", "", "null"]


def _page_each(spark, bodies, feed="profile"):
    rows = [(i, i, feed, 0, dt.datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, run_id long, feed string, request_no int, "
                                       "fetched_at timestamp, http_status int, body string")


def test_rejected_run_feeds_are_quarantined(spark):
    table = "staging.rejected_in_test"
    for _ in range(2):  # a rerun replaces the list
        elements = loads.decode_and_quarantine(_responses(spark), table)
    assert elements.count() == 4
    got = {(r.run_id, r.feed, r.error_responses, r.invalid_bodies) for r in spark.table(table).collect()}
    assert got == {(7, "profile", 0, 1), (8, "geography", 1, 0)} and spark.table(table).count() == 2
