"""Decoding raw feed responses continuously.

Responses arrive over time, and a page that failed may be fetched again
later, so a run feed can change from incomplete to complete (or the reverse,
when a later page fails). Each micro-batch therefore lands its responses and
re-decodes only the runs it touched, from all responses landed for them. It
replaces those runs' elements and their list of rejected feeds, so both tables
always hold the current answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from terralens.sources import responses as resp
from terralens.streaming.feeds import _start
from terralens.streaming.versioned import read_current, rebuild

# Columns the stream writes (DDL).
REJECTED_SCHEMA = "run_id bigint, feed string"
ELEMENT_SCHEMA = "run_id bigint, feed string, pos bigint, request_no int, response_id bigint, element string"


def stream_response_decode(responses: DataFrame, landed: str, target: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the decoding stream; elements go to ``target/elements``, rejected run feeds to ``target/rejected``."""
    derive = {f"{target}/elements": resp.decode_feed_responses, f"{target}/rejected": _rejected}
    return _start(responses, lambda batch, batch_id: rebuild(batch, batch_id, landed, ["run_id"], derive),
                  checkpoint, "response_decode", output_mode="append", available_now=available_now)


def _rejected(responses: DataFrame) -> DataFrame:
    status = resp.run_feed_status(resp.page_summary(resp.response_metadata(responses)))
    return status.filter("rejected").select(*resp.RUN_FEED)


def read_decoded(spark: SparkSession, target: str) -> DataFrame:
    """Current elements of the accepted run feeds: run_id, feed, pos, request_no, response_id, element."""
    return read_current(spark, f"{target}/elements", ELEMENT_SCHEMA)


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    """Run feeds that some page keeps from being decoded: the quarantine list."""
    return read_current(spark, f"{target}/rejected", REJECTED_SCHEMA)
