"""Joins, rankings, summaries and streams behind the catalogue jobs against brute force; all rows are made up."""

import datetime as dt
import json
import random
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from terralens import jobs
from terralens.operators.joins import as_of_join
from terralens.operators.ranking import rank_all
from terralens.plans import percentiles, repair, spelling
from terralens.functions import list_to_text
from terralens.sources.shapes import paths_and_types
from tests.helpers import data_dir

T0 = dt.datetime(2026, 5, 1)


def test_as_of_join_takes_the_last_value_not_later(spark):
    rng = random.Random(1)
    known = [(rng.randint(1, 4), rng.randint(0, 30), i) for i in range(40)]
    asked = [(rng.choice([1, 2, 3, 5, None]), rng.choice([*range(35), None]), f"r{i}") for i in range(200)]
    left = spark.createDataFrame(asked, "k int, t int, id string")
    got = as_of_join(left, spark.createDataFrame(known, "k int, since int, v int"), ["k"], "t", "since", "v").collect()
    want = {i: max(((s, v) for key, s, v in known if None not in (k, t) and key == k and s <= t), default=(0, None))[1]
            for k, t, i in asked}
    assert {r.id: r.v for r in got} == want and len(got) == len(asked)


def test_ranks_count_the_larger_values(spark):
    rng = random.Random(2)
    values = [rng.choice([None, 1.5, 1.5, round(rng.random(), 2), -3.0]) for _ in range(500)]
    got = rank_all(spark.createDataFrame([(v,) for v in values], "v double"), "v", ranges=7).collect()
    assert Counter((r.v, r["rank"]) for r in got) == Counter(
        (v, None if v is None else 1 + sum(w is not None and w > v for w in values)) for v in values)
    assert rank_all(spark.createDataFrame([], "v double"), "v").count() == 0


def test_similar_names_miss_no_pair(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("abé ", k=rng.randint(1, 8))) for _ in range(250)} | {"x" * 300, "x" * 299 + "y", "x" * 298}
    frame = spark.createDataFrame([(1, n) for n in names], "k int, name string")
    distance = duckdb.connect().execute(
        "SELECT a.n, b.n, levenshtein(a.n, b.n) FROM (SELECT unnest(?) n) a, (SELECT unnest(?) n) b", [list(names)] * 2).fetchall()
    plain = {(a, b) for a, b, _ in distance if a.isascii() and b.isascii()}
    for most in (1, 2):
        got = {(r.name, r.other): r.distance for r in spelling.similar_names(frame, frame, ["k"], most).collect()}
        assert {p: n for p, n in got.items() if p in plain} == {(a, b): n for a, b, n in distance if n <= most and (a, b) in plain}
        assert all((n, n) in got for n in names)


def test_names_are_looked_up_under_few_stretches(spark):
    frame = spark.createDataFrame([("".join(map(chr, range(97, 97 + n))),) for n in range(9, 27)], "name string")
    for most, expected in [(1, 6), (2, 19)]:
        found = frame.select(F.size(spelling._stretches_met(F.col("name"), most)).alias("n")).agg(F.max("n")).first()[0]
        assert found <= expected


def test_paths_of_any_json():
    text = '{"a":{"b":[1,[true,null],{"c":"x"}]},"currencies":{"EUR":{"name":"e"},"":1},"A":{},"r":1,"r":"s"}'
    assert paths_and_types(text) == {
        ("", "object"), ("a", "object"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "array"), ("a.b[][]", "boolean"),
        ("a.b[][]", "null"), ("a.b[]", "object"), ("a.b[].c", "string"), ("currencies", "object"), ("currencies.*", "object"),
        ("currencies.*.name", "string"), ("currencies.*", "number"), ("A", "object"), ("r", "number"), ("r", "string")}
    assert paths_and_types("[]") == {("", "array")} and paths_and_types("2.5") == {("", "number")}


def test_percentiles_come_from_stored_summaries(spark):
    rng = random.Random(4)
    rows = [(i, run, i, T0 + dt.timedelta(days=run), T0, rng.choice([None, 0, rng.randint(1, 10 ** 9)]), None if run == 2 else rng.random())
            for i, run in enumerate(rng.choices([1, 2, 3], k=6000))]
    feed = spark.createDataFrame(rows, "record_id long, run_id long, pos long, fetched_at timestamp, landed_at timestamp, "
                                       "population long, area double")
    table = "staging.summaries_in_test"
    percentiles.store_summaries(feed.filter("run_id < 3"), table)
    stored = percentiles.store_summaries(feed, table)  # adds the run that is missing
    assert stored.count() == 3
    seen = 0
    for r in percentiles.size_percentiles(stored).collect():
        column = 5 if r.measure == "population" else 6
        for n, value, runs in [(r.n_values, r.run_value, {r.run_id}), (r.n_so_far, r.value_so_far, set(range(1, r.run_id + 1)))]:
            values = [v[column] for v in rows if v[1] in runs and v[column] is not None]
            assert n == len(values)
            if values:
                assert value in values
                assert sum(v <= value for v in values) >= (r.percentile - 1) / 100 * n
                assert sum(v < value for v in values) <= (r.percentile + 1) / 100 * n
            else:
                assert value is None
            seen += 1
    assert seen == 2 * 3 * 2 * 5


def test_repaired_lists_reverse_the_list_text(spark):
    lists = [["Europe", "Asia"], [], None, ["back\\slash", "b"], ["a'b \"c\" d"], ["St. Ann's", "x"], ["x", "O'Neil", "y"], ["a, b"]]
    frame = spark.createDataFrame([(x,) for x in lists], "l array<string>").select("l", list_to_text("l", '"').alias("text"))
    assert all(r.l == r.back for r in frame.select("l", repair.text_to_list("text").alias("back")).collect())


def test_the_catalogue_is_replaced_when_run_again(spark):
    first = jobs.destination_catalogue(spark, data_dir("sf0.001")).count()
    again = jobs.destination_catalogue(spark, data_dir("sf0.001"))
    assert again.count() == first == again.select(F.count_distinct("territory_id")).first()[0]
