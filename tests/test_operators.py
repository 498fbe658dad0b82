"""Generic operators against brute-force versions on small rows built here.

The bucketed operators must equal the plain whole-group window for any
bucket width; the split join must equal the plain null-safe join for any width. Inputs include NULL keys, NULL values, all-NULL buckets
and empty groups.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from terralens.functions import half_up_percent, list_to_text, split_list
from terralens.plans.warehouse import region_distribution
from terralens.operators import (
    approx_distinct,
    assign_row_ids,
    carry_forward,
    count_distinct_values,
    first_delivery,
    profile_duplicates,
    profile_nulls,
    running_total,
    split_join,
    top_n_per_group,
    top_values_per_group,
)


def _walk_rows(seed=7, groups=4, n=60):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        for pos in range(n):
            v = None if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
            if g == 2 and pos < 30:
                v = None  # a long run of NULLs spanning several buckets
            w = None if rnd.random() < 0.5 else rnd.randint(0, 9)
            rows.append((g, pos, v, w))
    return rows


@pytest.mark.parametrize("width", [1, 4, 7, 1000])
def test_carry_forward_equals_global_window(spark, width):
    df = spark.createDataFrame(_walk_rows(), "g int, pos long, v string, w int")
    got = carry_forward(df, ["g"], "pos", ["v", "w"], width=width)
    win = Window.partitionBy("g").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("g", "pos", "v", "w",
                    F.last("v", ignorenulls=True).over(win).alias("v_carried"),
                    F.last("w", ignorenulls=True).over(win).alias("w_carried"))
    assert sorted(got.collect()) == sorted(exp.collect())


@pytest.mark.parametrize("width", [1, 3, 50])
def test_assign_row_ids_equals_row_number(spark, width):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(0, 40), rnd.randint(0, 5)) for g in range(3) for _ in range(50)]
    rows = list({r: None for r in rows})  # distinct order keys, as positions are
    df = spark.createDataFrame(rows, "g int, a long, b long")
    got = assign_row_ids(df, ["g"], ["a", "b"], "rid", width=width)
    exp = df.withColumn("rid", F.row_number().over(Window.partitionBy("g").orderBy("a", "b")).cast("long"))
    assert sorted(got.collect()) == sorted(exp.collect())
    ids = got.groupBy("g").agg(F.min("rid"), F.max("rid"), F.count("*")).collect()
    assert all(r[1] == 1 and r[2] == r[3] for r in ids)


def test_first_delivery_keeps_earliest_then_smallest_id(spark):
    rows = [(1, 0, 5, 10), (1, 0, 5, 9), (1, 0, 3, 20), (1, 1, 1, 1), (2, 0, 1, 2), (2, 0, 1, 1)]
    df = spark.createDataFrame(rows, "run long, pos long, landed long, rid long")
    got = first_delivery(df, ["run", "pos"], ["landed", "rid"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 0, 3, 20), (1, 1, 1, 1), (2, 0, 1, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
@pytest.mark.parametrize("join_width", [1, 3, 1_000_000])
def test_split_join_equals_plain_join(spark, how, join_width):
    rnd = random.Random(11)
    names = ["hot", "warm", "cold", None]
    left = spark.createDataFrame(
        [(r, i, rnd.choices(names, weights=[20, 5, 1, 2])[0]) for r in range(2) for i in range(60)],
        "run long, pos long, name string")
    right = spark.createDataFrame(
        [(r, j, rnd.choice(names + ["lonely"])) for r in range(3) for j in range(6)],
        "g_run long, g_pos long, g_name string")
    got = split_join(left, right, ["run", "name"], ["g_run", "g_name"], how, "pos", join_width)
    cond = (left["run"] == right["g_run"]) & left["name"].eqNullSafe(right["g_name"])
    exp = left.join(right, cond, how)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, exp.collect()), key=repr)


def test_split_join_with_many_equally_frequent_keys(spark):
    left = spark.range(4000).selectExpr("id AS pos", "id % 200 AS k")
    right = spark.range(150).selectExpr("id AS g_k", "id * 2 AS v")
    got = split_join(left, right, ["k"], ["g_k"], width=500)
    assert got.count() == 3000 and got.filter("k <> g_k OR v <> 2 * k").count() == 0


def test_top_n_per_group_keeps_ties_and_nulls_last(spark):
    rows = [("x", "a", 3.0), ("x", "b", 3.0), ("x", "c", 1.0), ("x", "d", None),
            ("y", "e", None), ("y", "f", None), (None, "g", 2.0)]
    df = spark.createDataFrame(rows, "grp string, name string, v double")
    got = top_n_per_group(df, ["grp"], [F.desc_nulls_last("v")], 1)
    assert sorted(r.name for r in got.collect()) == ["a", "b", "e", "f", "g"]


@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_top_values_per_group_equals_rank(spark, n):
    # Many ties, null values and a null group.
    df = spark.range(600).selectExpr("id", "nullif(id % 3, 2) AS grp", "nullif(CAST(id % 7 AS double), 6) AS v") \
        .union(spark.createDataFrame([(700, 9, None), (701, 9, None), (702, 9, 1.0)], "id long, grp long, v double"))
    for order in (F.desc_nulls_last("v"), F.asc_nulls_first("v")):
        want = top_n_per_group(df, ["grp"], [order], n)
        got = top_values_per_group(df, ["grp"], "v", order, n)
        assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.collect())


def test_profiles_count_nulls_and_repeats(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, None), ("b", 2)], "s string, n int")
    nulls = {r.column_name: r.null_count for r in profile_nulls(df).collect()}
    dups = {r.column_name: r.duplicate_count for r in profile_duplicates(df).collect()}
    assert nulls == {"s": 1, "n": 2}
    assert dups == {"s": 1, "n": 1}
    empty = spark.createDataFrame([], "s string, n int")
    assert {r.null_count for r in profile_nulls(empty).collect()} == {0}
    assert {r.duplicate_count for r in profile_duplicates(empty).collect()} == {0}
    assert count_distinct_values(df, "s", "n").first().n == 3


def test_list_to_text_renders_like_the_warehouse(spark):
    cases = [(["Europe", "Asia"], "", "Europe', 'Asia"),
             (["St. Ann's"], '"', "St. Ann's"),
             (["St. Ann's"], "", '"St. Ann\'s"'),
             (["Alpha", "Beta"], '"', "Alpha', 'Beta"),
             ([], "", ""),
             (None, "", None),
             (["say \"hi\" it's"], "", "say \"hi\" it\\'s"),
             (["back\\slash", "x"], "", "back\\\\slash', 'x"),
             (["", "x"], "", ", 'x")]
    df = spark.createDataFrame([(c[0],) for c in cases], "l array<string>")
    for (values, extra, expected), row in zip(cases, df.collect()):
        one = spark.createDataFrame([(values,)], "l array<string>")
        chars = [extra] if extra else []
        assert one.select(list_to_text("l", *chars)).first()[0] == expected, values


def test_split_list_does_not_trim_and_escapes(spark):
    df = spark.createDataFrame([("English, French",), ("a.b",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(split_list("s", ",")).collect()]
    assert got == [["English", " French"], ["a.b"], [""], None]
    dotted = df.select(split_list("s", ".")).collect()[1][0]
    assert dotted == ["a", "b"]


def test_half_up_percent_is_exact(spark):
    pairs = [(59, 250, 23.6), (1, 3, 33.33), (2, 3, 66.67), (1, 800, 0.13), (5, 250, 2.0),
             (1, 0, None), (0, 7, 0.0), (7, 7, 100.0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a long, b long")
    got = [r[0] for r in df.select(half_up_percent("a", "b")).collect()]
    assert got == [p[2] for p in pairs]


def test_approx_distinct_covers_every_column_even_when_empty(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), (None, 2)], "s string, n int")
    assert {r.column_name: r.approx_distinct for r in approx_distinct(df).collect()} == {"s": 2, "n": 2}
    empty = df.limit(0)
    assert {r.column_name: r.approx_distinct for r in approx_distinct(empty).collect()} == {"s": 0, "n": 0}


def test_region_shares_match_the_published_split(spark):
    split = {"Africa": 59, "Americas": 56, "Europe": 53, "Asia": 50, "Oceania": 27, "Antarctic": 5}
    df = spark.createDataFrame([(r,) for r, n in split.items() for _ in range(n)], "region string")
    got = {r.region: (r.n_countries, r.pct) for r in region_distribution(df).collect()}
    assert got == {"Africa": (59, 23.6), "Americas": (56, 22.4), "Europe": (53, 21.2),
                   "Asia": (50, 20.0), "Oceania": (27, 10.8), "Antarctic": (5, 2.0)}


@pytest.mark.parametrize("width", [1, 2, 100])
def test_running_total_equals_window_sum(spark, width):
    rnd = random.Random(5)
    rows = [(g, i, rnd.randint(0, 9)) for g in range(3) for i in range(25)]
    df = spark.createDataFrame(rows, "g int, i long, v long")
    got = running_total(df, ["g"], "i", "v", "t", width=width)
    w = Window.partitionBy("g").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.withColumn("t", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_split_list_can_trim(spark):
    df = spark.createDataFrame([("Arabic, French ,  Dutch",)], "s string")
    assert df.select(split_list("s", ",", trim=True)).first()[0] == ["Arabic", "French", "Dutch"]
