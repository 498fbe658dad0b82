"""Building the country tables from the decoded feeds.

Inputs are the decoded profile and geography records of any number of feed
runs (the landed tables, or records parsed from raw responses). A record
delivered twice counts once, as its first landed copy.

The flat table keeps the warehouse's historical quirks on purpose, because
every warehouse query depends on them:

- A record without a usable first currency (currency object absent or empty,
  or first code empty) shows no currency name, but repeats the code and symbol
  of the last earlier record of its run that had one. A record without
  languages repeats the last earlier language text of its run. The walk covers
  all of the run's profile records by position, paired or not.
- Lists become text: quoted elements joined by ``", "`` with the outer quotes
  trimmed, so ``["Europe", "Asia"]`` reads ``Europe', 'Asia``.
- The dialling code is the root once, followed by the rendered suffixes.

The typed table holds the same rows and ids with real lists and no carried
values.

Plan shape: names are paired with the positions of the records alone, and the
name join splits every name by position. The pairs then join their profile
records in position buckets of each run, where one sort serves de-duplication,
the carry-forward walk and ``countryId``, which numbers the pairs of each run by
profile position, then geography position. So no run ever lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralens.functions.lists import (
    dialling_codes,
    dialling_text,
    empty_if_null,
    entry_names,
    join_list,
    list_to_text,
    non_empty,
    usable_first_currency,
)
from terralens.operators.joins import JOIN_WIDTH, null_safe_condition, split_join
from terralens.operators.ordered import (
    BUCKET,
    DEFAULT_BUCKET_WIDTH,
    carry_forward,
    first_delivery,
    rows_before_buckets,
    values_before_buckets,
    with_order_bucket,
)

RUN = "run_id"
FIRST_LANDED = ["landed_at", "record_id"]  # earliest landing first, then smallest record id
CARRIED = ["codeSymbol", "languageText"]  # taken from an earlier record where one has none

FLAT_COLUMNS = ["startOfWeek", "commonName", "officialName", "independent", "unNumber",
                "currencyCode", "currencyName", "currencySymbol", "capital", "region",
                "subregion", "languages", "area", "population", "continents", "idd", "countryId"]
TYPED_COLUMNS = ["startOfWeek", "commonName", "officialName", "independent", "unMember",
                 "currencyCode", "currencyName", "currencySymbol", "capital", "region",
                 "subregion", "languages", "area", "population", "continents", "idd", "countryId"]


def first_landed_geography(geography: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Geography records, one per (run, position): run_id, pos, nameCommon, area, population, continents."""
    cols = [RUN, "pos", F.col("name.common").alias("nameCommon"), "area", "population", "continents"]
    if not deduplicate:
        return geography.select(*cols)
    rows = first_delivery(geography.select(*cols, *FIRST_LANDED), [RUN, "pos"], FIRST_LANDED)
    return rows.drop(*FIRST_LANDED)


def profile_walk(profile: DataFrame, deduplicate: bool = True, carry: bool = True,
                 width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Profile records, one per (run, position), with the carried currency and language values.

    Columns: run_id, pos, startOfWeek, commonName, officialName, independent,
    unMember, iddRoot, iddSuffixes, capital, region, subregion,
    ``currency`` (the usable first currency or NULL), ``languageNames`` (list
    or NULL), ``languageText`` (joined names, NULL when the list is NULL or
    empty) and, with ``carry``, ``codeSymbol_carried`` and
    ``languageText_carried``.
    """
    rows = _first_landed_profile(profile, deduplicate, width)
    if carry:
        rows = carry_forward(rows, [RUN], "pos", CARRIED, width, bucket_col=BUCKET)
    return rows.drop(BUCKET)


def _profile_rows(profile: DataFrame, *extra: str) -> DataFrame:
    """Every delivered profile record with the columns of ``profile_walk`` before any are carried, and ``extra`` ones."""
    rows = profile.select(
        RUN, "pos", *extra, "startOfWeek",
        F.col("name.common").alias("commonName"), F.col("name.official").alias("officialName"),
        "independent", "unMember",
        F.col("idd.root").alias("iddRoot"), F.col("idd.suffixes").alias("iddSuffixes"),
        "capital", "region", "subregion",
        usable_first_currency("currencies").alias("currency"),
        entry_names("languages").alias("languageNames"),
        F.when(non_empty("languages"), join_list(entry_names("languages"))).alias("languageText"))
    return rows.withColumn("codeSymbol", _code_and_symbol(F.col("currency")))


def _code_and_symbol(currency: Column) -> Column:
    return F.when(currency.isNotNull(), F.struct(currency["code"].alias("code"), currency["symbol"].alias("symbol")))


def _first_landed_profile(profile: DataFrame, deduplicate: bool, width: int) -> DataFrame:
    """Profile records, one per (run, position), in position buckets."""
    extra = FIRST_LANDED if deduplicate else []
    rows = with_order_bucket(_profile_rows(profile, *extra), [RUN], "pos", width)
    return first_delivery(rows, [RUN, BUCKET, "pos"], FIRST_LANDED).drop(*extra) if deduplicate else rows


def profile_name_keys(profile: DataFrame) -> DataFrame:
    """(run_id, pos, commonName) of every profile record: tells the name join cheaply where each name occurs."""
    return profile.select(RUN, "pos", F.col("name.common").alias("commonName"))


def pair_records(walked: DataFrame, geography: DataFrame, name_keys: DataFrame | None = None,
                 join_width: int = JOIN_WIDTH) -> DataFrame:
    """Same-run pairs of profile and geography records with equal names (NULL matches NULL).

    ``walked`` comes from ``profile_walk`` and ``geography`` from
    ``first_landed_geography``. A name on m profile and n geography records of
    a run gives m * n pairs. Geography columns are prefixed ``g_``.
    """
    geo = geography.select(*[F.col(c).alias(f"g_{c}") for c in geography.columns])
    return split_join(walked, geo, [RUN, "commonName"], [f"g_{RUN}", "g_nameCommon"], "inner", "pos", join_width,
                      name_keys)


def unnumbered_pairs(profile: DataFrame, geography: DataFrame, deduplicate: bool = True,
                     carry: bool = True, width: int = DEFAULT_BUCKET_WIDTH,
                     join_width: int = JOIN_WIDTH) -> DataFrame:
    """Pairs of every run, without ids: for reports that only count or group them."""
    walked = profile_walk(profile, deduplicate, carry, width)
    geo = first_landed_geography(geography, deduplicate)
    return pair_records(walked, geo, profile_name_keys(profile), join_width)


def numbered_pairs(profile: DataFrame, geography: DataFrame, deduplicate: bool = True,
                   carry: bool = True, width: int = DEFAULT_BUCKET_WIDTH,
                   join_width: int = JOIN_WIDTH) -> DataFrame:
    """Pairs of every run with ``countryId``: 1, 2, ... by profile pos, then geography pos.

    Names are paired first, with no more of a profile record than its position.
    The pairs are then sorted in behind their records, and take over the
    records' values. So whole records are shuffled and sorted once. Without
    ``deduplicate``, no position may occur twice in a run.
    """
    texts = _profile_rows(profile, *(FIRST_LANDED if deduplicate else []))
    narrow = _first_landed_whole(texts, ["commonName", *(CARRIED if carry else [])], deduplicate, width)
    names = narrow.select(RUN, "pos", "commonName")
    geo = first_landed_geography(geography, False) if not deduplicate else _first_landed_whole(
        geography.withColumn("nameCommon", F.col("name.common")), ["nameCommon", "area", "population", "continents"],
        True, width).drop(BUCKET)
    pairs = pair_records(names, geo, profile_name_keys(profile), join_width).drop("commonName", f"g_{RUN}", "g_nameCommon")
    landed = FIRST_LANDED if deduplicate else []
    records = _profile_rows(profile, *landed).drop("codeSymbol", "languageNames" if carry else "languageText")
    record = F.struct(*[c for c in records.columns if c not in (RUN, "pos", *landed)]).alias("record")
    rows = records.select(RUN, "pos", *landed, record, F.lit(False).alias("_paired")) \
        .unionByName(pairs.withColumn("_paired", F.lit(True)), allowMissingColumns=True)
    rows = with_order_bucket(rows, [RUN], "pos", width)

    order = ["_paired", *landed, "g_pos"]
    of_record = Window.partitionBy(RUN, BUCKET, "pos").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(RUN, BUCKET).orderBy("pos", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = {"_rank": F.count_if("_paired").over(so_far)}
    rows = rows.withColumn("record", F.first("record").over(of_record))
    if carry:
        values = {"codeSymbol": _code_and_symbol(F.col("record.currency")), "languageText": F.col("record.languageText")}
        found |= {f"_in_{c}": F.last(values[c], ignorenulls=True).over(so_far) for c in CARRIED}
    out = rows.withColumns(found).filter("_paired")

    offsets = rows_before_buckets(pairs_per_bucket(names, geo, width), [RUN])
    out = out.join(offsets, (out[RUN] == offsets[f"_o_{RUN}"]) & (out[BUCKET] == offsets[f"_o_{BUCKET}"]), "left")
    if carry:
        seeds = values_before_buckets(narrow, [RUN], "pos", CARRIED)
        out = out.join(seeds, (out[RUN] == seeds[f"_s_{RUN}"]) & (out[BUCKET] == seeds[f"_s_{BUCKET}"]), "left")
    return out.select(RUN, "pos", "record.*", *[c for c in pairs.columns if c.startswith("g_")],
                      *[F.coalesce(f"_in_{c}", f"_seed_{c}").alias(f"{c}_carried") for c in CARRIED if carry],
                      (F.col("_offset") + F.col("_rank")).cast("long").alias("countryId"))


def _first_landed_whole(rows: DataFrame, columns: list[str], deduplicate: bool, width: int) -> DataFrame:
    """Some columns of records, one per (run, position), in position buckets.

    The columns are kept together while records are shuffled, so that steps
    which read different ones share the shuffle.
    """
    if not deduplicate:
        return with_order_bucket(rows.select(RUN, "pos", *columns), [RUN], "pos", width)
    landed = rows.select(RUN, "pos", F.struct(*columns).alias("kept"), F.struct(*FIRST_LANDED).alias("landed"))
    first = with_order_bucket(landed, [RUN], "pos", width).groupBy(RUN, BUCKET, "pos").agg(F.min_by("kept", "landed").alias("kept"))
    return first.select(RUN, BUCKET, "pos", "kept.*")


def pairs_per_bucket(names: DataFrame, geography: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """How many pairs each position bucket has, from the number of records per name, without pairing any."""
    bucket = F.floor(F.col("pos") / F.lit(width)).alias(BUCKET)
    mine = names.groupBy(RUN, bucket, "commonName").agg(F.count("*").alias("_mine"))
    theirs = geography.groupBy(F.col(RUN).alias("_run"), F.col("nameCommon").alias("_name")).agg(F.count("*").alias("_theirs"))
    # Null-safe on the run too: then the names are read as for pairing, and Spark shuffles them once for both.
    met = mine.join(theirs, null_safe_condition(mine, theirs, [(RUN, "_run"), ("commonName", "_name")]))
    return met.groupBy(RUN, BUCKET).agg(F.sum(F.col("_mine") * F.col("_theirs")).alias("_size"))


def flat_columns(pairs: DataFrame, with_ids: bool = True) -> list:
    """The flat table's columns over ``numbered_pairs`` (or, without ids, ``unnumbered_pairs``) rows."""
    cols = [
        F.col(RUN), F.col("startOfWeek"), F.col("commonName"), F.col("officialName"),
        F.col("independent"), F.col("unMember").alias("unNumber"),
        F.col("codeSymbol_carried.code").alias("currencyCode"),
        F.col("currency.name").alias("currencyName"),
        F.col("codeSymbol_carried.symbol").alias("currencySymbol"),
        list_to_text("capital", '"').alias("capital"), F.col("region"), F.col("subregion"),
        F.col("languageText_carried").alias("languages"), F.col("g_area").alias("area"),
        F.col("g_population").alias("population"),
        list_to_text("g_continents").alias("continents"),
        dialling_text("iddRoot", "iddSuffixes").alias("idd"),
    ]
    return cols + [F.col("countryId")] if with_ids else cols


def typed_columns(pairs: DataFrame, with_ids: bool = True) -> list:
    """The typed table's columns over ``numbered_pairs`` (or, without ids, ``unnumbered_pairs``) rows."""
    cols = [
        F.col(RUN), F.col("startOfWeek"), F.col("commonName"), F.col("officialName"),
        F.col("independent"), F.col("unMember"),
        F.col("currency.code").alias("currencyCode"), F.col("currency.name").alias("currencyName"),
        F.col("currency.symbol").alias("currencySymbol"),
        empty_if_null("capital").alias("capital"), F.col("region"), F.col("subregion"),
        empty_if_null("languageNames").alias("languages"), F.col("g_area").alias("area"),
        F.col("g_population").alias("population"),
        empty_if_null("g_continents").alias("continents"),
        dialling_codes("iddRoot", "iddSuffixes").alias("idd"),
    ]
    return cols + [F.col("countryId")] if with_ids else cols


def typed_rows(profile: DataFrame, geography: DataFrame, with_ids: bool = True,
               deduplicate: bool = True, width: int = DEFAULT_BUCKET_WIDTH,
               join_width: int = JOIN_WIDTH) -> DataFrame:
    """Rows of the typed table; ``with_ids=False`` skips numbering for reports that do not show ids."""
    if with_ids:
        pairs = numbered_pairs(profile, geography, deduplicate, False, width, join_width)
    else:
        pairs = unnumbered_pairs(profile, geography, deduplicate, False, width, join_width)
    return pairs.select(*typed_columns(pairs, with_ids))


def build_country_data(profile: DataFrame, geography: DataFrame, deduplicate: bool = True,
                       width: int = DEFAULT_BUCKET_WIDTH,
                       join_width: int = JOIN_WIDTH) -> DataFrame:
    """The flat 17-column country table of every run, with ``run_id`` first."""
    pairs = numbered_pairs(profile, geography, deduplicate, True, width, join_width)
    return pairs.select(*flat_columns(pairs))


def build_countries(profile: DataFrame, geography: DataFrame, deduplicate: bool = True,
                    width: int = DEFAULT_BUCKET_WIDTH,
                    join_width: int = JOIN_WIDTH) -> DataFrame:
    """The typed country table of every run: real lists, nothing carried between records."""
    return typed_rows(profile, geography, True, deduplicate, width, join_width)


def flatten_profile(profile: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each first-landed profile record as the fourteen profile columns, with carried values."""
    w = profile_walk(profile, True, True, width)
    return w.select(
        RUN, "pos", "startOfWeek", "commonName", "officialName", "independent",
        F.col("unMember").alias("unNumber"),
        F.col("codeSymbol_carried.code").alias("currencyCode"),
        F.col("currency.name").alias("currencyName"),
        F.col("codeSymbol_carried.symbol").alias("currencySymbol"),
        "iddRoot", "iddSuffixes", "capital", "region", "subregion",
        F.col("languageText_carried").alias("languages"))


def flatten_geography(geography: DataFrame) -> DataFrame:
    """Each first-landed geography record: run_id, pos, nameCommon, area, population, continents."""
    return first_landed_geography(geography, True)


def join_feeds(profile: DataFrame, geography: DataFrame,
               join_width: int = JOIN_WIDTH) -> DataFrame:
    """Same-run name pairs: run_id, profile_pos, geography_pos, commonName."""
    walked = profile_walk(profile, True, False)
    pairs = pair_records(walked, first_landed_geography(geography), profile_name_keys(profile),
                         join_width)
    return pairs.select(RUN, F.col("pos").alias("profile_pos"),
                        F.col("g_pos").alias("geography_pos"), "commonName")
