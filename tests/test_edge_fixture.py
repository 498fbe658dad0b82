"""Golden answers on a nine-territory fixture where every quirk of the flat table shows.

All territories, names and values are made up for the test.

- Brevia lists the euro second and French second; Coldrock has empty maps and
  inherits Brevia's currency code, symbol and languages; Estmark has no
  currency key and inherits from Ghost, which the join then drops.
- Dunmar has an apostrophe in its capital and two dialling suffixes.
- Farland and Gorvia tie on area; Gorvia has no official name.
- Orphan exists only in the geography feed and must not appear.
"""

import datetime as dt

import pytest

from terralens.plans import build, runs, typed, warehouse

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)
PROFILE_SCHEMA = (
    "record_id long, run_id long, pos long, fetched_at timestamp, landed_at timestamp, "
    "name struct<common: string, official: string>, independent boolean, unMember boolean, "
    "startOfWeek string, currencies array<struct<code: string, name: string, symbol: string>>, "
    "idd struct<root: string, suffixes: array<string>>, capital array<string>, "
    "languages array<struct<code: string, name: string>>, region string, subregion string")
GEOGRAPHY_SCHEMA = (
    "record_id long, run_id long, pos long, fetched_at timestamp, landed_at timestamp, "
    "name struct<common: string>, area double, population long, continents array<string>")

EUR = ("EUR", "Euro", "€")
PROFILE = [
    # common, official, independent, unMember, week, currencies, root, suffixes, capital, languages, region, subregion
    ("Aldora", "Republic of Aldora", True, True, "monday", [EUR], "+3", ["3"], ["Port Aldo"],
     [("fra", "French")], "Europe", "Western Europe"),
    ("Brevia", "Union of Brevia", True, True, "sunday", [("ZAR", "Rand", "R"), EUR], "+2", ["7"],
     ["Alpha", "Beta"], [("eng", "English"), ("fra", "French")], "Africa", "Southern Africa"),
    ("Coldrock", "Coldrock Territory", False, False, "monday", [], "", [], [], [], "Antarctic", ""),
    ("Dunmar", "Isles of Dunmar", True, True, "sunday", [("USD", "Dollar", "$")], "+1", ["201", "202"],
     ["St. Ann's"], [("spa", "Spanish"), ("eng", "English")], "Americas", "Caribbean"),
    ("Ghost", "State of Ghost", True, True, "monday", [("GBP", "Pound", "£")], "+4", ["4"], ["Mist"],
     [("eng", "English")], "Europe", "Western Europe"),
    ("Estmark", "Estmark Federation", None, False, "saturday", None, "+7", ["9"], ["Ost"],
     [("rus", "Russian")], "Europe", "Eastern Europe"),
    ("Farland", "Kingdom of Farland", True, True, "monday", [EUR], "+3", ["2"], ["Farby"],
     [("deu", "German"), ("eng", "English"), ("fra", "French")], "Europe", "Western Europe"),
    ("Gorvia", None, True, True, "monday", [EUR], "+3", ["53"], ["Gor"], [("eng", "English")],
     "Europe", "Western Europe"),
]
GEOGRAPHY = [
    ("Gorvia", 300.0, 50, ["Europe"]), ("Orphan", 99999.0, 1, ["Oceania"]),
    ("Farland", 300.0, 1100, ["Europe"]), ("Estmark", 17000.0, 14000, ["Europe", "Asia"]),
    ("Dunmar", 0.44, 90, ["North America"]), ("Coldrock", 14000.0, 0, ["Antarctica"]),
    ("Brevia", 1200.0, 5000, ["Africa"]), ("Aldora", 500.0, 6000, ["Europe"]),
]


@pytest.fixture(scope="module")
def feeds(spark):
    p_rows = [(i + 1, 1, i, T0, T0 + dt.timedelta(seconds=i), (c, o), ind, un, week, cur,
               (root, suf), cap, langs, reg, sub)
              for i, (c, o, ind, un, week, cur, root, suf, cap, langs, reg, sub) in enumerate(PROFILE)]
    # A repeated delivery of Aldora that landed later with other values: it must be ignored.
    p_rows.append((99, 1, 0, T0, T0 + dt.timedelta(days=3), ("Aldora", "Wrong"), False, False,
                   "friday", [], ("", []), [], [], "Nowhere", ""))
    g_rows = [(i + 1, 1, i, T0, T0, (c,), a, pop, cont) for i, (c, a, pop, cont) in enumerate(GEOGRAPHY)]
    return (spark.createDataFrame(p_rows, PROFILE_SCHEMA), spark.createDataFrame(g_rows, GEOGRAPHY_SCHEMA))


@pytest.fixture(scope="module")
def flat(feeds):
    return build.build_country_data(*feeds, width=2, join_width=1).drop("run_id").cache()


def test_flat_table(flat):
    got = [tuple(r) for r in flat.orderBy("countryId").select(
        "countryId", "commonName", "currencyCode", "currencyName", "currencySymbol", "capital",
        "languages", "continents", "idd").collect()]
    assert got == [
        (1, "Aldora", "EUR", "Euro", "€", "Port Aldo", "French", "Europe", "+33"),
        (2, "Brevia", "ZAR", "Rand", "R", "Alpha', 'Beta", "English, French", "Africa", "+27"),
        (3, "Coldrock", "ZAR", None, "R", "", "English, French", "Antarctica", ""),
        (4, "Dunmar", "USD", "Dollar", "$", "St. Ann's", "Spanish, English", "North America", "+1201', '202"),
        (5, "Estmark", "GBP", None, "£", "Ost", "Russian", "Europe', 'Asia", "+79"),
        (6, "Farland", "EUR", "Euro", "€", "Farby", "German, English, French", "Europe", "+32"),
        (7, "Gorvia", "EUR", "Euro", "€", "Gor", "English", "Europe", "+353"),
    ]


def _one(df):
    return df.first()[0]


def test_counts(flat):
    assert _one(warehouse.english_speaking_count(flat)) == 2
    assert _one(warehouse.french_speaking_count(flat)) == 1
    assert _one(warehouse.multilingual_count(flat)) == 4
    assert _one(warehouse.euro_country_count(flat)) == 2
    assert _one(warehouse.un_member_count(flat)) == 4
    assert _one(warehouse.non_un_member_count(flat)) == 2
    assert _one(warehouse.non_independent_count(flat)) == 1
    assert _one(warehouse.non_monday_week_count(flat)) == 3
    assert _one(warehouse.western_europe_count(flat)) == 3


def test_rankings(flat):
    per_cont = [tuple(r) for r in warehouse.countries_per_continent(flat).collect()]
    assert per_cont == [("Africa", 1), ("Antarctica", 1), ("Europe", 3), ("Europe', 'Asia", 1),
                        ("North America", 1)]
    assert [r.commonName for r in warehouse.largest_by_area(flat).collect()] == \
        ["Estmark", "Coldrock", "Brevia", "Aldora", "Farland"]
    assert [r.commonName for r in warehouse.smallest_by_area(flat).collect()] == \
        ["Dunmar", "Farland", "Gorvia", "Aldora", "Brevia"]
    assert warehouse.largest_per_continent(flat).count() == 7
    assert {r.commonName for r in warehouse.largest_per_continent(flat, 1).collect()} == \
        {"Aldora", "Brevia", "Coldrock", "Dunmar", "Estmark"}
    assert {r.commonName for r in warehouse.least_populous_per_continent(flat).collect()} == \
        {"Brevia", "Coldrock", "Dunmar", "Estmark", "Farland", "Gorvia"}


def test_distributions(flat):
    cur = sorted(tuple(r) for r in warehouse.top_currencies_per_region(flat).collect())
    assert cur == [("Africa", "Rand", 1), ("Americas", "Dollar", 1), ("Europe", "Euro", 3)]
    reg = sorted(tuple(r) for r in warehouse.region_distribution(flat).collect())
    assert reg == [("Africa", 1, 14.29), ("Americas", 1, 14.29), ("Antarctic", 1, 14.29),
                   ("Europe", 4, 57.14)]


def test_profiles(flat):
    nulls = {r.column_name: r.null_count for r in warehouse.warehouse_profile_nulls(flat).collect()}
    assert {k: v for k, v in nulls.items() if v} == {"currencyName": 2, "officialName": 1, "independent": 1}
    dups = {r.column_name: r.duplicate_count for r in warehouse.warehouse_profile_duplicates(flat).collect()}
    assert dups["unNumber"] == 5 and dups["startOfWeek"] == 4 and dups["independent"] == 4
    assert dups["currencyCode"] == 3 and dups["region"] == 3 and dups["subregion"] == 2
    assert dups["languages"] == 1 and dups["area"] == 1 and dups["countryId"] == 0


def test_typed_answers(feeds):
    counts = typed.typed_language_counts(*feeds, join_width=1).first()
    assert (counts.english, counts.french, counts.multilingual) == (3, 3, 3)
    per_cont = sorted((r.continent, r.n_countries) for r in
                      typed.typed_countries_per_continent(*feeds, join_width=1).collect())
    assert per_cont == [("Africa", 1), ("Antarctica", 1), ("Asia", 1), ("Europe", 4), ("North America", 1)]
    codes = sorted((r.commonName, r.code_no, r.code) for r in typed.dialling_codes(*feeds).collect()
                   if r.commonName == "Dunmar")
    assert codes == [("Dunmar", 1, "+1201"), ("Dunmar", 2, "+1202")]
    caps = {r.capital for r in typed.capital_cities(*feeds).collect()}
    assert "St. Ann's" in caps and "Alpha" in caps and "Beta" in caps


def test_match_reports(feeds):
    summary = runs.run_match_summary(*feeds).first()
    assert (summary.profile_records, summary.geography_records, summary.joined_rows,
            summary.profile_unmatched, summary.geography_unmatched) == (8, 8, 7, 1, 1)
    unmatched = sorted((r.feed, r.commonName) for r in runs.unmatched_feed_records(*feeds, join_width=1).collect())
    assert unmatched == [("geography", "Orphan"), ("profile", "Ghost")]
    carried = runs.carried_values_report(*feeds).first()
    assert (carried.n_rows, carried.currency_carried, carried.languages_carried,
            carried.currency_missing) == (7, 2, 1, 0)


def test_empty_warehouse_gives_zero_counts(spark, flat):
    empty = flat.limit(0)
    assert _one(warehouse.english_speaking_count(empty)) == 0
    assert _one(warehouse.continent_group_count(empty)) == 0
    assert warehouse.countries_per_continent(empty).count() == 0
    assert warehouse.largest_per_continent(empty).count() == 0


def test_table_columns(feeds, flat):
    assert flat.columns == build.FLAT_COLUMNS
    assert build.build_countries(*feeds).columns == ["run_id", *build.TYPED_COLUMNS]
