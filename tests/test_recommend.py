"""The recommender against a brute-force scoring of a small warehouse built here.

All territories are made up for the test. Repeated loads, a NULL population,
NULL languages and a variant that changed between loads are included.
"""

from terralens.plans.recommend import (
    CURRENCY_POINTS,
    INDEPENDENT_POINTS,
    LANGUAGE_POINTS,
    POPULATION_POINTS,
    REGION_POINTS,
    Preferences,
    recommend_destinations,
    score_destinations,
)

COLUMNS = ("startOfWeek string, commonName string, officialName string, independent boolean, "
           "unNumber boolean, currencyCode string, currencyName string, currencySymbol string, "
           "capital string, region string, subregion string, languages string, area double, "
           "population long, continents string, idd string, countryId long")


def _row(name, region, languages, currency, population, independent, cid):
    return ("monday", name, f"Republic of {name}", independent, True, "X", currency, "x", "C",
            region, "Sub", languages, 1.0, population, region, "+1", cid)


ROWS = [
    _row("Alma", "Europe", "French", "Euro", 100, True, 1),
    _row("Alma", "Europe", "French", "Euro", 100, True, 1),       # loaded again
    _row("Alma", "Europe", "French", "Euro", 120, True, 1),       # population changed once
    _row("Bora", "Africa", "Arabic, French", "Dinar", 5_000, True, 2),
    _row("Cova", "Asia", "English", "Euro", 50, False, 3),
    _row("Duna", "Europe", None, "Krone", None, True, 4),
    _row("Elva", "Oceania", "Tongan", "Pa'anga", 90, None, 5),
]


def _brute(prefs):
    variants = {}
    for r in ROWS:
        key = (r[1], r[2], r[9])
        variants.setdefault(key, []).append(r)
    scores = {}
    for key, rows in variants.items():
        counts = {}
        for r in rows:
            counts[r] = counts.get(r, 0) + 1
        best = max(counts, key=lambda r: (counts[r], r[13] if r[13] is not None else -1))
        langs = [x.strip() for x in best[11].split(",")] if best[11] is not None else []
        pop = best[13]
        score = (LANGUAGE_POINTS * (prefs.language in langs)
                 + REGION_POINTS * (best[9] in prefs.regions)
                 + CURRENCY_POINTS * (best[6] == prefs.currency)
                 + POPULATION_POINTS * (pop is not None and pop <= prefs.max_population)
                 + INDEPENDENT_POINTS * (best[3] is True))
        scores[key[0]] = (score, pop)
    return scores


def test_scores_match_brute_force(spark):
    cd = spark.createDataFrame(ROWS, COLUMNS)
    prefs = Preferences(language="French", regions=("Europe",), currency="Euro", max_population=1000)
    got = {r.commonName: (r.score, r.population) for r in score_destinations(cd, prefs).collect()}
    assert got == _brute(prefs)


def test_top_k_order_and_independence_filter(spark):
    cd = spark.createDataFrame(ROWS, COLUMNS)
    prefs = Preferences(language="French", regions=("Europe",), currency="Euro", max_population=1000,
                        independent_only=True)
    top = [r.commonName for r in recommend_destinations(cd, prefs, k=3).collect()]
    assert top == ["Alma", "Bora", "Duna"]
