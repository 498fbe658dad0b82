"""Turning the appended warehouse table into a clean one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralens.plans.loads import stage, write_rows

REPAIRED_TABLE = "staging.country_data_repaired"


def text_to_list(text: Column | str) -> Column:
    """The list that a warehouse list text stands for; empty text is an empty list.

    Reverses ``functions.lists.list_to_text``: elements end where a quote, a
    comma, a space and a quote follow each other, and backslashes before a
    backslash or a single quote go.
    """
    inner = F.btrim(text, F.lit('"'))
    parts = F.transform(F.split(inner, """['"], ['"]"""), lambda x: F.regexp_replace(x, r"\\([\\'])", "$1"))
    return F.when(F.col(text) == "", F.array().cast("array<string>")).otherwise(parts)


def repaired_rows(cd: DataFrame) -> DataFrame:
    """Every distinct record with real lists and only its own currency, and how many stored rows it had.

    Equal rows are counted before their texts are parsed, so a record that was
    loaded many times is repaired once.
    """
    once = cd.drop("countryId")
    once = once.groupBy(*once.columns).agg(F.count("*").alias("n_rows"))
    own = F.col("currencyName").isNotNull()
    languages = F.when(F.col("languages") == "", F.array().cast("array<string>")).otherwise(F.split("languages", ", "))
    clean = once.select(
        "startOfWeek", "commonName", "officialName", "independent", F.col("unNumber").alias("unMember"),
        F.when(own, F.col("currencyCode")).alias("currencyCode"), "currencyName",
        F.when(own, F.col("currencySymbol")).alias("currencySymbol"), text_to_list("capital").alias("capital"), "region",
        "subregion", languages.alias("languages"), "area", "population", text_to_list("continents").alias("continents"), "idd",
        "n_rows")
    return clean.groupBy(*[c for c in clean.columns if c != "n_rows"]).agg(F.sum("n_rows").alias("n_rows"))


def repair_warehouse(cd: DataFrame, table: str = REPAIRED_TABLE, location: str | None = None) -> DataFrame:
    """Write ``repaired_rows`` to ``table`` in place of its earlier contents and return it; ``cd`` stays as it is."""
    rows = stage(repaired_rows(cd))
    write_rows(rows, table, overwrite=True, location=location, partition_by=())
    return cd.sparkSession.table(table).select(*rows.columns)
