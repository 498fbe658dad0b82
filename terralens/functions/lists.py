"""Column functions for the feeds' lists and maps.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions`` only, so they run in the JVM and never call Python
per row. Per-element lambdas (``transform``) are evaluated without generated
code, so the common cases avoid them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse's list text: each element quoted, joined by comma and space,
# then these characters trimmed from both ends of the whole text.
LIST_SEPARATOR = ", "
SINGLE_QUOTE = "'"
DOUBLE_QUOTE = '"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_entry(entries: Column | str) -> Column:
    """First element of an ordered entry list; NULL when absent or empty."""
    return F.try_element_at(_col(entries), F.lit(1))


def usable_first_currency(currencies: Column | str) -> Column:
    """First currency entry as ``struct(code, name, symbol)`` if its code is non-empty.

    A feed record whose currency object is absent, empty, or whose first key is
    the empty string has no usable currency and gives NULL.
    """
    first = first_entry(currencies)
    code = first.getField("code")
    return F.when(code.isNotNull() & (code != F.lit("")),
                  F.struct(code.alias("code"),
                           first.getField("name").alias("name"),
                           first.getField("symbol").alias("symbol")))


def entry_names(entries: Column | str, field: str = "name") -> Column:
    """One field of every entry, in entry order; NULL stays NULL.

    A field of an array of structs is extracted in generated code, without a
    per-element lambda.
    """
    return _col(entries).getField(field)


def join_list(values: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Join strings with ``sep``."""
    return F.array_join(_col(values), sep)


def non_empty(values: Column | str) -> Column:
    """True when a list is present and has at least one element."""
    c = _col(values)
    return c.isNotNull() & (F.size(c) > 0)


def quote_element(x: Column) -> Column:
    """Quote a list element the way list text shows it.

    Backslashes are doubled. Single quotes stand around the element, unless it
    holds a single quote and no double quote; then double quotes. If it holds
    both, its single quotes get a backslash.
    """
    escaped = F.replace(x, F.lit("\\"), F.lit("\\\\"))
    single = F.replace(escaped, F.lit(SINGLE_QUOTE), F.lit("\\" + SINGLE_QUOTE))
    use_double = x.contains(SINGLE_QUOTE) & ~x.contains(DOUBLE_QUOTE)
    return F.when(use_double, F.concat(F.lit(DOUBLE_QUOTE), escaped, F.lit(DOUBLE_QUOTE))) \
        .otherwise(F.concat(F.lit(SINGLE_QUOTE), single, F.lit(SINGLE_QUOTE)))


def strip_chars(text: Column | str, *char_sets: str) -> Column:
    """Trim each set of characters from both ends, one set after another."""
    out = _col(text)
    for chars in char_sets:
        out = F.btrim(out, F.lit(chars))
    return out


def list_to_text(values: Column | str, *extra_strip: str) -> Column:
    """Render a list as warehouse text.

    Elements are quoted (see ``quote_element``), joined by ``", "``, and single
    quotes are trimmed from both ends; ``extra_strip`` sets are trimmed after
    that. An empty list gives the empty string; NULL stays NULL. Inner quotes
    survive, so ``["Europe", "Asia"]`` becomes ``Europe', 'Asia``.

    When no element holds a single quote or a backslash, every element takes
    single quotes as it is, so the list is joined with ``"', '"`` in generated
    code; only other lists quote element by element.
    """
    c = _col(values)
    quoted_sep = SINGLE_QUOTE + LIST_SEPARATOR + SINGLE_QUOTE
    plain = F.concat(F.lit(SINGLE_QUOTE), F.array_join(c, quoted_sep), F.lit(SINGLE_QUOTE))
    together = F.array_join(c, "")
    special = together.contains(SINGLE_QUOTE) | together.contains("\\")
    per_element = F.array_join(F.transform(c, quote_element), LIST_SEPARATOR)
    joined = F.when(special, per_element).otherwise(plain)
    return strip_chars(joined, SINGLE_QUOTE, *extra_strip)


def dialling_text(root: Column | str, suffixes: Column | str) -> Column:
    """Flat dialling code: the root once, then the rendered suffix list."""
    return F.concat(_col(root), list_to_text(suffixes))


def dialling_codes(root: Column | str, suffixes: Column | str) -> Column:
    """Every full dialling code: root followed by each suffix, in order.

    A NULL root counts as the empty string; no suffixes give an empty list.
    """
    r = F.coalesce(_col(root), F.lit(""))
    return F.transform(F.coalesce(_col(suffixes), F.array().cast("array<string>")),
                       lambda s: F.concat(r, s))


def split_list(text: Column | str, sep: str = ",", trim: bool = False) -> Column:
    """Split on a literal delimiter. Tokens are not trimmed unless asked."""
    parts = F.split(_col(text), re.escape(sep), -1)
    if trim:
        parts = F.transform(parts, lambda part: F.trim(part))
    return parts


def list_length(values: Column | str) -> Column:
    """Number of elements as ``bigint``; NULL for a NULL list."""
    return F.size(_col(values)).cast("long")


def empty_if_null(values: Column | str, element_type: str = "string") -> Column:
    """Replace a NULL list with an empty one."""
    return F.coalesce(_col(values), F.array().cast(f"array<{element_type}>"))


def half_up_percent(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` rounded half up to two decimals, exactly.

    Integer arithmetic avoids binary-float rounding surprises: the result is
    ``floor((20000 * part + whole) / (2 * whole)) / 100``.
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    scaled = F.floor((p * F.lit(20000) + w) / (w * F.lit(2)))
    return F.when(w > 0, scaled / F.lit(100.0))
