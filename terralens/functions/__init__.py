"""Column functions: list rendering, first map entry, splitting, percentages."""

from terralens.functions.lists import (
    dialling_codes,
    dialling_text,
    empty_if_null,
    entry_names,
    first_entry,
    half_up_percent,
    join_list,
    list_length,
    list_to_text,
    non_empty,
    quote_element,
    split_list,
    strip_chars,
    usable_first_currency,
)

__all__ = [
    "dialling_codes", "dialling_text", "empty_if_null", "entry_names", "first_entry",
    "half_up_percent", "join_list", "list_length", "list_to_text", "non_empty",
    "quote_element", "split_list", "strip_chars", "usable_first_currency",
]
