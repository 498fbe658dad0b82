"""Which fields and JSON types the raw feeds hold, so that a changed service shows before a load."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralens.sources.responses import RUN_FEED

# Objects whose keys are data (currency and language codes), not field names.
KEYED_BY_DATA = ("currencies", "languages")
TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


class _Members(list):
    """An object's keys and values; a repeated key stays."""


def paths_and_types(element: str) -> set[tuple[str, str]]:
    """Every path in a JSON text with the types found there.

    ``a.b`` is key b of object a, ``a[]`` an item of list a, and ``*`` any key
    of an object in ``KEYED_BY_DATA``. The text itself has the empty path.
    """
    found, open_values = set(), [("", json.loads(element, object_pairs_hook=_Members))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, _Members):
            found.add((path, "object"))
            prefix = f"{path}." if path else ""
            open_values += [(prefix + ("*" if path in KEYED_BY_DATA else key), inner) for key, inner in value]
        else:
            found.add((path, TYPES[type(value)]))
            if isinstance(value, list):
                open_values += [(f"{path}[]", inner) for inner in value]
    return found


def feed_schema_report(elements: DataFrame) -> DataFrame:
    """Per run feed, path and JSON type: the decoded elements that hold such a value.

    Elements may be nested to any depth, which no fixed plan of column
    functions can follow, so tasks walk them in Python. Each batch is counted
    on the spot and only its counts are shuffled.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((run, feed, *found) for run, feed, text in zip(*(c.to_pylist() for c in batch.columns))
                             for found in paths_and_types(text))
            rows = [(*key, n) for key, n in counts.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

    names = [*RUN_FEED, "path", "json_type", "elements"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()])))
    counted = elements.select(*RUN_FEED, "element").mapInArrow(
        count, "run_id long, feed string, path string, json_type string, elements long")
    return counted.groupBy(*names[:-1]).agg(F.sum("elements").alias("elements"))
