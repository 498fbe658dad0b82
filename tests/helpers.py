"""Shared test helpers: data folders, a DuckDB runner, and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["profile_feed", "geography_feed", "feed_responses", "country_data", "territory_feed", "customer", "nation"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the ``odd`` copy."""
    root = os.environ["TEST_DATA_DIR"]
    if scale == "odd":
        return os.path.join(os.path.dirname(root.rstrip("/")), "odd") \
            if not os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "odd")
    return os.path.join(root, scale)


SCALAR_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
                "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp"}


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_types(sql: str, folder: str) -> list[str | None]:
    """Spark type names of the result columns of reference SQL; None for nested columns."""
    cur = _connect(folder).execute(f"SELECT * FROM ({sql}) LIMIT 0")
    return [SCALAR_TYPES.get(str(d[1])) for d in cur.description]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the Parquet tables of ``folder``, registered as views."""
    cur = _connect(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]
