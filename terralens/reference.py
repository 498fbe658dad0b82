"""Reference SQL kept beside the jobs.

Each ``<job>.sql`` file in the package states, in DuckDB SQL over the landed
tables registered as views under their own names, what the job of that name
returns. Tests compare the Spark jobs with them. A file whose first line
says ``fragment`` holds common table expressions or a single expression only;
``{{name}}`` in any file includes fragment ``name``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str) -> str:
    """Reference SQL of job ``name`` with its includes expanded."""
    text = _files()[name].read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- "))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body)


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL (fragments excluded)."""
    return sorted(name for name, path in _files().items()
                  if "fragment" not in path.read_text().splitlines()[0].lower())
