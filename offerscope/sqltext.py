"""Load the reference SQL, in DuckDB's dialect, that defines each query's expected result.

Each package keeps its statements in its ``sql`` folder. They are written for clarity, not scale,
and the tests compare the Spark jobs against them. ``${package/name}`` includes another statement.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+/\w+)\}")


def statement(name: str) -> str:
    """Load the statement ``package/name``, recursively expanding includes as subqueries."""
    package, stem = name.split("/")
    sql = (resources.files(__package__) / package / "sql" / f"{stem}.sql").read_text(
        "utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)
