"""Reference DuckDB SQL queries that define each report's expected output under the default settings.

The queries compare every row with every period, which is easy to review but far too slow for
production. The test suite validates the Spark jobs against them. ``{{name}}`` includes another query.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_definition(name: str) -> str:
    """Load a reference query with its includes expanded. It reads from views named after the source tables."""
    (path,) = Path(__file__).parents[1].glob(f"**/sql/{name}.sql")
    return expand_definitions(path.read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", statement
    )
