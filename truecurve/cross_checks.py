"""DuckDB reference queries that the tests compare job output against.

Each package stores its queries in ``sql/<name>.sql``. Within a query, the placeholder ``{{other}}``
expands to the query ``other`` as a subquery. The queries are written to be easy to verify on small
datasets, and no job runs them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_query(name: str) -> str:
    """Expand the query ``name`` into a self-contained query over the input tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({build_query(match[1])})",
        definitions()[name],
    )
