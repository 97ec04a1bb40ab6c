"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favor readability over performance, and the tests compare query results against them. A ``{{name}}``
placeholder expands to the file of that name in ``shared``.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement with all placeholders expanded."""
    return expand_statement(_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8"))


def expand_statement(template: str) -> str:
    """Replace each ``{{name}}`` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_statement(f"shared/{match[1]}"), template
    )
