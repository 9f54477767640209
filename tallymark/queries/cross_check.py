"""Load the DuckDB reference implementations of the queries. The SQL is not optimized for scale."""

import re
from collections.abc import Callable
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_SNIPPET_PATTERN = re.compile(r"@(\w+)(?:\(([\w.]+)\))?")


def _expand_snippets(sql: str) -> str:
    """Recursively replace ``@name`` with ``shared/<name>.sql``. ``@name(column)`` also sets ``$1`` to ``column``."""

    def render_snippet(match: re.Match) -> str:
        template = (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text("utf-8").strip()
        return _expand_snippets(template.replace("$1", match[2] or ""))

    return _SNIPPET_PATTERN.sub(render_snippet, sql)


def has_sql(query: Callable) -> bool:
    """Return whether the query has a reference SQL implementation."""
    return (_SQL_DIR / f"{query.__name__}.sql").is_file()


def load_sql(query: Callable) -> str:
    """Return a single SQL statement equivalent to the query. It expects views named after the input tables."""
    return _expand_snippets((_SQL_DIR / f"{query.__name__}.sql").read_text("utf-8"))
