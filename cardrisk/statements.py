"""Reference SQL implementations of the named queries.

They target DuckDB and are not designed to scale; the tests use them to cross-check results. Each is stored in
the `sql` directory next to its query. A `$name` placeholder expands to the statement in another such file.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_sql_path(query: Callable) -> Path:
    """Return the path of the query's SQL file, which may not exist."""
    return (
        Path(inspect.getfile(inspect.unwrap(query))).parent
        / "sql"
        / f"{query.__name__}.sql"
    )


def load_sql(query: Callable) -> str:
    """Load the query's SQL with all placeholders recursively expanded."""
    return _expand_sql_template(get_sql_path(query))


def _expand_sql_template(path: Path) -> str:
    def expand_placeholder(match: re.Match) -> str:
        (subquery_path,) = _PACKAGE_DIR.glob(f"*/sql/{match[1]}.sql")
        return f"(\n{_expand_sql_template(subquery_path)})"

    return re.sub(
        r"\$([a-z][a-z0-9_]*)", expand_placeholder, path.read_text(encoding="utf-8")
    )
