"""Independent DuckDB SQL implementations of the queries, run on views named after the tables.

A query's reference SQL is the ``.sql`` file of the same name next to its module. A ``$name``
placeholder expands to ``name.sql`` from the same directory or, for shared fragments, this package.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def has_sql(query: Callable) -> bool:
    """Return whether the query has a reference SQL file."""
    return _path(query).exists()


def sql_for(query: Callable) -> str:
    """Return the query's reference SQL with all fragments expanded."""
    return _expand_fragments(_path(query))


def _path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def _expand_fragments(path: Path) -> str:
    def load_fragment(match: re.Match) -> str:
        local_path = path.with_name(f"{match[1]}.sql")
        return _expand_fragments(
            local_path if local_path.exists() else _SQL_DIR / local_path.name
        )

    return re.sub(
        r"\$([a-z][a-z0-9_]+)", load_fragment, path.read_text(encoding="utf-8").strip()
    )
