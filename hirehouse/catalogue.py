"""Registry of the queries over Parquet extracts and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from hirehouse.history import queries as history
from hirehouse.learning import queries as learning
from hirehouse.plans import queries as loads, steps
from hirehouse.quality import queries as quality
from hirehouse.reports import queries as reports

Query = Callable[..., DataFrame]

SHARED_SQL = Path(__file__).parent / "sql"


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a data directory; some also take ``run_time``."""
    return collect_queries(loads, history, quality, reports, learning, steps)


def load_query_sql(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL for ``query``, or return None if it has no SQL equivalent.

    The file is read from the ``sql`` directory next to the query's module. A ``-- uses: a, b`` directive includes
    the named statements as CTEs, resolved from that directory first, then from any ``sql`` directory in the package.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _read_sql_with_ctes(path) if path.exists() else None


def load_shared_sql(name: str) -> str:
    """Load a SQL statement shared by several queries, such as ``entries`` or ``moves``."""
    matches = [
        *SHARED_SQL.glob(f"{name}.sql"),
        *SHARED_SQL.parent.glob(f"*/sql/{name}.sql"),
    ]
    return _read_sql_with_ctes(matches[0])


def _read_sql_with_ctes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = []
    for name in uses_match[1].split(", "):
        sibling_path = path.with_stem(name)
        ctes.append(
            f"{name} AS (\n{_read_sql_with_ctes(sibling_path) if sibling_path.exists() else load_shared_sql(name)})"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n"
