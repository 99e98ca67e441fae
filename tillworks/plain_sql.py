"""Reference SQL queries that the tests use to validate job output."""

from collections.abc import Callable
from importlib.resources import files


def load_plain_sql(job: Callable) -> str | None:
    """Return the DuckDB query from ``<job name>.sql`` in the job's package, or None if absent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
