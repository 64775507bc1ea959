"""Reference DuckDB SQL for each job's result, used as documentation and in tests.

The queries are stored in a ``sql`` folder next to the jobs. They may select from the named
subqueries in ``plans/sql/shared``, which this module inlines.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE / "plans" / "sql" / "shared"


def find_job_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def inline_shared_subqueries(statement: str) -> str:
    """Recursively inline every shared subquery referenced by ``statement``."""

    def expand_reference(match: re.Match) -> str:
        path = _SHARED_SQL_DIR / f"{match['name']}.sql"
        if not path.exists():
            return match[0]
        subquery = inline_shared_subqueries(path.read_text(encoding="utf-8"))
        return f"{match['keyword']} (\n{subquery}) as {match['name']}"

    return re.sub(
        r"\b(?P<keyword>from|join) (?P<name>\w+)", expand_reference, statement
    )


def get_job_sql(job_name: str) -> str:
    """Return a single query over the input tables that reproduces the job's default result."""
    return inline_shared_subqueries(
        find_job_sql_files()[job_name].read_text(encoding="utf-8")
    )
