"""Reference SQL definitions of job results.

Most jobs have a `<job>.sql` file next to them: a DuckDB query over the input tables that
specifies the expected result and is not designed to scale. The files share the CTEs in
`shared_definitions.sql`. The tests compare each job's output with its definition.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def get_sql_definition(job_name: str) -> str | None:
    """Return the reference query for `job_name`, or None if the job has no SQL equivalent."""
    path = next(_PACKAGE.glob(f"*/{job_name}.sql"), None)
    return path and with_shared_definitions(path.read_text(encoding="utf-8"))


def with_shared_definitions(query: str) -> str:
    shared_ctes = (_PACKAGE / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
