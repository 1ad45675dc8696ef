"""Reference DuckDB queries over the input tables. Tests compare each job's output with its reference query.

The queries favour readability over performance. They can include files from ``shared`` in two ways: a first line
``-- with: a, b`` adds those files as common table expressions (CTEs), and ``{name}`` inlines that file's text.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(job_name: str) -> str:
    """Load the fully expanded reference query for ``job_name``."""
    return expand_ctes((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def expand_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` depends on and substitute its ``{name}`` placeholders."""
    if ctes := _resolve_ctes(sql):
        definitions = ",\n".join(
            f"{alias} AS (\n{query})" for alias, query in ctes.items()
        )
        sql = f"WITH {definitions}\nSELECT * FROM (\n{sql})"
    return re.sub(r"\{(\w+)\}", lambda match: _shared(match[1]), sql)


def _shared(name: str) -> str:
    return (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that ``sql`` uses, in dependency order."""
    ctes = {}
    directive = re.match(r"-- with: (.*)", sql)
    for alias in directive[1].split(", ") if directive else ():
        ctes |= _resolve_ctes(_shared(alias)) | {alias: _shared(alias)}
    return ctes
