"""Reference SQL definitions for jobs with deterministic results.

Each definition is a DuckDB ``.sql`` file in the ``sql`` directory next to its job. It specifies the
expected output as simply as possible, ignoring performance, and the tests compare the job against
it. A file can declare dependencies on other files in ``-- uses:`` lines, where ``new as old`` makes
all subsequent statements read ``new`` in place of ``old``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_statements(name: str) -> dict[str, str]:
    """Return the named statements that make up a definition, in dependency order."""
    statements: dict[str, str] = {}
    for line in _USES_PATTERN.findall(_load_sql_statements()[name]):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            statements |= _resolve_statements(dependency)
            if alias:
                statements[alias] = f"SELECT * FROM {dependency}\n"
    return statements | {name: _load_sql_statements()[name]}


def has_sql_definition(name: str) -> bool:
    """Return whether the named job has a SQL definition."""
    return name in _load_sql_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})"
        for cte_name, statement in _resolve_statements(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
