"""Reference SQL statements that the tests compare query results against.

Each is stored as `sql/<name>.sql` next to its query's code, targets DuckDB and is not tuned for
scale. A line `-- inputs: a, b` declares the other statements that it references as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

INPUTS_PATTERN = re.compile(r"^-- inputs: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as inputs."""
    return sorted(_find_sql_paths())


def load_sql(name: str) -> str:
    """Load the named statement, including the statements it depends on as CTEs."""
    return prepend_input_ctes(_read_statement(name))


def prepend_input_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive inputs as common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_inputs(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(INPUTS_PATTERN.findall(sql))):
            if name not in ctes:
                resolve_inputs(_read_statement(name))
                ctes[name] = _read_statement(name)

    resolve_inputs(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _find_sql_paths() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_statement(name: str) -> str:
    return _find_sql_paths()[name].read_text(encoding="utf-8")
