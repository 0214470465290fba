"""Reference implementations of the jobs in DuckDB SQL.

The ``sql`` directories next to the jobs hold one definition per file, written for clarity rather than
scale. The tests compare each job's output with its definition. A definition can query the source tables
by name, as well as any other definitions it declares as dependencies on a ``-- needs:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for a definition, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_SQL_FILES[cte].read_text()})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the definition's transitive dependencies, followed by its own name. May contain duplicates."""
    needs_match = re.search(
        r"^-- needs: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE
    )
    dependencies = needs_match[1].split(", ") if needs_match else []
    return [
        resolved
        for dependency in dependencies
        for resolved in _resolve_dependencies(dependency)
    ] + [name]
