"""Load the ``.sql`` files stored next to the jobs, which are reference implementations for DuckDB.

They expand every day and hour, so they are only suitable for small inputs. Each selects from the
input tables and from the dependencies listed on its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Return the statement in ``name.sql`` with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_read_sql_files())


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
