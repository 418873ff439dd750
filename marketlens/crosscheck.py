"""Reference implementations of the models and reports, in DuckDB SQL over the source tables.

Each package has one file per result in its ``sql`` directory. The queries share no code with the
Spark jobs, so running both on a sample provides an independent cross-check.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/**/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def get_crosscheck_sql(name: str) -> str:
    """Return the SQL that computes the named model or report."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend a CTE for each model and report that ``statement`` depends on."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in _TABLE_REFERENCE.findall(sql):
            if name in _load_statements() and name not in ctes:
                collect_ctes(_load_statements()[name])
                ctes[name] = f"{name} AS (\n{_load_statements()[name]}\n)"

    collect_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"
