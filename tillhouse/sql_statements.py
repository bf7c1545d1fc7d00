"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory. They read an extract's tables by name and are
written for clarity rather than scale, since tests use them to verify the Spark jobs. A
`-- uses: a, b` line declares a statement's dependencies on other statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str, **overrides: str) -> str:
    """Return the named statement as self-contained SQL, with its dependencies as CTEs.

    `overrides` maps table or statement names to replacement SQL.
    """
    ctes = dict(overrides)
    _collect_with_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise LookupError(
            f"expected one SQL statement named {name!r}, found {len(matches)}"
        )
    sql = matches[0].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_with_dependencies(dependency, ctes)
    ctes[name] = sql
