"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per relation, written for readability
rather than scale. Tests use them to cross-check results; no job runs them. Two conventions avoid
duplication:

* a ``-- uses: a, b`` line declares the relations that a file depends on;
* a ``{step(name)}`` macro expands to the file ``step``, with ``$rows`` replaced by ``name``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(r"\{(\w+)\((\w+)\)\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the relation."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained query for the relation over views named after the snapshot tables."""
    ctes = [
        f"{relation} AS (\n{_render_sql(relation)})"
        for relation in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _render_sql(name: str) -> str:
    template = _files()[name].read_text(encoding="utf-8")
    return _MACRO_PATTERN.sub(
        lambda macro: f"(\n{_render_sql(macro[1]).replace('$rows', macro[2])})",
        template,
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the relation's transitive dependencies, depth first, followed by the relation."""
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(_render_sql(name))
        for dependency in line.split(", ")
    ]
    return [
        *(
            relation
            for dependency in dependencies
            for relation in _resolve_dependencies(dependency)
        ),
        name,
    ]
