"""Reference SQL specifications of job output.

Each job whose output can be specified exactly has a ``.sql`` file next to its code, written in the DuckDB
dialect for readability rather than performance. The tests compare each job's output with its spec. A spec
can declare dependencies on other specs in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(",")
    ]
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the source tables for spec ``name``, with its dependencies as CTEs."""
    ctes = [
        f"{spec} AS (\n{_load_statements()[spec]})"
        for spec in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
