"""Reference SQL definitions of job outputs, in the DuckDB dialect.

The statements live in a `sql` folder next to each job's code. They favor clarity over scalability and
share no code with the jobs, so tests use them as an independent oracle. A comment such as
`-- uses: clean_orders, read_order_csv as raw_orders` declares a statement's dependencies.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(statement: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for line in statement.splitlines():
        for dependency in (
            line.removeprefix(_USES_PREFIX).split(",")
            if line.startswith(_USES_PREFIX)
            else ()
        ):
            name, _, alias = dependency.strip().partition(" as ")
            ctes |= _resolve_dependencies(_load_statements()[name]) | {
                alias or name: _load_statements()[name]
            }
    return ctes


def inline_dependencies(statement: str) -> str:
    """Return the statement as a single query over the input tables, with its dependencies inlined as CTEs."""
    ctes = _resolve_dependencies(statement) | {"answer": statement}
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
        + "\nSELECT * FROM answer"
    )


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_statements()


def get_definition(name: str) -> str:
    """Return the named SQL definition with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])
