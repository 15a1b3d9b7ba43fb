"""Plain DuckDB SQL that states what each query returns, without regard to scale. Tests compare the two."""

from __future__ import annotations

from importlib.resources import files

_DEFINITIONS = "definitions"


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def list_query_names() -> list[str]:
    """The queries that have a statement."""
    stems = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(stem for stem in stems if stem != _DEFINITIONS)


def with_definitions(select: str) -> str:
    """A complete statement from a SELECT that may use the shared definitions."""
    return f"{_read_sql(_DEFINITIONS)}\nSELECT * FROM (\n{select})"


def load_statement(name: str) -> str:
    """The statement of a query, over views that are named like the tables."""
    return with_definitions(_read_sql(name))
