"""Reference SQL (DuckDB dialect) stating what each query returns.

``warehouse.sql`` defines the cleaned sources, dimensions and fact as a WITH
list over the raw tables (registered as views under their names); each
``{query}.sql`` holds the final SELECT. Tests run both engines on the same
tables and compare results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = ("warehouse.sql", "fact_cents.sql")


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name not in _PRELUDE)


def with_warehouse(select: str) -> str:
    """``select`` preceded by the WITH list of cleaned sources, dimensions and fact."""
    prelude = (_HERE / "warehouse.sql").read_text().rstrip() + ",\n" + (_HERE / "fact_cents.sql").read_text()
    return prelude + select


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return with_warehouse((_HERE / f"{name}.sql").read_text())
