"""Reference SQL for DuckDB, written independently of the Spark plans.

Each ``sql/<name>.sql`` file states what one analysis returns, in plain SQL
over the loaded tables T, P, H, W and F. :func:`reference_sql` prefixes it with
the rounding macros and with the load itself (``sql/loaded_tables.sql``), so
the text runs in DuckDB against the five raw extracts registered as views
under their table names. Tests compare every analysis with its reference.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_SHARED = ("macros", "loaded_tables")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SHARED)


def reference_sql(name: str) -> str:
    macros = (SQL_DIR / "macros.sql").read_text()
    loaded = (SQL_DIR / "loaded_tables.sql").read_text()
    query = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"{macros}\n{loaded}\nSELECT * FROM (\n{query}\n)\n"
