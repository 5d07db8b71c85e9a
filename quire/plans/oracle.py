"""Reference SQL of the reports, for DuckDB over the raw sources.

Each report with a SQL statement of its result has a file
``sql/<report>.sql`` beside this module. The ingest and enrichment rules
they share live in ``sql/base.sql`` as common table expressions, prepended
to every statement. The views the statements read are the raw sources
under their own names (``catalog``, ``print_report_lines`` and so on).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _base() -> str:
    lines = [ln for ln in (SQL_DIR / "base.sql").read_text().splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """Full DuckDB statement of report ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    if body.upper().startswith("WITH "):
        return f"WITH {_base()},\n{body[5:]}"
    return f"WITH {_base()}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Report name to DuckDB statement, for every report with reference SQL."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != "base"}
