"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect) what the job
of the same name returns, over the raw tables registered as views under their
own names.  The shared inputs (``sql/_inputs.sql``) are prepended as common
table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def with_inputs(body: str) -> str:
    """A statement over the shared inputs, made complete."""
    return f"WITH {_strip_header((SQL_DIR / '_inputs.sql').read_text())}\n{body}"


def reference_sql(name: str) -> str:
    """Complete SQL statement for job ``name``."""
    return with_inputs((SQL_DIR / f"{name}.sql").read_text())


def _strip_header(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines)
