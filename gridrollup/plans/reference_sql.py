"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file beside this module is the final SELECT of one job's
result over the input tables; the shared ``decoded_lines.sql`` defines the
decoded message lines it may build on.  Tests compare the Spark jobs with
these statements.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_SHARED = ("decoded_lines",)


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """Full SQL for one job: the shared CTEs, then its own SELECT."""
    body = _read(name).strip()
    if body.upper().startswith("WITH "):
        body = body[5:].lstrip()
        return "WITH " + ",\n".join(_read(s).strip() for s in _SHARED) + ",\n" + body
    return "WITH " + ",\n".join(_read(s).strip() for s in _SHARED) + "\n" + body


def reference_sql() -> dict[str, str]:
    """Statement per job name, for every job that has one."""
    return {p.stem: statement(p.stem) for p in sorted(_DIR.glob("*.sql")) if p.stem not in _SHARED}
