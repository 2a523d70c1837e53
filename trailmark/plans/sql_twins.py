"""SQL twins of the queries, for DuckDB over the raw tables registered as views.

Each ``sql/<query>.sql`` states what its query returns in plain SQL, written
independently of the Spark code; the tests run both and compare. Files whose
name starts with an underscore are shared prefixes (common table expressions)
named in a first-line ``-- with: <prefix>`` comment.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _prefix(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def load(name: str) -> str:
    """The full SQL of one twin, with its shared prefixes."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- with:"):
        prefixes = first.split(":", 1)[1].split()
        ctes = ",\n".join(_prefix(p).strip().removeprefix("WITH").strip() for p in prefixes)
        return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
    return body


def sql_twins() -> dict[str, str]:
    """Every twin, keyed by query name."""
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
