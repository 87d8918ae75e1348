"""Reference SQL for the report and change jobs.

Each job's result is also stated as one DuckDB query in `sql/<job>.sql`,
over views named after the tables.  The queries are the library's own
statement of what each job returns; the tests run both and compare.
Parameters appear in the text as `{name}` and are filled in here.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str, **params: object) -> str:
    """The reference query of job `name` with its parameters filled in."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
