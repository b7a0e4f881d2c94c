"""Reference SQL of the queries, in the DuckDB dialect.

Each ``<query>.sql`` file states what the query of that name returns, over the
raw tables registered as views under their own names.  The files sit beside
the code of their queries: here for the models, summaries, reports and checks,
in ``pitwall/sources/sql`` for response parsing and column naming, and in
``pitwall/streaming/sql`` for the live views.  The test suite runs these with
DuckDB and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PACKAGE = _HERE.parent.parent
SQL_FOLDERS = [_HERE, _PACKAGE / "sources" / "sql", _PACKAGE / "streaming" / "sql"]


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in SQL_FOLDERS for p in folder.glob("*.sql")}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """The SQL of query ``name``."""
    return _files()[name].read_text().strip().rstrip(";")
