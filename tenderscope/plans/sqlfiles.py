"""Independent SQL statements of what some jobs return, used to test them.

Each ``sql/<job>.sql`` file (beside the job's module) states a job's result in plain SQL (DuckDB
dialect) over the stored tables, registered as views under their table names.
The tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = [Path(__file__).with_name("sql"), Path(__file__).parent.parent / "streaming" / "sql"]


def _files() -> dict[str, Path]:
    return {p.stem: p for d in _DIRS for p in d.glob("*.sql")}


def names() -> list[str]:
    return sorted(_files())


def read(name: str) -> str:
    return _files()[name].read_text()
