"""DuckDB SQL stating what each batch job returns, over the same tables as views.

One file per job, named after it.  The files serve as executable
specifications: the test suite runs each one and compares its rows with the
Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL text for job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
