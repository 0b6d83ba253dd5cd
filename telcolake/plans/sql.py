"""DuckDB SQL that states what some jobs return, kept as ``<job name>.sql`` files beside this module.

Each file reads the input tables as views named after them. Tests compare the
Spark job with its SQL on the same tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql_oracles"


def oracle_queries() -> dict:
    """Job name -> SQL text, for every SQL file present."""
    if not _HERE.exists():
        return {}
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
