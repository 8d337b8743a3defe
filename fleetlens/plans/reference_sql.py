"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<query>.sql`` file beside the job modules states in plain SQL (DuckDB dialect)
what the job of the same name returns, over views named like the input tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for every ``.sql`` file in this package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
