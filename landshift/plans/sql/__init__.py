"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` file computes what the query of that name returns,
over views named after the input tables. Tests run it next to the Spark
job and compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_checks() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
