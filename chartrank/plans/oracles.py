"""DuckDB SQL stating what some jobs return, kept as ``<job>.sql`` files beside the job code.

The SQL runs over views named after the tables (``chart_rows``, ``markets``...)
and serves as a second engine's answer in the tests.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name → SQL text for every ``.sql`` file beside the job modules."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
