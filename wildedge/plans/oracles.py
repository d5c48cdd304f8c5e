"""Reference SQL (DuckDB dialect) stating the results of the relational queries.

Each ``sql/<query>.sql`` file computes one query's result for edition s2005
under the default parameter set, over views named ``cover_values``,
``polygon_geoms`` and ``wui_config``. They serve as independent checks of
the DataFrame plans; the spatial queries have no SQL form here.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, one entry per file in ``sql/``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
