"""DuckDB SQL stating what some queries return, used to test them.

Each ``<query>.sql`` file sits in a ``sql`` folder beside the code of its query
(``plans/sql`` for batch queries, ``streaming/sql`` for streaming jobs). A
line ``-- @enriched_cohort`` stands for the shared definition of the cleaned
and enriched cohort in ``plans/sql/enriched_cohort.sql``.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent.parent
SQL_DIRS = (PACKAGE / "plans" / "sql", PACKAGE / "streaming" / "sql")
PRELUDE = PACKAGE / "plans" / "sql" / "enriched_cohort.sql"
MARKER = "-- @enriched_cohort"


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over views named after the tables."""
    prelude = PRELUDE.read_text()
    out = {}
    for folder in SQL_DIRS:
        for f in sorted(folder.glob("*.sql")):
            if f == PRELUDE:
                continue
            out[f.stem] = f.read_text().replace(MARKER, prelude)
    return out
