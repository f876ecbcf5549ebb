"""Expected results stated as DuckDB SQL, used by the tests to check the Spark jobs.

Each ``<query>.sql`` file states what one report computes over the raw
tables (registered as views under their own names). ``_prelude.sql`` holds
the shared steps (exact repeated rows counted once, category cleaning, the
views and the mart facts) and is put in front of every file that does not
start with ``-- standalone``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        text = path.read_text()
    return out
