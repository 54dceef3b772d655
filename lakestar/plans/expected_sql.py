"""Expected results of warehouse queries as SQL, kept as ``sql/<query>.sql`` beside the plans.

Each file states a query's result in plain SQL (DuckDB dialect) over the bronze tables,
registered as views under their table names (``bronze_orders`` ...).  ``{name}`` in a file stands for
the SQL of another one.  Tests run both sides on small tables and compare the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_expected_sql() -> dict[str, str]:
    """Query name -> expected-result SQL text, for every ``.sql`` file in :data:`SQL_DIR`."""
    files = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    part = re.compile(r"\{(" + "|".join(files) + r")\}")
    return {name: part.sub(lambda m: files[m[1]], text) for name, text in files.items()}


EXPECTED_SQL: dict[str, str] = load_expected_sql()
