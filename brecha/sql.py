"""DuckDB reference SQL for the jobs whose result is fixed exactly.

Each statement lives in ``brecha/plans/<job>.sql``, beside the job it
describes, and reads the monitor's tables as views named after them. Tests
run the statement and the Spark job over the same small tables and compare. ``{job}`` in a statement
stands for the result of another job's statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"


def reference_sql() -> dict[str, str]:
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return {name: re.sub(r"\{(\w+)\}", lambda m: f"(\n{texts[m[1]]}\n)", text) for name, text in texts.items()}
