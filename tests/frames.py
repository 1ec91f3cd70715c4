"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = (
    "exchange_names", "official_payloads", "dollar_payloads", "crypto_payloads",
    "price_bars", "rate_history", "quote_ticks",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int) -> list[tuple]:
    return sorted(
        (tuple(_norm(r[c], digits) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows_of([r.asDict() for r in df.collect()], df.columns, digits)


def pandas_rows(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    recs = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    return rows_of(recs, list(pdf.columns), digits)


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def diff(spark_df, pdf: pd.DataFrame, digits: int = 6, limit: int = 5) -> list[str]:
    """Differences between the two results; empty when they hold the same rows."""
    problems = []
    if list(spark_df.columns) != list(pdf.columns):
        problems.append(f"columns differ: {spark_df.columns} vs {list(pdf.columns)}")
        return problems
    a, b = spark_rows(spark_df, digits), pandas_rows(pdf, digits)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n   sql {rb}")
            if len(problems) >= limit:
                break
    return problems
