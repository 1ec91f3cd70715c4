"""brecha: exchange-rate gap monitoring on Spark.

Flattens landed rate payloads and price bars, conforms official, parallel,
bond-implied, share-implied and crypto quotes to one history, and derives
spreads, benchmark gaps, cross-exchange arbitrage, changes, reports, alerts
and data-quality checks. Every step is a DataFrame transformation, so the
same code runs a backfill over years of history or a Structured Streaming feed.
"""

from brecha.config import DEFAULT, MonitorConfig, SharePair

__all__ = ["DEFAULT", "MonitorConfig", "SharePair"]
