"""Explicit schemas of the landed JSON bodies and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
L = T.LongType()
S = T.StringType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


OFFICIAL_ELEMENT = _struct(
    ("idVariable", L), ("cdSerie", L), ("descripcion", S), ("fecha", S), ("valor", D)
)
OFFICIAL_BODY = _struct(("results", T.ArrayType(OFFICIAL_ELEMENT)))

OTHER_QUOTE = _struct(("price", D), ("bid", D), ("ask", D), ("timestamp", D))
MEP_QUOTE = _struct(("price", D), ("variation", D), ("timestamp", D))
DOLLAR_BODY = _struct(
    ("ahorro", OTHER_QUOTE),
    ("tarjeta", OTHER_QUOTE),
    ("blue", OTHER_QUOTE),
    ("mep", T.MapType(S, T.MapType(S, MEP_QUOTE))),
)

CRYPTO_QUOTE = _struct(("ask", D), ("totalAsk", D), ("bid", D), ("totalBid", D), ("time", D))
CRYPTO_BODY = T.MapType(S, CRYPTO_QUOTE)

HISTORY_COLUMNS = (
    "exchange_rate_token", "exchange_rate_name", "indicator_description", "source_reference",
    "bid_price", "total_bid_price", "ask_price", "total_ask_price",
    "avg_total_bid_price", "avg_total_ask_price",
    "official_retailer_dollar", "official_wholesale_dollar", "avg_mep_dollar",
    "updated_at", "processed_at",
)

HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in HISTORY_COLUMNS[:4]]
    + [T.StructField(c, D) for c in HISTORY_COLUMNS[4:13]]
    + [T.StructField("updated_at", NTZ), T.StructField("processed_at", NTZ)]
)

QUOTE_COLUMNS = (
    "exchange_rate_name", "indicator_description", "source_reference",
    "bid_price", "total_bid_price", "ask_price", "total_ask_price",
    "avg_total_bid_price", "avg_total_ask_price", "updated_at", "processed_at",
)

MART_COLUMNS = (
    "exchange_rate_token", "exchange_rate_name", "indicator_description", "source_reference",
    "bid_price", "ask_price", "total_bid_price", "total_ask_price",
    "avg_total_bid_price", "avg_total_ask_price", "max_total_bid_price", "min_total_ask_price",
    "official_retailer_dollar", "official_wholesale_dollar", "avg_mep_dollar",
    "total_bid_price_lagged",
    "gap_over_official_retailer_exchange_rate", "gap_over_official_wholesale_exchange_rate",
    "gap_over_mep_exchange_rate", "gap_over_mep_exchange_rate_lagged",
    "gap_over_official_wholesale_exchange_rate_lagged",
    "change_total_bid_price", "change_gap_over_official_wholesale_exchange_rate",
    "change_gap_over_mep_exchange_rate",
    "spread", "arbitrage_ratio", "is_p2p_exchange", "is_top_cripto_exchanges",
    "is_high_mep_gap", "is_arbitrage_opportunity", "is_high_official_gap",
    "is_high_change_total_bid_price",
    "is_high_change_gap_over_official_wholesale_exchange_rate",
    "is_high_change_gap_over_mep_exchange_rate",
    "updated_at", "processed_at",
)

TICK_SCHEMA = T.StructType([
    T.StructField("tick_id", L), T.StructField("feed", S), T.StructField("rate_key", S),
    T.StructField("bid", D), T.StructField("total_bid", D), T.StructField("ask", D),
    T.StructField("total_ask", D), T.StructField("quoted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])
