"""Conforming raw quotes of the five sources to the staged quote schema.

Each staging keeps the batch (``processed_at``) on every row, names the rate,
sets its source label, maps prices to bid / ask columns, puts the source's
mean bid (and ask) for the batch on every row, and converts provider time to
local wall time. Averages are taken over the raw prices, before any fallback
or zero-fill, so missing prices are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brecha.config import (
    DEFAULT, SOURCE_CCL, SOURCE_CRYPTO, SOURCE_MEP, SOURCE_OFFICIAL, SOURCE_OTHER, MonitorConfig,
)
from brecha.functions.names import map_names
from brecha.functions.timefx import epoch_nanos_to_local, epoch_seconds_to_local
from brecha.operators.common import with_group_stats


def _case(column: str, pairs, default: Column) -> Column:
    expr = None
    for key, value in pairs:
        cond = F.col(column) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return default if expr is None else expr.otherwise(default)


def stage_official(raw: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Retail (indicator 4) and wholesale (5) official rates with the batch mean of their values."""
    ids = [i for i, _ in cfg.official_indicators]
    kept = raw.filter(F.col("idVariable").isin(*ids))
    kept = with_group_stats(kept, ["processed_at"], {"avg_total_bid_price": F.avg("valor")})
    fecha_date = F.try_to_date(F.col("fecha"), "yyyy-MM-dd")
    return kept.select(
        _case("idVariable", cfg.official_indicators, F.lit(None).cast("string")).alias("exchange_rate_name"),
        F.col("descripcion").alias("indicator_description"),
        F.lit(SOURCE_OFFICIAL).alias("source_reference"),
        F.col("valor").alias("total_bid_price"),
        "avg_total_bid_price",
        fecha_date.cast("timestamp_ntz").alias("updated_at"),
        "processed_at",
    )


def stage_other(raw: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Saving, tourist and parallel dollars; totals fall back to ``price`` and then to 0."""
    with_avg = with_group_stats(
        raw, ["processed_at"],
        {"avg_total_bid_price": F.avg("bid"), "avg_total_ask_price": F.avg("ask")},
    )
    names = [(k, n) for k, n, _ in cfg.other_rates]
    descriptions = [(k, d) for k, _, d in cfg.other_rates]
    return with_avg.select(
        _case("index", names, F.col("index")).alias("exchange_rate_name"),
        _case("index", descriptions, F.col("index")).alias("indicator_description"),
        F.lit(SOURCE_OTHER).alias("source_reference"),
        F.coalesce("bid", "price", F.lit(0.0)).alias("total_bid_price"),
        F.coalesce("ask", "price", F.lit(0.0)).alias("total_ask_price"),
        "avg_total_bid_price",
        "avg_total_ask_price",
        epoch_seconds_to_local("timestamp", cfg.local_tz).alias("updated_at"),
        "processed_at",
    )


def stage_crypto(raw: DataFrame, seed: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per-venue USDT quotes with display names; fee-free and fee-inclusive prices kept as delivered."""
    with_avg = with_group_stats(
        raw, ["processed_at"],
        {"avg_total_bid_price": F.avg("totalBid"), "avg_total_ask_price": F.avg("totalAsk")},
    )
    named = map_names(with_avg, "index", seed, "exchange_rate_name")
    return named.select(
        "exchange_rate_name",
        F.lit(cfg.crypto_description).alias("indicator_description"),
        F.lit(SOURCE_CRYPTO).alias("source_reference"),
        F.col("bid").alias("bid_price"),
        F.col("totalBid").alias("total_bid_price"),
        F.col("ask").alias("ask_price"),
        F.col("totalAsk").alias("total_ask_price"),
        "avg_total_bid_price",
        "avg_total_ask_price",
        epoch_seconds_to_local("time", cfg.local_tz).alias("updated_at"),
        "processed_at",
    )


def stage_mep(raw: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Bond-implied dollars; a missing price is 0 in the total but skipped by the batch mean."""
    with_avg = with_group_stats(raw, ["processed_at"], {"avg_total_bid_price": F.avg("price")})
    return with_avg.select(
        F.col("index").alias("exchange_rate_name"),
        F.lit(cfg.mep_description).alias("indicator_description"),
        F.lit(SOURCE_MEP).alias("source_reference"),
        F.coalesce("price", F.lit(0.0)).alias("total_bid_price"),
        "avg_total_bid_price",
        epoch_seconds_to_local("timestamp", cfg.local_tz).alias("updated_at"),
        "processed_at",
    )


def unpivot_rates(wide: DataFrame, ids: list[str], value_columns: list[str],
                  name: str = "ticker", value: str = "value") -> DataFrame:
    """Wide to long over ``value_columns``; a null value keeps its row."""
    return wide.unpivot(ids, value_columns, name, value)


def stage_ccl(raw: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Three share-implied dollars per batch, named ``CCL <ticker>``, with the batch mean."""
    labels = [p.label for p in cfg.share_pairs]
    long = unpivot_rates(raw, ["processed_at", "DATETIME"], labels)
    with_avg = with_group_stats(long, ["processed_at"], {"avg_total_bid_price": F.avg("value")})
    return with_avg.select(
        F.concat(F.lit("CCL "), F.col("ticker")).alias("exchange_rate_name"),
        F.lit(cfg.ccl_description).alias("indicator_description"),
        F.lit(SOURCE_CCL).alias("source_reference"),
        F.col("value").alias("total_bid_price"),
        "avg_total_bid_price",
        epoch_nanos_to_local("DATETIME", cfg.local_tz).alias("updated_at"),
        "processed_at",
    )
