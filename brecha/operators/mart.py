"""The gap mart: every non-official quote with spread, gaps, arbitrage, lags, changes and flags.

Two groupings drive it: the batch (``processed_at``) for cross-exchange
arbitrage, and the rate (``exchange_rate_name``) for previous observations.
Both are aggregates joined back, so neither needs a batch or a series to fit
in one task. Everything else is row-wise arithmetic in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.config import DEFAULT, SOURCE_CRYPTO, SOURCE_OFFICIAL, MonitorConfig
from brecha.functions.numeric import ratio_minus_one
from brecha.operators.common import with_group_stats
from brecha.operators.lagging import with_previous_observation
from brecha.sources.schemas import MART_COLUMNS

LAGGED_METRICS = (
    "total_bid_price",
    "gap_over_official_wholesale_exchange_rate",
    "gap_over_mep_exchange_rate",
)


def non_official(history: DataFrame) -> DataFrame:
    """History rows other than the official benchmark rates."""
    return history.filter(~F.col("source_reference").eqNullSafe(F.lit(SOURCE_OFFICIAL)))


def classify_exchanges(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Drop official rows; flag top crypto exchanges and peer-to-peer venues (case-sensitive)."""
    name = F.col("exchange_rate_name")
    return non_official(history).withColumns({
        "is_top_cripto_exchanges": F.coalesce(name.isin(*cfg.top_exchanges), F.lit(False)),
        "is_p2p_exchange": F.coalesce(name.contains("P2P"), F.lit(False)),
    })


def bid_ask_spread(df: DataFrame) -> DataFrame:
    """``spread = total_ask_price / total_bid_price - 1``, null for a zero or missing bid."""
    return df.withColumn("spread", ratio_minus_one("total_ask_price", "total_bid_price"))


def benchmark_gaps(df: DataFrame) -> DataFrame:
    """Gap of the total bid over the retail, wholesale and average-MEP benchmarks."""
    return df.withColumns({
        "gap_over_official_retailer_exchange_rate": ratio_minus_one("total_bid_price", "official_retailer_dollar"),
        "gap_over_official_wholesale_exchange_rate": ratio_minus_one("total_bid_price", "official_wholesale_dollar"),
        "gap_over_mep_exchange_rate": ratio_minus_one("total_bid_price", "avg_mep_dollar"),
    })


def _arbitrage_candidate(cfg: MonitorConfig):
    return (F.col("source_reference") == F.lit(SOURCE_CRYPTO)) & F.col("exchange_rate_name").isin(
        *cfg.top_exchanges
    )


def _arbitrage_stats(cfg: MonitorConfig) -> dict:
    cand = _arbitrage_candidate(cfg)
    return {
        "max_total_bid_price": F.max(F.when(cand, F.col("total_bid_price"))),
        "min_total_ask_price": F.min(F.when(cand, F.col("total_ask_price"))),
    }


def _with_arbitrage_ratio(df: DataFrame, cfg: MonitorConfig) -> DataFrame:
    ratio = ratio_minus_one("max_total_bid_price", "min_total_ask_price")
    return df.withColumn("arbitrage_ratio", ratio).withColumn(
        "is_arbitrage_opportunity", F.col("arbitrage_ratio") > F.lit(cfg.arbitrage_threshold)
    )


def batch_arbitrage(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """One row per batch of non-official rows: best top-exchange bid and ask and their ratio."""
    per_batch = non_official(history).groupBy("processed_at").agg(
        *[c.alias(n) for n, c in _arbitrage_stats(cfg).items()]
    )
    return _with_arbitrage_ratio(per_batch, cfg)


def cross_exchange_arbitrage(df: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Best top-exchange bid and ask of the batch, and the arbitrage ratio, on every row of the batch."""
    return _with_arbitrage_ratio(with_group_stats(df, ["processed_at"], _arbitrage_stats(cfg)), cfg)


def threshold_flags(df: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """High wholesale gap and high MEP gap flags; strict, null in gives null out."""
    return df.withColumns({
        "is_high_official_gap": F.col("gap_over_official_wholesale_exchange_rate") > F.lit(cfg.official_gap_threshold),
        "is_high_mep_gap": F.col("gap_over_mep_exchange_rate") > F.lit(cfg.mep_gap_threshold),
    })


def lag_metrics(df: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Previous observation of the same rate: bid, wholesale gap and MEP gap, as ``<m>_lagged``."""
    return with_previous_observation(
        df, "exchange_rate_name", "processed_at", LAGGED_METRICS, bucket=cfg.lag_bucket
    )


def change_metrics(df: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Relative change against the previous observation, and rise flags above thresholds."""
    thresholds = {
        "total_bid_price": cfg.bid_change_threshold,
        "gap_over_official_wholesale_exchange_rate": cfg.wholesale_gap_change_threshold,
        "gap_over_mep_exchange_rate": cfg.mep_gap_change_threshold,
    }
    changes = {f"change_{m}": ratio_minus_one(m, f"{m}_lagged") for m in LAGGED_METRICS}
    flags = {f"is_high_change_{m}": F.col(f"change_{m}") > F.lit(t) for m, t in thresholds.items()}
    return df.withColumns(changes).withColumns(flags)


def gap_metrics(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Non-official rows with classification, spread, gaps, arbitrage and threshold flags."""
    df = classify_exchanges(history, cfg)
    df = benchmark_gaps(bid_ask_spread(df))
    df = cross_exchange_arbitrage(df, cfg)
    return threshold_flags(df, cfg)


def build_mart(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """History -> the 36-column mart."""
    df = gap_metrics(history, cfg)
    df = change_metrics(lag_metrics(df, cfg), cfg)
    return df.select(*MART_COLUMNS)
