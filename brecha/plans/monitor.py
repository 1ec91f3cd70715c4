"""Jobs over the stored rate history: mart, report, alerts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.config import DEFAULT, OFFICIAL_WHOLESALE, MonitorConfig
from brecha.operators import history as hist
from brecha.operators import forecast, mart, quality, reports, signals
from brecha.plans.ingest import official_indicator_series
from brecha.plans.refresh import rows_with_previous
from brecha.sinks import stored_high_water_mark, write_table
from brecha.sources.tables import Tables


def _history(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).rate_history


def zero_fill_prices(spark: SparkSession, root: str) -> DataFrame:
    return hist.zero_fill_prices(_history(spark, root))


def quote_token(spark: SparkSession, root: str) -> DataFrame:
    return hist.with_quote_token(_history(spark, root)).select(
        "exchange_rate_name", "processed_at", "exchange_rate_token"
    )


def attach_official_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return hist.attach_official_benchmarks(_history(spark, root)).select(
        "exchange_rate_name", "processed_at", "updated_at",
        "official_retailer_dollar", "official_wholesale_dollar",
    )


def attach_mep_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return hist.attach_mep_benchmark(_history(spark, root)).select(
        "exchange_rate_name", "processed_at", "avg_mep_dollar"
    )


def attach_benchmarks_asof(spark: SparkSession, root: str) -> DataFrame:
    return hist.attach_benchmarks_asof(_history(spark, root)).select(
        "exchange_rate_name", "processed_at", "updated_at",
        "official_retailer_dollar", "official_wholesale_dollar", "avg_mep_dollar",
    )


def source_averages(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_averages(_history(spark, root))


def classify_exchanges(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return mart.classify_exchanges(_history(spark, root), cfg).select(
        "exchange_rate_name", "source_reference", "processed_at",
        "is_top_cripto_exchanges", "is_p2p_exchange",
    )


def bid_ask_spread(spark: SparkSession, root: str) -> DataFrame:
    return mart.bid_ask_spread(mart.non_official(_history(spark, root))).select(
        "exchange_rate_name", "processed_at", "spread"
    )


def benchmark_gaps(spark: SparkSession, root: str) -> DataFrame:
    return mart.benchmark_gaps(mart.non_official(_history(spark, root))).select(
        "exchange_rate_name", "processed_at",
        "gap_over_official_retailer_exchange_rate", "gap_over_official_wholesale_exchange_rate",
        "gap_over_mep_exchange_rate",
    )


def cross_exchange_arbitrage(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return mart.batch_arbitrage(_history(spark, root), cfg)


def threshold_flags(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    rows = mart.benchmark_gaps(mart.non_official(_history(spark, root)))
    return mart.threshold_flags(rows, cfg).select(
        "exchange_rate_name", "processed_at", "is_high_official_gap", "is_high_mep_gap"
    )


def lag_metrics(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    rows = mart.benchmark_gaps(mart.non_official(_history(spark, root)))
    return mart.lag_metrics(rows, cfg).select(
        "exchange_rate_name", "processed_at", "total_bid_price_lagged",
        "gap_over_official_wholesale_exchange_rate_lagged", "gap_over_mep_exchange_rate_lagged",
    )


def change_metrics(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.with_changes(_history(spark, root), cfg).select(
        "exchange_rate_name", "processed_at",
        "change_total_bid_price", "change_gap_over_official_wholesale_exchange_rate",
        "change_gap_over_mep_exchange_rate", "is_high_change_total_bid_price",
        "is_high_change_gap_over_official_wholesale_exchange_rate",
        "is_high_change_gap_over_mep_exchange_rate",
    )


def build_mart(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return mart.build_mart(_history(spark, root), cfg)


def latest_batch(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.latest_batch(_history(spark, root), cfg).select(
        "exchange_rate_name", "source_reference", "total_bid_price", "total_ask_price", "processed_at"
    )


def rate_report(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The newest batch's report; reads that batch and each rate's last one before it, not the whole history."""
    history = _history(spark, root)
    newest = spark.createDataFrame([(stored_high_water_mark(history),)], "processed_at timestamp_ntz")
    return reports.rate_report(rows_with_previous(history, newest), cfg)


def report_backfill(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.report_backfill(_history(spark, root), cfg)


def top_arbitrage(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.top_arbitrage(_history(spark, root), cfg)


def arbitrage_alerts(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.arbitrage_alerts(_history(spark, root), cfg)


def official_gap_alerts(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.official_gap_alerts(_history(spark, root), cfg)


def mep_gap_alerts(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.mep_gap_alerts(_history(spark, root), cfg)


def price_rise_alerts(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.price_rise_alerts(_history(spark, root), cfg)


def alert_outbox(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.alert_outbox(_history(spark, root), cfg)


def arbitrage_episodes(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return reports.arbitrage_episodes(_history(spark, root), cfg)


def latest_per_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_per_rate(_history(spark, root))


def gap_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.gap_daily_summary(_history(spark, root))


def gap_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.gap_quantiles_daily(_history(spark, root))


def check_not_null_history(spark: SparkSession, root: str, failures: str | None = None) -> DataFrame:
    """Rows that break each not-null rule; the rows themselves are added to the table ``failures`` when it is given."""
    if failures:
        write_table(quality.not_null_failures(_history(spark, root), quality.HISTORY_NOT_NULL), failures, mode="append")
    return quality.check_not_null(_history(spark, root), quality.HISTORY_NOT_NULL)


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_combination(_history(spark, root), ["exchange_rate_name", "processed_at"])


def check_recency(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return quality.check_recency(_history(spark, root), cfg)


def stale_quotes(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return quality.stale_quotes(_history(spark, root), cfg)



def venue_reliability(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per crypto venue and month: shares of the month's batches with the venue missing, zero-filled or stale."""
    return quality.venue_reliability(_history(spark, root), cfg)


def gap_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return signals.gap_daily_ohlc(_history(spark, root))


def spread_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return signals.spread_by_hour(_history(spark, root))


def alert_threshold_backtest(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return signals.alert_threshold_backtest(_history(spark, root), cfg)


def devaluation_signal(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Each rate's daily gap against the rise of the official wholesale rate over the next 30 days."""
    wholesale = next(i for i, name in cfg.official_indicators if name == OFFICIAL_WHOLESALE)
    official = official_indicator_series(spark, root).filter(F.col("idVariable") == wholesale)
    return signals.devaluation_signal(_history(spark, root), official)


def gap_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each rate's next daily wholesale gap, forecast from the days before, and every earlier forecast beside what came."""
    return forecast.gap_forecast(_history(spark, root))
