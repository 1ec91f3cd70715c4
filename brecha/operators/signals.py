"""Longer-term readings of the history: daily gaps, spreads by hour, alert settings and devaluations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brecha.config import DEFAULT, SOURCE_CRYPTO, MonitorConfig
from brecha.operators.mart import batch_arbitrage, benchmark_gaps, bid_ask_spread, non_official
from brecha.operators.reports import ALERT_KINDS, reported_rows, with_changes

WHOLESALE_GAP = "gap_over_official_wholesale_exchange_rate"


def priced_gaps(history: DataFrame) -> DataFrame:
    """Non-official quotes with a price and a wholesale gap; a zero bid stands for a missing price."""
    return benchmark_gaps(non_official(history)).filter((F.col("total_bid_price") != 0) & F.col(WHOLESALE_GAP).isNotNull())


def daily_gaps(history: DataFrame) -> DataFrame:
    """Mean wholesale gap per rate and local day; repeated history rows count once."""
    return priced_gaps(history.distinct()).groupBy("exchange_rate_name", F.to_date("processed_at").alias("day")).agg(
        F.avg(WHOLESALE_GAP).alias("gap"))


def gap_daily_ohlc(history: DataFrame) -> DataFrame:
    """First, last, highest and lowest wholesale gap per rate and local day.

    Of several quotes in the day's first or last batch, the greatest gap counts.
    """
    gap, at = F.col(WHOLESALE_GAP), F.col("processed_at")
    return priced_gaps(history).groupBy("exchange_rate_name", F.to_date(at).alias("day")).agg(
        F.min_by(gap, F.struct(at, -gap)).alias("open_gap"), F.max_by(gap, F.struct(at, gap)).alias("close_gap"),
        F.max(gap).alias("high_gap"), F.min(gap).alias("low_gap"))


def spread_by_hour(history: DataFrame) -> DataFrame:
    """Mean and median bid-ask spread per crypto venue, month and local hour; repeated rows count once."""
    rows = history.filter(F.col("source_reference") == F.lit(SOURCE_CRYPTO)).distinct().filter(
        (F.col("total_bid_price") != 0) & (F.col("total_ask_price") != 0))
    return bid_ask_spread(rows).groupBy(
        "exchange_rate_name", F.to_date(F.date_trunc("month", "processed_at")).alias("month"), F.hour("processed_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("quotes"), F.avg("spread").alias("mean_spread"), F.median("spread").alias("median_spread"))


def alert_threshold_backtest(history: DataFrame, cfg: MonitorConfig = DEFAULT,
                             factors: Sequence[float] = (0.5, 0.75, 1.0, 1.25, 1.5, 2.0)) -> DataFrame:
    """Messages that each alert kind would have sent over the whole history with its threshold scaled.

    Every value that the lowest threshold would report is compared with all of them in one pass.
    """
    thresholds = {"official_gap": cfg.official_gap_threshold, "mep_gap": cfg.mep_gap_threshold,
                  "arbitrage": cfg.arbitrage_threshold, "price_rise": cfg.bid_change_threshold}
    gaps = benchmark_gaps(reported_rows(history, cfg))
    values = {
        "official_gap": gaps.select("processed_at", F.col(WHOLESALE_GAP).alias("value")),
        "mep_gap": gaps.select("processed_at", F.col("gap_over_mep_exchange_rate").alias("value")),
        "arbitrage": batch_arbitrage(history, cfg).select("processed_at", F.col("arbitrage_ratio").alias("value")),
        "price_rise": reported_rows(with_changes(history, cfg), cfg).select("processed_at", F.col("change_total_bid_price").alias("value")),
    }
    found = None
    for kind, _ in ALERT_KINDS:
        steps = F.array(*[F.struct(F.lit(f).alias("factor"), F.lit(thresholds[kind] * f).alias("threshold")) for f in factors])
        rows = values[kind].filter(F.col("value") > F.lit(thresholds[kind] * min(factors))).select(
            F.lit(kind).alias("kind"), "processed_at", "value", F.explode(steps).alias("step")).filter("value > step.threshold")
        found = rows if found is None else found.unionByName(rows)
    counts = found.groupBy("kind", "step.factor").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("processed_at").alias("batches"))
    settings = history.sparkSession.createDataFrame(
        [(kind, float(f), thresholds[kind] * f) for kind, _ in ALERT_KINDS for f in factors], "kind string, factor double, threshold double")
    return settings.join(counts, ["kind", "factor"], "left").select(
        "kind", "factor", "threshold", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("messages", "batches")])


def devaluation_signal(history: DataFrame, official: DataFrame, days_ahead: int = 30) -> DataFrame:
    """How each rate's daily wholesale gap relates to the official rate's rise over the days after.

    ``official`` has one value (``valor``) per date (``fecha``). A date without a value has the one before. Only days
    count whose date ahead the series reaches. Repeated history rows count once. The correlation is null
    with fewer than three days, or when the gap or the rise never varies.
    """
    # One row per calendar day, so the lookup at a shifted date is an equality join.
    following = F.lead("fecha").over(Window.orderBy("fecha"))
    until = F.coalesce(F.date_sub(following, 1), F.col("fecha"))
    daily = official.withColumn("until", until).select("valor", F.explode(F.sequence("fecha", "until")).alias("day"))
    ahead = daily.select(F.date_sub("day", days_ahead).alias("day"), F.col("valor").alias("later"))
    rises = daily.join(ahead, "day").filter("valor != 0").select("day", (F.col("later") / F.col("valor") - 1).alias("rise"))
    varies = (F.count(F.lit(1)) >= 3) & (F.min("gap") < F.max("gap")) & (F.min("rise") < F.max("rise"))
    return daily_gaps(history).join(rises, "day").groupBy("exchange_rate_name").agg(
        F.count(F.lit(1)).alias("days"), F.avg("gap").alias("mean_gap"), F.avg("rise").alias("mean_rise"),
        F.when(varies, F.try_divide(
            F.covar_pop("gap", "rise"), F.stddev_pop("gap") * F.stddev_pop("rise"))).alias("correlation"))
