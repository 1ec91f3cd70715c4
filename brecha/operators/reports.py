"""Report, alerts, outbox and the history-derived summaries built on the mart.

Alerts and the report are judged per batch, as each batch would look when it
was newest; ``latest_batch`` narrows any of them to the newest batch only.
All rounding follows two rules (see ``functions.numeric``): the report rounds
``x * 100`` half to even, alerts round the exact double to two decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brecha.config import DEFAULT, SOURCE_CRYPTO, MonitorConfig
from brecha.functions.numeric import round_half_even_2, round_nearest_2, two_decimals_text
from brecha.operators.common import join_null_safe
from brecha.operators.mart import (
    LAGGED_METRICS, batch_arbitrage, benchmark_gaps, change_metrics, lag_metrics, non_official,
)


# --- newest batch ------------------------------------------------------------

def newest_batch_time(history: DataFrame):
    """The greatest processed_at of the whole table (a single value)."""
    return history.agg(F.max("processed_at")).first()[0]


def reported_rows(df: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Non-official rows without the never-reported names (saving and tourist dollars); nameless ones stay."""
    unreported = F.col("exchange_rate_name").isin(*cfg.unreported_names)
    return non_official(df).filter(~F.coalesce(unreported, F.lit(False)))


def latest_batch(history: DataFrame, cfg: MonitorConfig = DEFAULT, newest=None) -> DataFrame:
    """Rows of the newest batch overall, without official, saving and tourist rows.

    The newest batch time is read first and applied as a literal, so the
    filter reaches the Parquet scan and prunes row groups by their statistics.
    """
    newest = newest_batch_time(history) if newest is None else newest
    return reported_rows(history.filter(F.col("processed_at") == F.lit(newest)), cfg)


# --- changes against the previous observation ----------------------------------

def with_changes(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Non-official rows with gaps, lagged metrics and changes (every batch)."""
    return change_metrics(lag_metrics(benchmark_gaps(non_official(history)), cfg), cfg)


def newest_with_changes(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The newest batch's reported rows with changes against each rate's previous observation.

    Only the newest batch needs a previous observation, so instead of lagging
    every series this takes, per rate, the greatest earlier batch with one
    partially aggregated pass (``max`` of a (processed_at, value) struct), and
    joins it to the few newest rows.
    """
    newest = newest_batch_time(history)
    gaps = benchmark_gaps(non_official(history))
    current = reported_rows(gaps.filter(F.col("processed_at") == F.lit(newest)), cfg)
    earlier = gaps.filter(F.col("processed_at") < F.lit(newest)).groupBy("exchange_rate_name").agg(
        *[
            F.max(F.struct(F.col("processed_at").alias("t"), F.col(m).alias("v")))["v"].alias(f"{m}_lagged")
            for m in LAGGED_METRICS
        ]
    )
    joined = join_null_safe(current, earlier, ["exchange_rate_name"])
    return change_metrics(joined, cfg)


# --- report --------------------------------------------------------------------

def _report_filter(cfg: MonitorConfig):
    name = F.col("exchange_rate_name")
    return (
        name.isin(*cfg.top_exchanges)
        | (F.col("source_reference") != F.lit(SOURCE_CRYPTO))
        | name.isin(*cfg.report_extra_names)
    )


def _ranked_report(rows: DataFrame, cfg: MonitorConfig) -> DataFrame:
    shaped = rows.filter(_report_filter(cfg)).select(
        "processed_at",
        "exchange_rate_name",
        round_half_even_2("total_bid_price").alias("bid_price"),
        round_half_even_2(F.col("change_total_bid_price") * F.lit(100.0)).alias("change_pct"),
    )
    w = Window.partitionBy("processed_at").orderBy(
        F.col("bid_price").desc_nulls_last(), F.col("exchange_rate_name").asc_nulls_last()
    )
    return shaped.withColumn("position", F.row_number().over(w).cast("int"))


def rate_report(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The newest batch's headline rates ranked by rounded bid, with percent change."""
    ranked = _ranked_report(newest_with_changes(history, cfg), cfg)
    return ranked.select("exchange_rate_name", "bid_price", "change_pct", "position")


def report_backfill(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The ranked report of every batch, as it would have looked when newest."""
    rows = reported_rows(with_changes(history, cfg), cfg)
    return _ranked_report(rows, cfg).select(
        "processed_at", "exchange_rate_name", "bid_price", "change_pct", "position"
    )


# --- arbitrage -----------------------------------------------------------------

def top_arbitrage(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per batch with an opportunity: the flagged top exchange with the highest bid (ties by name)."""
    per_batch = batch_arbitrage(history, cfg).filter(F.col("is_arbitrage_opportunity"))
    cand = non_official(history).filter(
        (F.col("source_reference") == F.lit(SOURCE_CRYPTO))
        & F.col("exchange_rate_name").isin(*cfg.top_exchanges)
    )
    # min_by over (-bid, name): highest bid first, then name ascending; an
    # aggregate, so a batch never has to be sorted in one task.
    order_key = F.struct((-F.col("total_bid_price")).alias("nb"), F.col("exchange_rate_name").alias("n"))
    best = cand.groupBy("processed_at").agg(
        F.min_by(F.struct("exchange_rate_name", "total_bid_price"), order_key).alias("best")
    )
    return best.join(per_batch, "processed_at").select(
        "processed_at", "best.exchange_rate_name", "best.total_bid_price", "arbitrage_ratio"
    )


def arbitrage_episodes(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Maximal runs of consecutive batches with an arbitrage opportunity.

    Runs are numbered within each day by a window over that day's batches;
    a per-day summary (one row per day) then links a run that starts a day to
    the previous day's last run. Only the per-day summary is ordered globally.
    """
    per_batch = batch_arbitrage(history, cfg).select(
        "processed_at", F.coalesce("is_arbitrage_opportunity", F.lit(False)).alias("flag"), "arbitrage_ratio"
    ).withColumn("day", F.to_date("processed_at"))
    w = Window.partitionBy("day").orderBy("processed_at")
    marked = per_batch.withColumn("prev", F.lag("flag").over(w)).withColumn(
        "is_start", F.col("flag") & ~F.coalesce(F.col("prev"), F.lit(False))
    ).withColumn(
        "local_run", F.sum(F.col("is_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    days = marked.groupBy("day").agg(
        F.min_by("flag", "processed_at").alias("first_flag"),
        F.max_by("flag", "processed_at").alias("last_flag"),
        F.sum(F.col("is_start").cast("int")).alias("runs"),
    )
    # The day-level order is over calendar days, bounded by the time span, not by data volume.
    wd = Window.orderBy("day")
    days = days.withColumn(
        "merged", F.col("first_flag") & F.coalesce(F.lag("last_flag").over(wd), F.lit(False))
    ).withColumn(
        "net", F.col("runs") - F.col("merged").cast("int")
    ).withColumn(
        "before", F.coalesce(F.sum("net").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    runs = marked.filter("flag").join(days.select("day", "merged", "before"), "day")
    runs = runs.withColumn(
        "episode", F.col("before") + F.col("local_run") - F.col("merged").cast("int")
    )
    return runs.groupBy("episode").agg(
        F.min("processed_at").alias("start_at"),
        F.max("processed_at").alias("end_at"),
        F.count(F.lit(1)).alias("batches"),
        F.max("arbitrage_ratio").alias("peak_ratio"),
    ).select("start_at", "end_at", "batches", "peak_ratio")


# --- alerts ----------------------------------------------------------------------

def official_gap_alerts(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """One alert per quote whose gap over the official wholesale rate exceeds the threshold."""
    gap = "gap_over_official_wholesale_exchange_rate"
    rows = benchmark_gaps(reported_rows(history, cfg)).filter(F.col(gap) > F.lit(cfg.official_gap_threshold))
    return rows.select("processed_at", "exchange_rate_name", round_nearest_2(F.col(gap) * 100).alias("gap_pct"))


def mep_gap_alerts(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """One alert per quote whose gap over the average bond-implied dollar exceeds the threshold."""
    gap = "gap_over_mep_exchange_rate"
    rows = benchmark_gaps(reported_rows(history, cfg)).filter(F.col(gap) > F.lit(cfg.mep_gap_threshold))
    return rows.select("processed_at", "exchange_rate_name", round_nearest_2(F.col(gap) * 100).alias("gap_pct"))


def arbitrage_alerts(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """At most one arbitrage alert per batch, naming one top exchange."""
    return top_arbitrage(history, cfg).select(
        "processed_at", "exchange_rate_name", round_nearest_2(F.col("arbitrage_ratio") * 100).alias("ratio_pct")
    )


def price_rise_alerts(history: DataFrame, cfg: MonitorConfig = DEFAULT, changes: DataFrame | None = None) -> DataFrame:
    """One alert per quote whose bid rose more than the threshold since its previous observation."""
    changes = with_changes(history, cfg) if changes is None else changes
    rows = reported_rows(changes, cfg).filter(F.col("is_high_change_total_bid_price"))
    return rows.select(
        "processed_at", "exchange_rate_name",
        round_nearest_2(F.col("change_total_bid_price") * 100).alias("rise_pct"),
        round_nearest_2("total_bid_price_lagged").alias("previous_bid"),
        round_nearest_2("total_bid_price").alias("current_bid"),
    )


ALERT_KINDS = (("official_gap", 1), ("mep_gap", 2), ("arbitrage", 3), ("price_rise", 4))


def _message(kind: str):
    pct = two_decimals_text("value_pct")
    name = F.coalesce("exchange_rate_name", F.lit("An unnamed rate"))
    if kind == "official_gap":
        return F.concat(name, F.lit(" trades "), pct, F.lit("% above the official wholesale dollar"))
    if kind == "mep_gap":
        return F.concat(name, F.lit(" trades "), pct, F.lit("% above the average MEP dollar"))
    if kind == "arbitrage":
        return F.concat(F.lit("Arbitrage opportunity of "), pct, F.lit("% across top exchanges, selling at "), name)
    return F.concat(
        name, F.lit(" bid rose "), pct, F.lit("% since its previous observation, from "),
        two_decimals_text("previous_bid"), F.lit(" to "), two_decimals_text("current_bid"),
    )


def alert_outbox(history: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """All four alert kinds of every batch as ready-to-send messages.

    Within a batch the kinds are ordered official gap, MEP gap, arbitrage,
    price rise (``seq`` 1-4). ``payload`` is the JSON body ``{"body": ...}``.
    """
    parts = {
        "official_gap": official_gap_alerts(history, cfg).withColumnRenamed("gap_pct", "value_pct"),
        "mep_gap": mep_gap_alerts(history, cfg).withColumnRenamed("gap_pct", "value_pct"),
        "arbitrage": arbitrage_alerts(history, cfg).withColumnRenamed("ratio_pct", "value_pct"),
        "price_rise": price_rise_alerts(history, cfg).withColumnRenamed("rise_pct", "value_pct"),
    }
    out = None
    for kind, seq in ALERT_KINDS:
        df = parts[kind]
        if kind != "price_rise":
            df = df.withColumn("previous_bid", F.lit(None).cast("double")).withColumn(
                "current_bid", F.lit(None).cast("double"))
        df = df.withColumn("kind", F.lit(kind)).withColumn("seq", F.lit(seq).cast("int")).withColumn(
            "body", _message(kind))
        out = df if out is None else out.unionByName(df)
    return out.select(
        "processed_at", "kind", "seq", "exchange_rate_name", "value_pct", "body",
        F.to_json(F.struct("body")).alias("payload"),
    )


# --- history summaries -------------------------------------------------------------

def latest_per_rate(history: DataFrame) -> DataFrame:
    """Each rate's most recent stored observation, whatever batch it came from."""
    rows = benchmark_gaps(non_official(history))
    order = F.struct("processed_at", "total_bid_price", "total_ask_price")
    best = rows.groupBy("exchange_rate_name").agg(
        F.max_by(
            F.struct("source_reference", "total_bid_price", "total_ask_price",
                     "gap_over_official_wholesale_exchange_rate", "processed_at"),
            order,
        ).alias("r")
    )
    return best.select(
        "exchange_rate_name", "r.source_reference", "r.total_bid_price", "r.total_ask_price",
        "r.gap_over_official_wholesale_exchange_rate", "r.processed_at",
    )


def gap_daily_summary(history: DataFrame) -> DataFrame:
    """Per rate and local day: observations and mean / min / max wholesale gap, mean MEP gap."""
    rows = benchmark_gaps(non_official(history).distinct())
    wg = F.col("gap_over_official_wholesale_exchange_rate")
    return rows.groupBy("exchange_rate_name", F.to_date("processed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(wg).alias("avg_wholesale_gap"),
        F.min(wg).alias("min_wholesale_gap"),
        F.max(wg).alias("max_wholesale_gap"),
        F.avg("gap_over_mep_exchange_rate").alias("avg_mep_gap"),
    )


def gap_quantiles_daily(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the wholesale gap per source and local day.

    ``percentile_approx`` keeps a mergeable sketch per group, so it is combined
    map-side; with ``accuracy`` 10 000 the rank error is at most 1/10 000.
    """
    gap = "gap_over_official_wholesale_exchange_rate"
    rows = benchmark_gaps(non_official(history)).filter(F.col(gap).isNotNull())
    q = F.percentile_approx(gap, [0.5, 0.9], accuracy)
    return rows.groupBy("source_reference", F.to_date("processed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("source_reference", "day", "n", F.col("q")[0].alias("p50_gap"), F.col("q")[1].alias("p90_gap"))


def source_averages(history: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per batch and source: recomputed mean bid and ask (zeros skipped) against the stored mean."""
    rows = history.distinct()
    bid, ask = F.col("total_bid_price"), F.col("total_ask_price")
    out = rows.groupBy("processed_at", "source_reference").agg(
        F.avg(F.when(bid > 0, bid)).alias("mean_total_bid"),
        F.avg(F.when(ask > 0, ask)).alias("mean_total_ask"),
        F.max("avg_total_bid_price").alias("stored_avg_bid"),
    )
    diff = F.abs(F.col("stored_avg_bid") - F.col("mean_total_bid"))
    mismatch = F.coalesce(diff > F.lit(tolerance) * F.abs(F.col("mean_total_bid")), F.lit(False))
    return out.withColumn("mismatch", mismatch)

