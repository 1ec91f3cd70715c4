"""Streaming jobs over the tables under a root folder; each run gets fresh output and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brecha import streaming
from brecha.config import DEFAULT, MonitorConfig
from brecha.operators import ticks
from brecha.plans.refresh import history_from_landed, history_from_slots
from brecha.session import run_folder
from brecha.sinks import write_table
from brecha.sources.payloads import ingest_official
from brecha.sources.seed import load_exchange_names
from brecha.sources.tables import Tables, table_path

LANDED = ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")


def tick_dedup(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    work = run_folder(spark, "tick_dedup")
    return streaming.tick_dedup_stream(spark, table_path(root, "quote_ticks"), f"{work}/ticks",
                                       f"{work}/checkpoint", cfg)


def snapshot_quotes(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    work = run_folder(spark, "snapshot_quotes")
    return streaming.snapshot_stream(spark, table_path(root, "quote_ticks"), f"{work}/slots",
                                     f"{work}/checkpoint", cfg)


def snapshot_quotes_schedule(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    work = run_folder(spark, "snapshot_quotes_schedule")
    return streaming.snapshot_stream(spark, table_path(root, "quote_ticks"), f"{work}/slots",
                                     f"{work}/checkpoint", cfg, scheduled_only=True)


def stream_history(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Grow the history from the landed tables as a stream; returns the rows appended.

    The stored history under ``root`` is the read-only base; landed batches
    after its latest batch are appended to this run's folder.
    """
    work = run_folder(spark, "stream_history")
    t = Tables(spark, root)
    seed = load_exchange_names(t.exchange_names)
    landed = {name: table_path(root, name) for name in LANDED}
    return streaming.history_stream(
        spark, landed, f"{work}/rate_history", f"{work}/checkpoint",
        lambda tables: history_from_landed(tables, seed, cfg), base=t.rate_history, complete=True,
    )


def stream_alerts(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    work = run_folder(spark, "stream_alerts")
    return streaming.alerts_stream(spark, table_path(root, "rate_history"), f"{work}/outbox",
                                   f"{work}/state", f"{work}/checkpoint", cfg)


def stream_snapshot_history(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Grow the history from the tick stream: finished 30-minute slots become batches.

    The stored history under ``root`` is the read-only base; slots after its
    latest batch are appended to this run's folder, with the official rates known at their
    end. Returns the rows appended.
    """
    work = run_folder(spark, "stream_snapshot_history")
    t = Tables(spark, root)
    # Parsed once; every micro-batch looks its rates up there.
    write_table(ingest_official(t.official_payloads), f"{work}/official")
    seed = load_exchange_names(t.exchange_names)
    return streaming.snapshot_history_stream(
        spark, table_path(root, "quote_ticks"), work, f"{work}/checkpoint",
        lambda slots: history_from_slots(slots, seed, cfg, spark.read.parquet(f"{work}/official")),
        base=t.rate_history, cfg=cfg, complete=True,
    )


def live_official_gaps(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Sample the tick stream and set each slot beside the official wholesale rate known at its end.

    ``out`` keeps the slots and the stream's progress from one run to the next; without it a fresh folder
    is used. Rates are looked up for the whole slot table on each run, so a rate that landed late is
    seen by the slots that it was published before.
    """
    work = run_folder(spark, "live_official_gaps")
    kept = (out or work).rstrip("/")
    slots = streaming.snapshot_stream(spark, table_path(root, "quote_ticks"), f"{kept}/slots", f"{kept}/checkpoint", cfg)
    gaps = ticks.official_gaps(slots, ingest_official(Tables(spark, root).official_payloads), cfg)
    write_table(gaps, f"{work}/gaps")
    return spark.read.parquet(f"{work}/gaps")
