"""The scheduled refresh and the jobs that write: history appends, outbox, exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.config import DEFAULT, MonitorConfig
from brecha.operators import history as hist
from brecha.operators import mart, reports, staging, ticks
from brecha.operators.common import join_null_safe
from brecha.session import path_exists, run_folder
from brecha.sinks import append_history as append_to_history
from brecha.sinks import export_mart as write_export
from brecha.sinks import (append_late, compact_history, current_version, high_water_mark, history_view, new_batches, read_if_exists, stored_batches,
                          stored_high_water_mark, write_outbox, write_table)
from brecha.sources import bars, payloads
from brecha.sources.seed import load_exchange_names
from brecha.sources.schemas import HISTORY_SCHEMA
from brecha.sources.tables import Tables
from brecha.streaming import last_observations


def raw_tables(official: DataFrame, dollar: DataFrame, crypto: DataFrame, price_bars: DataFrame,
               cfg: MonitorConfig = DEFAULT) -> dict[str, DataFrame]:
    """The five raw tables flattened from landed payloads and bars."""
    return {
        "raw_official": payloads.ingest_official(official),
        "raw_other": payloads.ingest_other(dollar, cfg),
        "raw_mep": payloads.ingest_mep(dollar, cfg),
        "raw_crypto": payloads.ingest_crypto(crypto),
        "raw_ccl": bars.implied_ccl_rates(bars.align_latest_bars(price_bars, cfg), cfg),
    }


def write_raw_tables(spark: SparkSession, landed: dict[str, DataFrame], work: str,
                     cfg: MonitorConfig = DEFAULT) -> dict[str, DataFrame]:
    """Parse the landed tables once into raw tables under ``work``; returns them read back.

    Staging reads each raw table more than once (rows and batch averages),
    so parsing JSON once and reading Parquet after is the cheaper plan, and
    a lost executor repeats only the work since the last written table. The
    five writes are independent jobs, submitted together so they share the
    cluster instead of queueing.
    """
    raw = raw_tables(landed["official_payloads"], landed["dollar_payloads"], landed["crypto_payloads"],
                     landed["price_bars"], cfg)
    with ThreadPoolExecutor(max_workers=len(raw)) as pool:
        for done in [pool.submit(write_table, df, f"{work}/{name}") for name, df in raw.items()]:
            done.result()
    return {name: spark.read.parquet(f"{work}/{name}") for name in raw}


def quotes_from_raw(raw: dict[str, DataFrame], seed: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Raw tables -> the union of the five staged quote sets."""
    return hist.union_quotes(
        staging.stage_official(raw["raw_official"], cfg),
        staging.stage_other(raw["raw_other"], cfg),
        staging.stage_crypto(raw["raw_crypto"], seed, cfg),
        staging.stage_mep(raw["raw_mep"], cfg),
        staging.stage_ccl(raw["raw_ccl"], cfg),
    )


def history_from_raw(raw: dict[str, DataFrame], seed: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Raw tables -> staged quotes -> the 15-column history."""
    return hist.build_history(quotes_from_raw(raw, seed, cfg), cfg)


def history_from_slots(slots: DataFrame, seed: DataFrame, cfg: MonitorConfig = DEFAULT,
                       official: DataFrame | None = None) -> DataFrame:
    """Sampled tick slots -> staged crypto, other-dollar and MEP quotes -> the 15-column history.

    Ticks carry no official rates. With ``official``, raw official rows, each batch gets the rates known
    at its slot's end (see ``history.carried_official_rates``); without it they are null.
    """
    rows = hist.build_history(ticks.slot_quotes(slots, seed, cfg), cfg)
    if official is None:
        return rows
    known = hist.carried_official_rates(official, rows, cfg)
    return rows.drop("official_retailer_dollar", "official_wholesale_dollar").join(known, "processed_at", "left").select(*rows.columns)


def history_from_landed(tables: dict[str, DataFrame], seed: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Landed payloads and bars -> the 15-column history, as one lazy plan (no writes)."""
    raw = raw_tables(tables["official_payloads"], tables["dollar_payloads"], tables["crypto_payloads"],
                     tables["price_bars"], cfg)
    return history_from_raw(raw, seed, cfg)


def landed_after(tables: dict[str, DataFrame], mark) -> dict[str, DataFrame]:
    """Landed rows of batches newer than ``mark`` (all of them when it is None).

    Every step from landed rows to history rows works batch by batch, so
    dropping whole older batches first changes nothing in the newer ones; the
    literal filter reaches the Parquet scans, and a refresh parses only what
    is new.
    """
    if mark is None:
        return dict(tables)
    return {name: df.filter(F.col("processed_at") > F.lit(mark)) for name, df in tables.items()}


def append_history(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Append the landed batches newer than the stored history; returns the batch times appended.

    The stored table under ``root`` is read only, so new batches go to a
    folder of this run that extends it. Running it again on its own output
    appends nothing, because every candidate is then at or below the mark.
    """
    t = Tables(spark, root)
    path = f"{run_folder(spark, 'append_history')}/rate_history"
    seed = load_exchange_names(t.exchange_names)
    landed = {n: getattr(t, n) for n in ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")}
    mark = high_water_mark(spark, path, t.rate_history)
    raw = write_raw_tables(spark, landed_after(landed, mark), path.rsplit("/", 1)[0], cfg)
    return append_to_history(spark, history_from_raw(raw, seed, cfg), path, base=t.rate_history, mark=mark)


# Spans, in days, searched for each rate's last observation before new batches.
LOOKBACK_DAYS = (1, 7, 31, 366, None)


def previous_observations(history: DataFrame, names: DataFrame, before, spans=LOOKBACK_DAYS) -> DataFrame:
    """For each rate in ``names``, the non-official rows of its last batch before ``before``.

    Tries widening spans ending at ``before`` (one day, a week, ...) and
    takes the first that holds every rate: each rate's last batch inside it
    is then its last batch overall. A refresh therefore usually reads one
    day of history. The last span (None) is the whole history before
    ``before``, needed only when some rate was absent for longer, or is new.
    Each span is a literal range on processed_at, which reaches the scan, and
    each try is planned on its own, so plans do not grow with the tries.
    """
    earlier = mart.non_official(history).filter(F.col("processed_at") < F.lit(before))
    earlier = join_null_safe(earlier, names, ["exchange_rate_name"], "left_semi")
    wanted = names.count()
    for days in spans:
        if days is None:
            return last_observations(earlier)
        span = earlier.filter(F.col("processed_at") >= F.lit(before - timedelta(days=days)))
        if span.select("exchange_rate_name").distinct().count() == wanted:
            return last_observations(span)
    return last_observations(earlier)


def rows_with_previous(history: DataFrame, batches: DataFrame, last_seen: DataFrame | None = None) -> DataFrame:
    """Rows of ``batches`` plus, per rate in them, the rows of its last batch before the first of them.

    That is all the mart needs to compute the lag and changes of those
    batches, so a refresh extends the mart instead of rebuilding it. ``last_seen`` holds every rate's last
    rows before the first batch, when they are known; then the history is not searched.
    """
    first = batches.agg(F.min("processed_at")).first()[0]
    if first is None:
        return history.filter(F.lit(False))
    new_rows = history.filter(F.col("processed_at") >= F.lit(first)).join(batches, "processed_at", "left_semi")
    names = mart.non_official(new_rows).select("exchange_rate_name").distinct()
    if last_seen is not None:
        previous = join_null_safe(last_seen.select(*new_rows.columns), names, ["exchange_rate_name"], "left_semi")
    else:
        previous = previous_observations(history, names, first)
    return new_rows.unionByName(previous)


def last_seen_path(out: str, mark) -> str:
    return f"{out}/last_seen/{mark:%Y%m%dT%H%M%S%f}"


def stored_last_seen(spark: SparkSession, out: str, mark) -> DataFrame | None:
    """Each rate's last rows as of batch ``mark``, if the refresh that ended there stored them.

    Rows that were added to older batches since then count too.
    """
    if mark is None or not path_exists(spark, f"{last_seen_path(out, mark)}/_SUCCESS"):
        return None
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(last_seen_path(out, mark))
    if path_exists(spark, f"{out}/late_rows"):
        late = spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/late_rows")
        rows = last_observations(rows.unionByName(mart.non_official(late)))
    return rows


def mart_for_batches(history: DataFrame, batches: DataFrame, cfg: MonitorConfig = DEFAULT,
                     context: DataFrame | None = None) -> DataFrame:
    """Mart rows of the given batches only.

    ``context`` is ``rows_with_previous(history, batches)`` when the caller
    already has it.
    """
    context = rows_with_previous(history, batches) if context is None else context
    return mart.build_mart(context, cfg).join(batches, "processed_at", "left_semi")


def alerts_for_batches(history: DataFrame, batches: DataFrame, cfg: MonitorConfig = DEFAULT,
                       context: DataFrame | None = None) -> DataFrame:
    """Outbox rows of the given batches only; ``context`` as for ``mart_for_batches``."""
    context = rows_with_previous(history, batches) if context is None else context
    return reports.alert_outbox(context, cfg).join(batches, "processed_at", "left_semi")


def refresh_run(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """One refresh: land payloads and bars, append new batches, extend the mart, write report and outbox.

    ``out`` is the folder that keeps history, mart, report and outbox from one refresh to the
    next: each refresh continues where the last one stopped, and queues no message twice. Without
    it, a fresh folder is used. The stored history under ``root`` is read only; new batches are
    appended in ``out`` on top of it.

    Raw tables are written first, so staging reads Parquet rather than re-parsing JSON, and a lost
    executor only repeats work since the last written table. The report is written last. Batches
    newer than the last report are due, so a refresh that was cut off is finished by the next.
    Returns the report rows of the newest batch, with their batch time.
    """
    t = Tables(spark, root)
    work = run_folder(spark, "refresh_run")
    out = (out or work).rstrip("/")
    seed = load_exchange_names(t.exchange_names)
    landed = {n: getattr(t, n) for n in ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")}
    history_path = f"{out}/rate_history"
    mark = high_water_mark(spark, history_path, t.rate_history)
    landed = landed_after(landed, mark)
    raw = write_raw_tables(spark, landed, work, cfg)
    write_table(payloads.payload_quarantine(landed["official_payloads"], landed["dollar_payloads"],
                                            landed["crypto_payloads"], cfg), f"{work}/quarantine")
    append_to_history(spark, history_from_raw(raw, seed, cfg), history_path, base=t.rate_history, mark=mark)
    history = history_view(spark, history_path, base=t.rate_history)
    reported = stored_high_water_mark(read_if_exists(spark, f"{out}/report"))
    # Late rows of older batches may lie there too; only batches after the base are due.
    done = max((m for m in (reported, stored_high_water_mark(t.rate_history)) if m is not None), default=None)
    due = new_batches(stored_batches(spark, current_version(spark, history_path)), done).distinct()
    # The due batches and each of their rates' previous observation: everything
    # the mart, the report and the alerts of this refresh read, written once.
    last_seen = stored_last_seen(spark, out, done)
    write_table(rows_with_previous(history, due, last_seen), f"{work}/context")
    context = spark.read.schema(HISTORY_SCHEMA).parquet(f"{work}/context")
    mart_rows = mart_for_batches(history, due, cfg, context).withColumn("processed_date", F.to_date("processed_at"))
    if path_exists(spark, f"{out}/mart"):
        mart_rows = mart_rows.join(stored_batches(spark, f"{out}/mart").distinct(), "processed_at", "left_anti")
    write_table(mart_rows, f"{out}/mart", mode="append", partition_by=["processed_date"])
    write_outbox(spark, alerts_for_batches(history, due, cfg, context), f"{out}/outbox")
    newest = high_water_mark(spark, history_path, t.rate_history)
    if reported is None or newest > reported:
        newest_rows = context if not context.isEmpty() else rows_with_previous(
            history, spark.createDataFrame([(newest,)], "processed_at timestamp_ntz"))
        report = reports.rate_report(newest_rows, cfg).withColumn("processed_at", F.lit(newest).cast("timestamp_ntz"))
        if not path_exists(spark, last_seen_path(out, newest)):
            # Only the first refresh reads the whole history for this.
            known = mart.non_official(history if last_seen is None else last_seen.unionByName(context))
            write_table(last_observations(known), last_seen_path(out, newest), mode="errorifexists")
        write_table(report, f"{out}/report", mode="append")
    return spark.read.parquet(f"{out}/report").filter(F.col("processed_at") == F.lit(newest))


def catch_up_refresh(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Refresh the folder ``out`` (see ``refresh_run``) and return the messages of the batches it appended."""
    base = Tables(spark, root).rate_history
    out = (out or run_folder(spark, "catch_up_refresh")).rstrip("/")
    mark = high_water_mark(spark, f"{out}/rate_history", base)
    refresh_run(spark, root, cfg, out)
    schema = reports.alert_outbox(base, cfg).schema
    return new_batches(spark.read.schema(schema).parquet(f"{out}/outbox").select(schema.names), mark)


def history_backfill(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Add every quote that landed after its batch was stored; returns the quotes added.

    ``out`` is the folder of ``refresh_run``, whose history grows on top of the stored one; without it, a
    fresh folder is used. Stored rows stay as they are. A late quote gets the benchmarks of its batch's
    stored and late rows together. A second run finds nothing to add.
    """
    t = Tables(spark, root)
    work = run_folder(spark, "history_backfill")
    out = (out or work).rstrip("/")
    path = f"{out}/rate_history"
    stored = history_view(spark, path, base=t.rate_history)
    mark = high_water_mark(spark, path, t.rate_history)
    upto = F.lit(False) if mark is None else F.col("processed_at") <= F.lit(mark)
    landed = {n: getattr(t, n).filter(upto) for n in ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")}
    quotes = quotes_from_raw(write_raw_tables(spark, landed, work, cfg), load_exchange_names(t.exchange_names), cfg)
    write_table(hist.late_quotes(quotes, stored), f"{work}/late")
    late = hist.joined_to_batches(spark.read.parquet(f"{work}/late"), stored)
    write_table(late, f"{work}/added")
    added = spark.read.schema(HISTORY_SCHEMA).parquet(f"{work}/added")
    write_table(added, f"{out}/late_rows", mode="append")  # refreshes look here for previous observations
    append_late(spark, added, path)
    return added.select("processed_at", "source_reference", "exchange_rate_name", *hist.PRICE_COLUMNS,
                        "official_retailer_dollar", "official_wholesale_dollar", "avg_mep_dollar", "updated_at")


def history_audit(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per batch and source, where the stored history differs from one rebuilt from the landed data."""
    t = Tables(spark, root)
    mark = stored_high_water_mark(t.rate_history)
    upto = F.lit(False) if mark is None else F.col("processed_at") <= F.lit(mark)
    landed = {n: getattr(t, n).filter(upto) for n in ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")}
    raw = write_raw_tables(spark, landed, run_folder(spark, "history_audit"), cfg)
    rebuilt = hist.zero_fill_prices(quotes_from_raw(raw, load_exchange_names(t.exchange_names), cfg))
    return hist.history_audit(t.rate_history, rebuilt)


def history_dedup(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Rewrite the history with each exact repeated row kept once; returns the new table.

    With ``out``, the history that refreshes keep there is rewritten in place. Without it, the table
    under ``root``, which is never written, is compacted into a fresh folder.
    """
    if out:
        return compact_history(spark, f"{out.rstrip('/')}/rate_history")
    return compact_history(spark, f"{run_folder(spark, 'history_dedup')}/rate_history", Tables(spark, root).rate_history)


def export_mart(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT, fmt: str = "csv") -> DataFrame:
    """Write the mart as CSV files with a header; returns the files read back."""
    m = mart.build_mart(Tables(spark, root).rate_history, cfg)
    path = f"{run_folder(spark, 'export_mart')}/mart_{fmt}"
    write_export(m, path, fmt)
    if fmt == "csv":
        return spark.read.schema(m.schema).option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    return spark.read.parquet(path)
