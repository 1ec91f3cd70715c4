"""Structured Streaming jobs: tick de-duplication, slot sampling, history growth and alerts.

All of them keep their progress in a checkpoint folder, so a restarted query
resumes without loss or repeats:

* ``tick_dedup_stream`` - watermark on quote time plus
  ``dropDuplicatesWithinWatermark`` on tick_id into an exactly-once file sink.
* ``snapshot_stream`` - latest tick per rate and 30-minute slot, as a
  streaming aggregate in update mode; each micro-batch's updated slots are
  written to their own folder (``batch=<id>``, replaced on replay) and the
  table view keeps each slot's latest version.
* ``history_stream`` - new batch times from the landed tables drive
  ``build_history`` in ``foreachBatch``; appends follow the high-water-mark
  rule, and rows that land after their batch was appended are added once, so
  nothing is lost and a replayed micro-batch adds nothing.
* ``snapshot_history_stream`` - slots in append mode, so only finished slots
  (the watermark has passed their end) come out, each exactly once; every
  micro-batch of finished slots is stored, conformed and appended to the
  history with the high-water-mark rule.
* ``alerts_stream`` - each micro-batch of history rows is joined with the last
  observation per rate kept from earlier micro-batches, its alerts are
  written under ``batch=<id>`` and the carried state is versioned the same way.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.config import DEFAULT, MonitorConfig
from brecha.operators import reports
from brecha.operators.common import with_group_stats
from brecha.operators.history import missing_rows
from brecha.sources.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, TICK_SCHEMA
from brecha.session import is_file, path_exists


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    A landing folder is watched as is. A single Parquet file is addressed by a
    one-file glob, because a file source needs a folder or a pattern.
    """
    p = path.rstrip("/")
    if is_file(spark, p):
        return f"{p[:-1]}[{p[-1]}]"
    return p


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(spark, path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --- ticks -----------------------------------------------------------------


def _versioned_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, replaced when the batch is replayed.
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def snapshot_table(spark: SparkSession, out: str) -> DataFrame:
    """The sampled slots: for each rate and slot, its latest version across micro-batches."""
    rows = spark.read.parquet(out)
    best = rows.groupBy("feed", "rate_key", "processed_at").agg(
        F.max(F.struct("quoted_at", "tick_id", "bid", "total_bid", "ask", "total_ask")).alias("t")
    )
    return best.select(
        "feed", "rate_key", "processed_at", "t.bid", "t.total_bid", "t.ask", "t.total_ask",
        "t.quoted_at", "t.tick_id",
    )


# --- history ------------------------------------------------------------------

def history_stream(spark: SparkSession, landed: dict[str, str], history_path: str, checkpoint: str,
                   build, base: DataFrame | None = None, available_now: bool = True,
                   complete: bool = False, grace: timedelta = timedelta(hours=6)) -> DataFrame:
    """Grow the history as complete batches land.

    ``landed`` maps the landed table names (``official_payloads``,
    ``dollar_payloads``, ``crypto_payloads``, ``price_bars``) to their paths.
    A landed file triggers a micro-batch, which appends every batch that is
    complete: all four tables hold something as new, or ``grace`` has passed
    in batch time. It reads the landed rows in a literal time range, which
    reaches the scans, and calls ``build(tables) -> history rows``.

    Rows that land after their batch was appended are added by the micro-batch that brings them: those
    of batches it names again, if the history holds no row of their source and name. Stored rows never
    change, so late rows carry the averages and benchmarks of the whole batch as landed by then,
    and earlier rows keep theirs. ``base`` is
    an older, read-only part of the history; batches up to its latest are
    skipped. ``complete`` says that nothing more will land for the batches
    seen, so those still open are appended at the end. Returns the rows this
    stream appended.
    """
    from brecha.sinks import append_history, append_late, history_view, stored_high_water_mark

    base_mark = stored_high_water_mark(base)
    schemas = {name: spark.read.parquet(path).schema for name, path in landed.items()}
    times = None
    for name, path in landed.items():
        s = read_stream(spark, path, schemas[name]).select("processed_at")
        times = s if times is None else times.unionByName(s)
    if base_mark is not None:
        times = times.filter(F.col("processed_at") > F.lit(base_mark))

    def landed_now() -> dict[str, DataFrame]:
        # Listed again each time, so files landed since the start are read.
        return {name: spark.read.schema(schemas[name]).parquet(landed[name]) for name in landed}

    def append_complete(everything: bool = False) -> None:
        tables = landed_now()
        latest = tables["official_payloads"].select(F.lit(None).cast("timestamp_ntz").alias("at")).limit(0)
        for t in tables.values():
            latest = latest.union(t.agg(F.max("processed_at").cast("timestamp_ntz")))
        times = [r[0] for r in latest.collect()]
        seen = [t for t in times if t is not None]
        if not seen:
            return
        until = max(seen) - grace
        if everything:
            until = max(seen)
        elif len(seen) == len(times):
            until = max(until, min(seen))
        stored = spark.read.parquet(history_path) if path_exists(spark, history_path) else None
        mark = stored_high_water_mark(stored) or base_mark
        in_range = F.col("processed_at") <= F.lit(until)
        if mark is not None:
            in_range &= F.col("processed_at") > F.lit(mark)
        append_history(spark, build({name: t.filter(in_range) for name, t in tables.items()}), history_path)

    def add_late(batch_times: DataFrame) -> None:
        first, last = batch_times.agg(F.min("processed_at"), F.max("processed_at")).first()
        if first is None:
            return
        within = F.col("processed_at").between(F.lit(first), F.lit(last))
        tables = {name: t.filter(within).join(batch_times, "processed_at", "left_semi") for name, t in landed_now().items()}
        append_late(spark, missing_rows(build(tables), history_view(spark, history_path)), history_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        mark = stored_high_water_mark(history_view(spark, history_path))
        append_complete()
        if mark is not None:
            add_late(batch.filter(F.col("processed_at") <= F.lit(mark)).distinct())

    writer = times.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    _run(writer.start())
    if complete:
        append_complete(everything=True)
    if not path_exists(spark, history_path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path).select(*HISTORY_COLUMNS)


# --- alerts ----------------------------------------------------------------------

def last_observations(history: DataFrame) -> DataFrame:
    """Rows at each rate's greatest processed_at (all of them, repeats kept)."""
    marked = with_group_stats(history, ["exchange_rate_name"], {"__last": F.max("processed_at")})
    return marked.filter(F.col("processed_at") == F.col("__last")).drop("__last")


def alerts_stream(spark: SparkSession, history_path: str, outbox: str, state: str, checkpoint: str,
                  cfg: MonitorConfig = DEFAULT, max_files: int | None = None,
                  available_now: bool = True) -> DataFrame:
    """Emit each arriving history batch's alerts, with lags reaching into earlier micro-batches.

    A batch may arrive in several files, so the newest one is stored until a later one arrives.
    The result adds its alerts as of now; they enter ``outbox`` once it is complete.
    """
    stream = read_stream(spark, history_path, spark.read.parquet(history_path).schema, max_files)

    def alerts_after(new_rows: DataFrame, carried: DataFrame | None) -> DataFrame:
        if carried is None:
            return reports.alert_outbox(new_rows, cfg)
        out = reports.alert_outbox(new_rows.unionByName(carried.select(*HISTORY_COLUMNS)), cfg)
        return out.join(carried.select("processed_at").distinct(), "processed_at", "left_anti")

    def process(batch: DataFrame, batch_id: int) -> None:
        # The newest batch may still be arriving, so it waits for a later one.
        rows = batch.select(*HISTORY_COLUMNS)
        waiting = f"{state}/open/batch={batch_id - 1}"
        if batch_id > 0 and path_exists(spark, waiting):
            rows = rows.unionByName(spark.read.parquet(waiting).select(*HISTORY_COLUMNS))
        newest = F.lit(rows.agg(F.max("processed_at")).first()[0])
        rows.filter(F.col("processed_at") == newest).write.mode("overwrite").parquet(f"{state}/open/batch={batch_id}")
        new_rows = rows.filter(F.col("processed_at") < newest)
        # Every micro-batch writes its version, so the one before is batch_id - 1;
        # reading it by name avoids listing every version ever written.
        previous = f"{state}/version={batch_id - 1}"
        carried = spark.read.parquet(previous) if batch_id > 0 and path_exists(spark, previous) else None
        combined = new_rows if carried is None else new_rows.unionByName(carried.select(*HISTORY_COLUMNS))
        alerts_after(new_rows, carried).write.mode("overwrite").parquet(f"{outbox}/batch={batch_id}")
        last_observations(combined).write.mode("overwrite").parquet(f"{state}/version={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    _run(writer.start())
    if not path_exists(spark, outbox):
        return reports.alert_outbox(spark.read.parquet(history_path).filter(F.lit(False)), cfg)
    waiting = spark.read.parquet(f"{state}/open")
    last = waiting.agg(F.max("batch")).first()[0]
    newest = waiting.filter(F.col("batch") == F.lit(last)).select(*HISTORY_COLUMNS)
    return spark.read.parquet(outbox).drop("batch").unionByName(
        alerts_after(newest, spark.read.parquet(f"{state}/version={last}")))
