"""Writers: raw tables, the append-only history, the alert outbox and mart exports.

History and outbox writes are safe to replay: a batch already stored is never
written again, and each write goes to its own partition (``processed_date``),
so an interrupted job can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.session import child_names, path_exists
from brecha.sources.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the table ``path`` now: its newest complete version, or ``path`` itself.

    Versions lie beside the table as ``<path>.v<number>``. One counts from the moment its success
    marker exists, so readers see the old rows or the new ones, and never a mixture.
    """
    folder, name = path.rstrip("/").rsplit("/", 1)
    numbers = sorted((int(n[len(name) + 2:]) for n in child_names(spark, folder)
                      if n.startswith(f"{name}.v") and n[len(name) + 2:].isdigit()), reverse=True)
    return next((v for v in (f"{path}.v{n}" for n in numbers) if path_exists(spark, f"{v}/_SUCCESS")), path)


def replace_table(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Put ``rows``, which may come from the table itself, in place of the table ``path``.

    They are written beside it and take its place once they are complete. A job that is cut off leaves
    the old rows in force, and its unfinished folder is never read. Old versions stay for readers
    that still use them. One job at a time may write the table.
    """
    folder, name = path.rstrip("/").rsplit("/", 1)
    taken = [n[len(name) + 2:] for n in child_names(spark, folder) if n.startswith(f"{name}.v")]
    version = f"{path}.v{max((int(n) for n in taken if n.isdigit()), default=0) + 1}"
    write_table(rows, version, mode="errorifexists", partition_by=partition_by)
    return version


def compact_history(spark: SparkSession, path: str, history: DataFrame | None = None) -> DataFrame:
    """Keep each repeated row of the history at ``path`` once, in place; later appends go to the compact table.

    ``history`` gives the rows for a table that does not exist yet.
    """
    rows = history_view(spark, path) if history is None else history
    once = rows.select(*HISTORY_COLUMNS).distinct().withColumn("processed_date", F.to_date("processed_at"))
    replace_table(spark, once, path, ["processed_date"])
    return history_view(spark, path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def stored_batches(spark: SparkSession, path: str) -> DataFrame:
    """Batch times of the rows at ``path``; a folder written by an empty append has none."""
    return spark.read.schema("processed_at timestamp_ntz").parquet(path)


def stored_high_water_mark(history: DataFrame | None):
    """``max(processed_at)`` of the stored history, or None for a missing or empty table.

    A history partitioned by ``processed_date`` is asked for its greatest
    partition first, which needs no data columns, and then for the greatest
    batch time inside that partition only.
    """
    if history is None:
        return None
    if "processed_date" in history.columns:
        day = history.agg(F.max("processed_date")).first()[0]
        if day is None:
            return None
        history = history.filter(F.col("processed_date") == F.lit(day))
    return history.agg(F.max("processed_at")).first()[0]


def new_batches(candidates: DataFrame, high_water_mark) -> DataFrame:
    """Rows of batches newer than the stored history's latest batch (all rows when it is empty)."""
    if high_water_mark is None:
        return candidates
    return candidates.filter(F.col("processed_at") > F.lit(high_water_mark))


def history_view(spark: SparkSession, path: str, base: DataFrame | None = None) -> DataFrame | None:
    """The history as stored at ``path``, on top of a read-only ``base`` table when one is given."""
    path = current_version(spark, path)
    # An explicit schema, so a folder written by an empty append reads as empty.
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS) \
        if path_exists(spark, path) else None
    if base is None:
        return stored
    base = base.select(*HISTORY_COLUMNS)
    return base if stored is None else base.unionByName(stored)


def high_water_mark(spark: SparkSession, path: str, base: DataFrame | None = None):
    """The latest batch of the history at ``path`` on top of ``base`` (None when both are empty)."""
    path = current_version(spark, path)
    marks = [stored_high_water_mark(base)]
    if path_exists(spark, path):
        marks.append(stored_high_water_mark(spark.read.schema(HISTORY_SCHEMA).parquet(path)))
    marks = [m for m in marks if m is not None]
    return max(marks) if marks else None


# Marks an argument the caller did not give (None is a valid mark: an empty history).
_NOT_GIVEN = object()


def append_history(spark: SparkSession, batch: DataFrame, path: str, base: DataFrame | None = None,
                   mark=_NOT_GIVEN) -> DataFrame:
    """Append the batches of ``batch`` newer than the history's latest batch to ``path``.

    The history is the table at ``path``, plus ``base`` when the older part of
    it lives in a table this job must not write. Existing rows are never
    rewritten or de-duplicated. A missing or empty history loads everything; a
    replayed batch is at or below the high-water mark and adds nothing.
    ``mark`` is the history's latest batch when the caller has just read it,
    which saves reading it again. Returns the distinct batch times that were
    appended.
    """
    if mark is _NOT_GIVEN:
        mark = high_water_mark(spark, path, base)
    path = current_version(spark, path)
    fresh = new_batches(batch.select(*HISTORY_COLUMNS), mark)
    fresh = fresh.withColumn("processed_date", F.to_date("processed_at"))
    write_table(fresh, path, mode="append", partition_by=["processed_date"])
    # An explicit schema, so a history no batch has reached yet reads as empty.
    appended = spark.read.schema("processed_at timestamp_ntz").parquet(path).select("processed_at")
    return new_batches(appended, mark).distinct()


def append_late(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add rows of batches that the history at ``path`` holds already; the caller has left out stored ones."""
    dated = rows.select(*HISTORY_COLUMNS).withColumn("processed_date", F.to_date("processed_at"))
    write_table(dated, current_version(spark, path), mode="append", partition_by=["processed_date"])


def write_outbox(spark: SparkSession, outbox: DataFrame, path: str) -> DataFrame:
    """Append alerts of (batch, kind) pairs not yet in the outbox, so no message is queued twice."""
    fresh = outbox.withColumn("processed_date", F.to_date("processed_at"))
    schema = fresh.schema  # given on reading, so an outbox without any message yet reads as empty
    if path_exists(spark, path):
        sent = spark.read.schema(schema).parquet(path).select("processed_at", "kind").distinct()
        fresh = fresh.join(sent, ["processed_at", "kind"], "left_anti").select(schema.names)
    write_table(fresh, path, mode="append", partition_by=["processed_date"])
    return spark.read.schema(schema).parquet(path).drop("processed_date")


def export_mart(mart: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write the mart as files an outside spreadsheet or chart tool can read.

    CSV gets a header row and ISO timestamps; Parquet keeps the types.
    """
    writer = mart.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
