"""Removal of lines that many documents share.

Lines are hashed, range-partitioned by hash and sorted by document and position, so the first
occurrence in each document streams past in order and one line's rows may span several
tasks. The outcome is a compressed bitmap per document, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(line):
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    # lower() changes other letters too, so it serves pure ASCII lines only.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _identified(docs: DataFrame) -> DataFrame:
    """doc_id, text and a text hash, which tells apart different rows with one doc_id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("text_hash", F.xxhash64("text"))


def shared_line_bitmaps(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Per document that loses lines: doc_id, text_hash and ``runs``.

    ``runs`` is the keep bitmap in run lengths: lines kept, lines dropped, lines kept, ...;
    lines after the last run stay. Identical rows count as one document.
    """
    lines = (_identified(docs).select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("doc_id", "text_hash", "at", _key(F.col("line")).alias("key")).where("key != ''")
             .select("doc_id", "text_hash", "at", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    document = Window.partitionBy("h1", "h2", "doc_id", "text_hash").orderBy("at")
    shared = (lines.repartitionByRange("h1", "h2", "doc_id", "text_hash")
              .withColumn("occurrence", F.row_number().over(document)).where("occurrence = 1")
              .groupBy("h1", "h2").count().where(F.col("count") >= min_documents).select("h1", "h2"))
    dropped = lines.join(shared, ["h1", "h2"]).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set("at")).alias("dropped"))
    # Where a run of dropped lines starts, and where the one before ended.
    starts = F.filter("dropped", lambda x, i: (i == 0) | (F.get("dropped", i - 1) != x - 1))
    ends = F.filter("dropped", lambda x, i: (i == F.size("dropped") - 1) | (F.get("dropped", i + 1) != x + 1))
    return (dropped.withColumns({"starts": starts, "ends": ends})
            .select("doc_id", "text_hash", F.flatten(F.transform("starts", lambda x, i: F.array(
                x - F.when(i == 0, 0).otherwise(F.get("ends", i - 1) + 1), F.get("ends", i) - x + 1))).alias("runs")))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines, n_dropped and the remaining ``text``.

    A null text is one empty line. Lines without characters other than white space stay.
    """
    bitmaps = shared_line_bitmaps(docs, min_documents).select(
        F.col("doc_id").alias("bitmap_id"), F.col("text_hash").alias("bitmap_hash"), "runs")
    rows = _identified(docs).join(bitmaps, F.col("doc_id").eqNullSafe(F.col("bitmap_id"))
                                  & (F.col("text_hash") == F.col("bitmap_hash")), "left")
    rows = rows.withColumns({
        "lines": F.split("text", "\n"),
        "drop": F.flatten(F.transform("runs", lambda n, i: F.array_repeat(i % 2 == 1, n)))})
    kept = F.filter("lines", lambda _, i: ~F.coalesce(F.get("drop", i), F.lit(False)))
    return rows.withColumn("kept", F.when(F.col("runs").isNull(), F.col("lines")).otherwise(kept)).select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
