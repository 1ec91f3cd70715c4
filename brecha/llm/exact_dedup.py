"""Exact duplicate removal that survives hot texts.

Copies are combined in three steps, each comparing whole texts: Spark's partial aggregation
within a task, then groups of (digest, salt), then the winners of all salts. A text that a
third of all rows share therefore reaches the last step as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import ranked, ranked_id, without_spaces

def exact_duplicates(docs: DataFrame, salts: int = 16, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match after deleting white space; null counts as empty. The
    longest original stays, then the smallest doc_id. When that row itself is repeated, one
    repetition stays. Rows without doc_id stay only where no copy has one. Two texts that
    share a ``digest`` are told apart by comparing them, and their rows by a second hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.length(text).alias("length"), without_spaces(text).alias("content"))
    rows = rows.select("doc_id", "length", "content", digest(F.col("content")).alias("digest"))
    second = F.xxhash64("content").alias("second")

    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("digest", "content", "salt")
              .agg(F.max(ranked(F.col("length"), F.col("doc_id"))).alias("rank"), F.count(F.lit(1)).alias("n")))
    winners = (salted.groupBy("digest", "content").agg(F.max("rank").alias("rank"), F.sum("n").alias("group_size"))
               .select("digest", second, ranked_id(F.col("rank")).alias("keep_id"), "group_size"))

    members = rows.select("doc_id", "digest", second).groupBy("doc_id", "digest", "second").count()
    return (members.join(winners, ["digest", "second"])
            .select("*", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("repetition"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repetition") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("__kept_id"), F.col("text_sha256").alias("__kept_text"))
    content = F.sha2(without_spaces(F.coalesce(F.col("text"), F.lit(""))), 256)
    rows = docs.withColumn("__text", content)
    return (rows.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id"))
                      & (F.col("__text") == F.col("__kept_text")), "left_semi")
            .dropDuplicates(["doc_id", "__text"]).drop("__text"))
