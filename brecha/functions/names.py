"""Mapping raw venue keys to display names through the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup targets that mean "no name".
NO_NAME_TARGETS = ("null", "none")


def map_names(
    df: DataFrame, column: str, seed: DataFrame, out: str, unmatched_to_null: bool = False,
    matched_col: str | None = None,
) -> DataFrame:
    """Add ``out``: the display name of ``lower(column)``.

    A key matches when its lower-cased form equals a raw key of the lookup
    exactly (no trimming). A target of ``null`` or ``none`` (lower case) gives
    null. An unmatched key keeps its value, or becomes null with
    ``unmatched_to_null``. Spark broadcasts the lookup while it is small.
    """
    lookup = seed.select(
        F.col("exchange_name_original").alias("__key"),
        F.col("exchange_name_new").alias("__target"),
        F.lit(True).alias("__matched"),
    )
    joined = df.join(lookup, F.lower(F.col(column)) == F.col("__key"), "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    target = F.when(F.col("__target").isin(*NO_NAME_TARGETS), F.lit(None).cast("string")).otherwise(
        F.col("__target")
    )
    fallback = F.lit(None).cast("string") if unmatched_to_null else F.col(column)
    result = joined.withColumn(out, F.when(matched, target).otherwise(fallback))
    if matched_col:
        result = result.withColumn(matched_col, matched)
    return result.drop("__key", "__target", "__matched")
