"""The venue-name lookup: raw exchange key -> display name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class InvalidLookupError(ValueError):
    """The lookup breaks its not-null or uniqueness rules."""


def validate_exchange_names(seed: DataFrame) -> dict:
    """Count rule failures of the lookup in one aggregation pass.

    Returns the counts; raises when any rule fails.
    """
    row = seed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("exchange_name_original").isNull()).alias("null_original"),
        F.count_if(F.col("exchange_name_new").isNull()).alias("null_new"),
        (F.count("exchange_name_original") - F.count_distinct("exchange_name_original")).alias(
            "repeated_original"
        ),
        (F.count("exchange_name_new") - F.count_distinct("exchange_name_new")).alias("repeated_new"),
    ).first()
    counts = row.asDict()
    failures = {k: v for k, v in counts.items() if k != "rows" and v}
    if failures:
        raise InvalidLookupError(f"exchange name lookup breaks its rules: {failures}")
    return counts


def load_exchange_names(seed: DataFrame) -> DataFrame:
    """Validate the lookup and return it unchanged (no trimming or case change)."""
    validate_exchange_names(seed)
    return seed.select("exchange_name_original", "exchange_name_new")


def read_exchange_names_csv(spark, path: str) -> DataFrame:
    """Read the lookup from a two-column CSV file with a header."""
    return spark.read.schema(
        "exchange_name_original string, exchange_name_new string"
    ).option("header", True).csv(path)
