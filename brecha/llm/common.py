"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.session import run_folder

# The ASCII white space that separates words: space and U+0009 to U+000D.
SPACE_CLASS = r"\x20\x09-\x0D"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint storage and read it back.

    Cuts lineage: what follows survives lost executors without recomputing ``df``.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_spaces(text):
    """``text`` (a column) with every white space character deleted."""
    return F.regexp_replace(text, f"[{SPACE_CLASS}]+", "")


# max() over a number and then the smallest id, as one decimal that hash aggregation can keep
# in place. A struct would make Spark sort the rows by their keys.
SPAN, TOP = Decimal(2**64), Decimal(2**63 - 1)


def ranked(number: Column, doc_id: Column) -> Column:
    """Orders by ``number``, then by ``doc_id`` downwards."""
    return number.cast("decimal(18,0)") * F.lit(SPAN) + (F.lit(TOP) - doc_id.cast("decimal(19,0)"))


def ranked_id(rank: Column) -> Column:
    return (F.lit(TOP) - rank % F.lit(SPAN)).cast("long")


def by_size(batches: Iterable[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes (or list items) of ``column`` at most.

    Python objects made from a batch stay bounded; a single longer value comes alone.
    """
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_pylist()
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)
