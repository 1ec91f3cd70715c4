"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def with_group_stats(df: DataFrame, keys: Sequence[str], stats: dict[str, Column]) -> DataFrame:
    """Put per-group aggregates on every row of the group.

    This is the aggregate-and-join-back form of ``agg(...).over(partitionBy(keys))``:
    the aggregate is combined map-side before its shuffle, and the join back
    lets adaptive execution broadcast the small side or split a hot group,
    where a window would give the whole group to one task.
    """
    grouped = df.groupBy(*keys).agg(*[c.alias(n) for n, c in stats.items()])
    return join_null_safe(df, grouped, keys)
