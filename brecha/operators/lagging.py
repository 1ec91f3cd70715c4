"""Previous observation per series, without giving a whole series to one task.

``lag(...).over(partitionBy(key).orderBy(ts))`` sorts every series in a
single task; a rate that holds a large share of the rows would then be one
straggler. Here each series is cut into time buckets (a day by default) and
the rows are shuffled once, by (key, bucket):

1. within a bucket, a range window over the rows strictly earlier than each
   row gives the greatest (ts, value) pair, that is the value at the previous
   ts (the greatest one when that ts has several rows);
2. a per-(key, bucket) summary of the same shuffled rows, tiny next to the
   data, gives each bucket's last observation, and a lag over buckets carries
   it to the next non-empty bucket of the key;
3. the carry is joined on the columns the rows are already partitioned by,
   so the rows are not shuffled again, and fills the first ts of each bucket.

The result equals a plain ``lag`` over the distinct observations of the whole
series, and every row of the input is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brecha.functions.timefx import micros_since_epoch

# Stands in for a null bucket, so that join keys are plain columns.
_NO_BUCKET = "0001-01-01"


def _bucket(ts: str, unit: str) -> Column:
    if unit == "day":
        day = F.to_date(F.col(ts))
    else:
        day = F.to_date(F.date_trunc(unit, F.col(ts)))
    return F.coalesce(day, F.to_date(F.lit(_NO_BUCKET)))


def with_previous_observation(
    df: DataFrame, key: str, ts: str, metrics: Sequence[str], bucket: str = "day",
    suffix: str = "_lagged",
) -> DataFrame:
    """Every row of ``df`` (repeats kept) with its series' previous observation.

    The previous observation of a row is the set of rows with the same key
    (null equal to null) and the greatest ts strictly earlier; each metric's
    value is that set's greatest value. Null when the key has no earlier ts,
    and for rows whose ts is null.
    """
    part = ["__key", "__key_null", "__bucket"]
    rows = df.withColumns({
        "__key": F.coalesce(F.col(key).cast("string"), F.lit("")),
        "__key_null": F.col(key).isNull(),
        "__bucket": _bucket(ts, bucket),
        "__t": micros_since_epoch(F.col(ts)),
    })

    def observed(m: str) -> Column:
        return F.when(F.col("__t").isNotNull(), F.struct(F.col("__t").alias("t"), F.col(m).alias("v")))

    earlier = Window.partitionBy(*part).orderBy("__t").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumns({f"__in_{m}": F.max(observed(m)).over(earlier) for m in metrics})

    summary = within.groupBy(*part).agg(*[F.max(observed(m)).alias(f"__last_{m}") for m in metrics])
    summary = summary.filter(F.col(f"__last_{metrics[0]}").isNotNull())
    by_bucket = Window.partitionBy("__key", "__key_null").orderBy("__bucket")
    carried = summary.select(*part, *[F.lag(f"__last_{m}").over(by_bucket).alias(f"__carry_{m}") for m in metrics])

    joined = within.join(carried, part, "left")
    out = joined.withColumns({
        f"{m}{suffix}": F.when(
            F.col("__t").isNotNull(), F.coalesce(F.col(f"__in_{m}"), F.col(f"__carry_{m}"))["v"]
        )
        for m in metrics
    })
    return out.drop(*part, "__t", *[f"__in_{m}" for m in metrics], *[f"__carry_{m}" for m in metrics])
