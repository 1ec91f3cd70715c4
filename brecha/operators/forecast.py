"""Forecasts of each rate's next daily gap over the official wholesale rate.

Rates move together, so the forecast has two parts: where the market goes next, and how far the rate stood from
the market on its last day. The market is one row per day, so the windows over it stay small whatever the
number of quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brecha.operators.signals import daily_gaps

LEAST_DAYS = 8  # with a gap, before a rate gets its first forecast
RIDGE = 0.01  # of the moves' variance; keeps weights small while days are few
LEAST_MOVES = 6  # the market's last level is the forecast until as many moves are known with the three before them


def _det(a: list[Column], b: list[Column], c: list[Column]) -> Column:
    """Determinant of the matrix with these three columns."""
    return (a[0] * (b[1] * c[2] - b[2] * c[1]) - a[1] * (b[0] * c[2] - b[2] * c[0]) + a[2] * (b[0] * c[1] - b[1] * c[0]))


def expected_levels(levels: DataFrame) -> DataFrame:
    """Add to rows (day, level) the level ``expected`` for the day from the rows before it.

    A day's move is a weighted sum of the three moves before it. The weights are least squares over all earlier
    days, from running sums, so no forecast sees its own day or a later one.
    """
    by_day = Window.orderBy("day")
    moves = levels.withColumn("last_level", F.lag("level").over(by_day)).withColumn("move", F.col("level") - F.col("last_level"))
    moves = moves.withColumns({f"move_{k}": F.lag("move", k).over(by_day) for k in (1, 2, 3)})
    known = F.col("move").isNotNull() & F.col("move_3").isNotNull()
    total = lambda value: F.sum(F.when(known, value)).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    before = [F.col(f"move_{k}") for k in (1, 2, 3)]
    sums = {f"sum_{i}{j}": total(before[i] * before[j]) for i in range(3) for j in range(i, 3)}
    sums |= {f"sum_{i}": total(before[i] * F.col("move")) for i in range(3)}
    summed = moves.withColumns(sums | {"moves": total(F.lit(1))})

    ridge = (F.col("sum_00") + F.col("sum_11") + F.col("sum_22")) * F.lit(RIDGE / 3)
    matrix = [[F.col(f"sum_{min(i, j)}{max(i, j)}") + (ridge if i == j else F.lit(0.0)) for i in range(3)] for j in range(3)]
    target = [F.col(f"sum_{i}") for i in range(3)]
    whole = _det(*matrix)
    next_move = sum((F.try_divide(_det(*matrix[:k], target, *matrix[k + 1:]), whole) * before[k] for k in range(3)), F.lit(0.0))
    next_move = F.when(F.col("moves") >= LEAST_MOVES, next_move)
    return summed.select("day", "level", (F.col("last_level") + F.coalesce(next_move, F.lit(0.0))).alias("expected"))


def gap_forecast(history: DataFrame) -> DataFrame:
    """Each rate's forecast gap per day, beside the gap that came and the last one before.

    A rate has a row for each day with a gap after its first eight, and one, without an actual gap, for the date
    after the history's newest batch. Repeated history rows count once, and rows without a batch time not at all.
    """
    gaps = daily_gaps(history.filter(F.col("processed_at").isNotNull()))
    tomorrow = history.agg(F.date_add(F.to_date(F.max("processed_at")), 1)).scalar()
    ahead = gaps.select("exchange_rate_name").distinct().select(
        "exchange_rate_name", tomorrow.alias("day"), F.lit(None).cast("double").alias("gap"))
    rows = gaps.unionByName(ahead)
    market = expected_levels(rows.groupBy("day").agg(F.median("gap").alias("level")))
    by_day = Window.partitionBy("exchange_rate_name").orderBy("day")
    known = rows.join(market, "day").withColumns({
        "last_gap": F.lag("gap").over(by_day), "last_level": F.lag("level").over(by_day), "nth": F.row_number().over(by_day)})
    return known.filter(F.col("nth") > LEAST_DAYS).select(
        "exchange_rate_name", "day", "last_gap",
        (F.col("last_gap") + F.col("expected") - F.col("last_level")).alias("forecast_gap"), F.col("gap").alias("actual_gap"))
