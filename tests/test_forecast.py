"""Gap forecasts: against a plain version, without sight of later days, and closer than the last gap."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from brecha.operators.forecast import expected_levels, gap_forecast
from brecha.plans import monitor
from brecha.sources.tables import Tables


def by_key(df):
    return {(r.exchange_rate_name, r.day): r for r in df.collect()}


def test_expected_levels_equal_ridge_regression(spark):
    levels = np.random.default_rng(3).normal(0.4, 0.1, 25).tolist()
    first = date(2024, 1, 1)
    rows = [(first + timedelta(days=2 * k), level) for k, level in enumerate([*levels, None])]
    got = [r.expected for r in expected_levels(spark.createDataFrame(rows, "day date, level double")).orderBy("day").collect()]
    assert got[0] is None
    for day in range(1, len(rows)):
        moves = np.diff(levels[:day])
        move = 0.0
        if len(moves) >= 9:
            x = np.array([moves[k - 3:k][::-1] for k in range(3, len(moves))])
            gram = x.T @ x
            weights = np.linalg.solve(gram + np.eye(3) * 0.01 * np.trace(gram) / 3, x.T @ moves[3:])
            move = weights @ moves[-3:][::-1]
        assert np.isclose(got[day], levels[day - 1] + move)


def test_a_market_that_never_moves_stays_where_it_is(spark):
    rows = [(date(2024, 1, 1) + timedelta(days=k), 0.25) for k in range(15)]
    got = expected_levels(spark.createDataFrame(rows, "day date, level double")).orderBy("day").collect()
    assert [r.expected for r in got[1:]] == [0.25] * 14


def test_forecasts_ignore_later_prices_and_repeated_rows(spark, data_dir):
    history = Tables(spark, f"{data_dir}/sf0.01").rate_history
    before = by_key(gap_forecast(history))
    changed_from = sorted({day for _, day in before})[30]
    later = F.to_date("processed_at") >= F.lit(changed_from)
    changed = history.withColumn("total_bid_price", F.when(later, F.col("total_bid_price") * 3 + 1).otherwise(F.col("total_bid_price")))
    after = by_key(gap_forecast(changed.union(changed)))
    same = [key for key in before if key[1] <= changed_from]
    assert len(same) > 1000 and all(np.isclose(before[k].forecast_gap, after[k].forecast_gap) for k in same)
    assert not np.isclose(before[max(before, key=lambda k: k[1])].forecast_gap, after[max(before, key=lambda k: k[1])].forecast_gap)


def test_forecasts_are_closer_than_the_last_gap(spark, data_dir):
    rows = monitor.gap_forecast(spark, f"{data_dir}/sf0.01").collect()
    assert all(np.isfinite(r.forecast_gap) for r in rows)
    past = [r for r in rows if r.actual_gap is not None]
    error = lambda column: np.mean([abs(r[column] - r.actual_gap) for r in past])
    assert len(past) > 1000 and error("forecast_gap") < 0.6 * error("last_gap")
    newest = Tables(spark, f"{data_dir}/sf0.01").rate_history.agg(F.to_date(F.max("processed_at"))).first()[0]
    ahead = [r for r in rows if r.actual_gap is None]
    assert ahead and {r.day for r in ahead} == {newest + timedelta(days=1)}
    assert len({r.exchange_rate_name for r in ahead}) == len(ahead)
