"""Plan shapes the jobs rely on at scale: pushdown, no per-series windows, broadcast lookups."""

from brecha.plans import ingest, monitor


def _physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_newest_batch_filter_reaches_the_scan(spark, small_root):
    plan = _physical(monitor.latest_batch(spark, small_root))
    assert "PushedFilters: [IsNotNull(processed_at), EqualTo(processed_at," in plan


def test_lags_never_order_a_whole_series_in_one_window(spark, small_root):
    plan = _physical(monitor.build_mart(spark, small_root))
    assert "windowspecdefinition(exchange_rate_name" not in plan
    assert "windowspecdefinition(__key" in plan


def test_venue_lookup_is_broadcast(spark, small_root):
    plan = _physical(ingest.stage_crypto(spark, small_root))
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin [lower(index" in line]
    assert joins and "BuildRight" in joins[0]
    assert "exchange_name_original" in plan[plan.index(joins[0]):]
