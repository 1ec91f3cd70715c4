"""Laws the jobs must obey, checked against brute force or exact round trips."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from brecha import streaming
from brecha.operators import history as hist
from brecha.operators import reports
from brecha.plans import ingest, monitor, streams
from brecha.session import checkpoint_root
from brecha.sinks import append_history, history_view
from brecha.sources.schemas import HISTORY_SCHEMA
from brecha.sources.seed import InvalidLookupError, load_exchange_names
from brecha.sources.tables import table_path


def _history_row(**kw):
    base = dict(
        exchange_rate_token="t", exchange_rate_name="Tero", indicator_description="d",
        source_reference="Criptoya - Cripto", bid_price=1.0, total_bid_price=1.0, ask_price=1.0,
        total_ask_price=1.0, avg_total_bid_price=1.0, avg_total_ask_price=1.0,
        official_retailer_dollar=1.0, official_wholesale_dollar=1.0, avg_mep_dollar=1.0,
        updated_at=datetime(2024, 1, 1, 10), processed_at=datetime(2024, 1, 1, 10, 30),
    )
    base.update(kw)
    return tuple(base[f.name] for f in HISTORY_SCHEMA.fields)


def test_zero_fill_is_idempotent(spark, odd_root):
    h = monitor._history(spark, odd_root)
    once = hist.zero_fill_prices(h)
    twice = hist.zero_fill_prices(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == h.count()


def test_official_rows_equal_summed_results(spark, odd_root):
    landed = spark.read.parquet(table_path(odd_root, "official_payloads")).toPandas().drop_duplicates()
    expected = 0
    for body in landed["payload"]:
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("results"), list):
            expected += len(obj["results"])
    assert ingest.raw_official(spark, odd_root).count() == expected


def test_tick_dedup_keeps_one_row_per_tick(spark, odd_root):
    ticks = spark.read.parquet(table_path(odd_root, "quote_ticks"))
    out = streams.tick_dedup(spark, odd_root)
    assert out.count() == ticks.select("tick_id").distinct().count()
    assert out.exceptAll(ticks.distinct()).count() == 0


def test_lookup_validation_rejects_repeats_and_nulls(spark):
    good = spark.createDataFrame([("a", "A"), ("b", "B")], "exchange_name_original string, exchange_name_new string")
    assert load_exchange_names(good).count() == 2
    for rows in ([("a", "A"), ("a", "B")], [("a", "A"), ("b", "A")], [("a", None)], [(None, "A")]):
        bad = spark.createDataFrame(rows, "exchange_name_original string, exchange_name_new string")
        with pytest.raises(InvalidLookupError):
            load_exchange_names(bad)


def test_append_history_loads_all_then_replays_nothing(spark, small_root, scratch):
    stored = monitor._history(spark, small_root)
    path = f"{scratch}/history"
    first = append_history(spark, stored, path)
    assert first.count() == stored.select("processed_at").distinct().count()
    again = append_history(spark, stored, path)
    assert again.count() == 0
    assert spark.read.parquet(path).count() == stored.count()


def test_append_history_respects_the_high_water_mark(spark, small_root, scratch):
    stored = monitor._history(spark, small_root)
    times = sorted(r[0] for r in stored.select("processed_at").distinct().collect())
    mid = times[len(times) // 2]
    base = stored.filter(F.col("processed_at") <= mid)
    # Candidates: everything, including an old batch missing from the base.
    candidates = stored.filter(F.col("processed_at") != times[0])
    base = base.filter(F.col("processed_at") != times[1])
    path = f"{scratch}/history"
    appended = sorted(r[0] for r in append_history(spark, candidates, path, base=base).collect())
    assert appended == [t for t in times if t > mid]
    assert history_view(spark, path, base).count() == base.count() + stored.filter(F.col("processed_at") > mid).count()
    assert append_history(spark, candidates, path, base=base).count() == 0


def test_quantiles_are_within_rank_tolerance(spark, odd_root):
    got = {(r.source_reference, r.day): r for r in monitor.gap_quantiles_daily(spark, odd_root).collect()}
    h = monitor._history(spark, odd_root)
    pdf = reports.benchmark_gaps(reports.non_official(h)).select(
        "source_reference", F.to_date("processed_at").alias("day"), "gap_over_official_wholesale_exchange_rate"
    ).toPandas().dropna()
    assert len(got) == pdf.groupby(["source_reference", "day"]).ngroups
    for (src, day), grp in pdf.groupby(["source_reference", "day"]):
        values = sorted(grp["gap_over_official_wholesale_exchange_rate"])
        n = len(values)
        r = got[(src, day)]
        assert r.n == n
        for q, v in ((0.5, r.p50_gap), (0.9, r.p90_gap)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (src, day, v)
            assert any(abs(k / n - q) <= 0.01 + 1.0 / n for k in ranks), (src, day, q, v, n)


def _split_history(spark, root, scratch) -> str:
    """The stored history written as one file per month, to arrive over several micro-batches."""
    out = f"{scratch}/history_by_month"
    h = monitor._history(spark, root).withColumn("m", F.date_format("processed_at", "yyyy-MM"))
    months = sorted(r[0] for r in h.select("m").distinct().collect())
    for m in months:
        h.filter(F.col("m") == m).drop("m").coalesce(1).write.parquet(f"{out}/part_{m}")
    return out


def test_alert_stream_equals_batch_outbox_and_survives_restart(spark, small_root, scratch):
    src = _split_history(spark, small_root, scratch)
    # A stream over a folder of folders: point it at the files with a glob.
    files = f"{src}/*"
    expected = reports.alert_outbox(spark.read.parquet(files))
    work = f"{scratch}/alerts"
    got = streaming.alerts_stream(spark, files, f"{work}/outbox", f"{work}/state", f"{work}/ck", max_files=1)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    again = streaming.alerts_stream(spark, files, f"{work}/outbox", f"{work}/state", f"{work}/ck", max_files=1)
    assert again.count() == got.count()


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert os.path.isabs(checkpoint_root(spark).replace("file:", ""))


def test_previous_observation_equals_brute_force(spark):
    import random
    from datetime import timedelta

    from brecha.operators.lagging import with_previous_observation

    rnd = random.Random(7)
    start = datetime(2024, 3, 1, 10, 0)
    # Made-up series: null names and times, repeated times, null values, gaps of several days.
    rows = []
    for i in range(400):
        name = rnd.choice(["a", "b", "c", None])
        ts = None if rnd.random() < 0.05 else start + timedelta(hours=rnd.choice(range(0, 24 * 9, 7)))
        v = None if rnd.random() < 0.1 else float(rnd.randint(0, 5))
        w = None if rnd.random() < 0.3 else float(rnd.randint(0, 5))
        rows.append((i, name, ts, v, w))
    df = spark.createDataFrame(rows, "id int, name string, ts timestamp_ntz, v double, w double")
    got = {r.id: (r.v_lagged, r.w_lagged)
           for r in with_previous_observation(df, "name", "ts", ["v", "w"]).collect()}

    def greatest(values):
        present = [x for x in values if x is not None]
        return max(present) if present else None

    expected = {}
    for i, name, ts, _, _ in rows:
        earlier = [r for r in rows if r[1] == name and ts is not None and r[2] is not None and r[2] < ts]
        if not earlier:
            expected[i] = (None, None)
            continue
        prev = max(r[2] for r in earlier)
        at_prev = [r for r in earlier if r[2] == prev]
        expected[i] = (greatest(r[3] for r in at_prev), greatest(r[4] for r in at_prev))
    assert got == expected
