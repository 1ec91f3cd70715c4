"""The incremental refresh gives the same rows as rebuilding from the whole history."""

from datetime import timedelta

from pyspark.sql import functions as F

from brecha.operators import mart, reports
from brecha.plans import refresh
from brecha.sources.tables import Tables
from brecha.streaming import last_observations


def _same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _later_batches(spark, history, share=0.5):
    times = sorted(r[0] for r in history.select("processed_at").distinct().collect())
    cut = times[int(len(times) * share)]
    return spark.createDataFrame([(t,) for t in times if t > cut], "processed_at timestamp_ntz")


def test_incremental_mart_equals_full_rebuild(spark, odd_root):
    history = Tables(spark, odd_root).rate_history
    batches = _later_batches(spark, history)
    got = refresh.mart_for_batches(history, batches)
    expected = mart.build_mart(history).join(batches, "processed_at", "left_semi")
    _same(got, expected)


def test_report_from_bounded_rows_equals_full_report(spark, odd_root):
    history = Tables(spark, odd_root).rate_history
    newest = reports.newest_batch_time(history)
    rows = refresh.rows_with_previous(history, spark.createDataFrame([(newest,)], "processed_at timestamp_ntz"))
    _same(reports.rate_report(rows), reports.rate_report(history))


def test_lookback_spans_find_each_last_observation(spark, odd_root):
    history = Tables(spark, odd_root).rate_history
    batches = _later_batches(spark, history, share=0.8)
    first = batches.agg(F.min("processed_at")).first()[0]
    names = mart.non_official(history.join(batches, "processed_at", "left_semi")).select(
        "exchange_rate_name").distinct()
    # Spans of an hour, a day and everything, so most rates are found past the first span.
    got = refresh.previous_observations(history, names, first, spans=(1 / 24, 1, None))
    earlier = mart.non_official(history.filter(F.col("processed_at") < F.lit(first)))
    expected = last_observations(earlier).join(names, "exchange_rate_name", "left_semi")
    _same(got, expected)
    assert got.agg(F.min("processed_at")).first()[0] < first - timedelta(hours=1)


def test_export_round_trips(spark, odd_root):
    exported = refresh.export_mart(spark, odd_root)
    _same(exported, mart.build_mart(Tables(spark, odd_root).rate_history))


def test_refresh_report_equals_report_over_extended_history(spark, small_root):
    from brecha.sources.seed import load_exchange_names

    t = Tables(spark, small_root)
    landed = {n: getattr(t, n) for n in ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")}
    mark = t.rate_history.agg(F.max("processed_at")).first()[0]
    new = refresh.history_from_landed(refresh.landed_after(landed, mark), load_exchange_names(t.exchange_names))
    expected = reports.rate_report(t.rate_history.unionByName(new))
    got = refresh.refresh_run(spark, small_root)
    _same(got.drop("processed_at"), expected)
    newest = t.rate_history.unionByName(new).agg(F.max("processed_at")).first()[0]
    assert {r.processed_at for r in got.select("processed_at").distinct().collect()} == {newest}


def test_refreshes_continue_in_one_folder(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    mark = t.rate_history.agg(F.max("processed_at")).first()[0]
    times = sorted(r[0] for r in t.crypto_payloads.select("processed_at").distinct().collect() if r[0] > mark)
    early = str(tmp_path / "early")
    for name in ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars"):
        getattr(t, name).filter(F.col("processed_at") <= F.lit(times[len(times) // 2])).write.parquet(
            f"{early}/{name}.parquet")
    for name in ("exchange_names", "rate_history"):
        getattr(t, name).write.parquet(f"{early}/{name}.parquet")

    def stored(out):
        return {name: spark.read.parquet(f"{out}/{name}") for name in ("rate_history", "mart", "outbox")}

    steps, once = str(tmp_path / "steps"), str(tmp_path / "once")
    refresh.refresh_run(spark, early, out=steps)
    before = stored(steps)["rate_history"].count()
    second = refresh.refresh_run(spark, small_root, out=steps)
    assert stored(steps)["rate_history"].count() > before > 0
    third = refresh.refresh_run(spark, small_root, out=steps)  # nothing new has landed
    _same(third, second)
    _same(third, refresh.refresh_run(spark, small_root, out=once))
    for name, rows in stored(once).items():
        _same(stored(steps)[name], rows)


def test_catching_up_queues_the_new_batches_alerts_once(spark, small_root, tmp_path):
    from brecha.sources.seed import load_exchange_names

    t = Tables(spark, small_root)
    landed = {n: getattr(t, n) for n in ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")}
    mark = t.rate_history.agg(F.max("processed_at")).first()[0]
    new = refresh.history_from_landed(refresh.landed_after(landed, mark), load_exchange_names(t.exchange_names))
    expected = reports.alert_outbox(t.rate_history.unionByName(new)).filter(F.col("processed_at") > F.lit(mark))
    got = refresh.catch_up_refresh(spark, small_root, out=str(tmp_path))
    assert got.count() > 0
    _same(got, expected)
    assert refresh.catch_up_refresh(spark, small_root, out=str(tmp_path)).isEmpty()


def test_known_last_observations_replace_the_search(spark, small_root, scratch, monkeypatch):
    """Two refreshes of one folder: the second, with new names, reads the stored last rows only."""
    tables = ("exchange_names", "official_payloads", "dollar_payloads", "crypto_payloads", "price_bars", "rate_history")
    t = Tables(spark, small_root)
    times = sorted(r[0] for r in t.crypto_payloads.select("processed_at").distinct().collect())
    roots = {"first": times[-6], "both": times[-1]}
    for name, last in roots.items():
        for table in tables:
            df = getattr(t, table)
            until = times[-8] if table == "rate_history" else last
            kept = df.filter(F.col("processed_at") <= F.lit(until)) if "processed_at" in df.columns else df
            kept.write.parquet(f"{scratch}/{name}/{table}.parquet")
    refresh.refresh_run(spark, f"{scratch}/first", out=f"{scratch}/out")

    def searched(*args, **kwargs):
        raise AssertionError("the history was searched")

    monkeypatch.setattr(refresh, "previous_observations", searched)
    refresh.refresh_run(spark, f"{scratch}/both", out=f"{scratch}/out")
    monkeypatch.undo()
    refresh.refresh_run(spark, f"{scratch}/both", out=f"{scratch}/once")
    for table in ("mart", "outbox"):
        _same(spark.read.parquet(f"{scratch}/out/{table}"), spark.read.parquet(f"{scratch}/once/{table}"))


def test_backfill_adds_late_quotes_once_and_matches_the_audit(spark, small_root, scratch):
    key = ["processed_at", "source_reference"]
    added = refresh.history_backfill(spark, small_root, out=scratch)
    missing = refresh.history_audit(spark, small_root).filter("missing_rates > 0").select(*key, "missing_rates")
    _same(added.groupBy(*key).count(), missing.withColumnRenamed("missing_rates", "count"))
    assert added.count() > 0 and refresh.history_backfill(spark, small_root, out=scratch).count() == 0
    # Old batches that gained rows are not reported again.
    report = refresh.refresh_run(spark, small_root, out=scratch)
    _same(report, refresh.refresh_run(spark, small_root))


def test_audit_of_a_history_just_built_shows_no_difference(spark, odd_root):
    from brecha.operators import history as hist
    from brecha.plans import ingest

    built = ingest.build_history(spark, odd_root)
    audit = hist.history_audit(built, hist.zero_fill_prices(ingest.union_quotes(spark, odd_root)))
    assert audit.count() > 0 and audit.filter("missing_rates + extra_rates + changed_rates > 0").count() == 0


def test_history_is_compacted_in_place(spark, odd_root, scratch):
    from brecha import sinks

    history, path = Tables(spark, odd_root).rate_history, f"{scratch}/rate_history"
    last = history.agg(F.max("processed_at")).first()[0]
    sinks.append_history(spark, history.filter(F.col("processed_at") < F.lit(last)), path)
    # A rewrite that was cut off has no success marker, so the old rows stay in force.
    history.limit(1).write.parquet(f"{path}.v1")
    import os
    os.rename(f"{path}.v1/_SUCCESS", f"{path}.v1/unfinished")
    before = sinks.history_view(spark, path)
    assert before.count() == history.filter(F.col("processed_at") < F.lit(last)).count()
    after = sinks.compact_history(spark, path)
    assert after.count() == before.distinct().count() < before.count()
    sinks.append_history(spark, history, path)  # goes to the compact table
    grown = sinks.history_view(spark, path)
    _same(grown.filter(F.col("processed_at") < F.lit(last)), after)
    assert grown.filter(F.col("processed_at") == F.lit(last)).count() > 0
