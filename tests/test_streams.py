"""Histories grown by streams: from ticks (finished slots only) and from landed payloads.

Both must respect the stored history's latest batch and add nothing on
restart. Every tick, venue and price below is made up for the test.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from brecha import streaming
from brecha.sources.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from brecha.sources.seed import load_exchange_names


def _utc(h, m, s=0):
    return datetime(2024, 10, 1, h, m, s, tzinfo=timezone.utc)


def _tick(tick_id, feed, key, bid, total_bid, ask, total_ask, quoted):
    return (tick_id, feed, key, bid, total_bid, ask, total_ask, quoted, quoted + timedelta(seconds=2))


FIRST_FILE = [
    # 11:30-12:00 UTC ends at 09:00 local, the stored history's latest batch.
    _tick(1, "crypto", "ZORZAL ", 100.0, 99.0, 101.0, 102.0, _utc(11, 50)),
    _tick(2, "crypto", "zorzal", 110.0, 109.0, 111.0, 112.0, _utc(12, 10)),
    _tick(3, "crypto", "zorzal", 120.0, 119.0, 121.0, 122.0, _utc(12, 20)),
    _tick(3, "crypto", "zorzal", 120.0, 119.0, 121.0, 122.0, _utc(12, 20)),
    _tick(5, "dollar", "blue", 1000.0, 1000.0, 1020.0, 1020.0, _utc(12, 5)),
    _tick(6, "mep", "AX29/ci", 1100.0, 1100.0, None, None, _utc(12, 15)),
    _tick(7, "mep", "zz99/ci", 1.0, 1.0, None, None, _utc(12, 15)),
    _tick(8, "crypto", "newvenue", None, None, None, None, _utc(12, 25)),
]
SECOND_FILE = [
    # Late within the watermark: the latest tick of its slot when the slot finishes.
    _tick(10, "crypto", "zorzal", 130.0, 129.0, 131.0, 132.0, _utc(12, 29)),
    # Moves the watermark (8 hours) past 12:30; its own slot stays open.
    _tick(9, "crypto", "zorzal", 140.0, 139.0, 141.0, 142.0, _utc(21, 0)),
]


def _seed(spark):
    return load_exchange_names(spark.createDataFrame(
        [("zorzal", "Zorzal"), ("tero", "Tero")], "exchange_name_original string, exchange_name_new string"))


def _base(spark):
    row = {c: None for c in HISTORY_COLUMNS}
    row.update(exchange_rate_name="Zorzal", processed_at=datetime(2024, 10, 1, 9, 0))
    return spark.createDataFrame([tuple(row[c] for c in HISTORY_COLUMNS)], HISTORY_SCHEMA)


def test_landed_history_stream_grows_on_the_stored_history(spark, small_root, scratch):
    from brecha.plans.refresh import history_from_landed
    from brecha.sources.tables import Tables

    t = Tables(spark, small_root)
    names = ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")
    times = sorted(r[0] for r in t.crypto_payloads.select("processed_at").distinct().collect())
    cut, middle = times[len(times) // 3], times[2 * len(times) // 3]
    base = t.rate_history.filter(F.col("processed_at") <= F.lit(cut))
    seed = load_exchange_names(t.exchange_names)

    def build(tables):
        return history_from_landed(tables, seed)

    def land(part, cond):
        for n in names:
            getattr(t, n).filter(cond).write.parquet(f"{scratch}/landed/{n}/{part}")

    def run():
        landed = {n: f"{scratch}/landed/{n}/*" for n in names}
        return streaming.history_stream(spark, landed, f"{scratch}/history", f"{scratch}/ck", build, base=base)

    land("a", F.col("processed_at") <= F.lit(middle))
    run()
    land("b", F.col("processed_at") > F.lit(middle))
    got = run()
    all_landed = {n: getattr(t, n) for n in names}
    expected = build(all_landed).filter(F.col("processed_at") > F.lit(cut))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert run().count() == got.count()


def test_rows_that_land_late_are_added_once(spark, small_root, scratch):
    """One crypto body lands after later ones, and all crypto of other batches one trigger late."""
    from brecha.plans.refresh import history_from_landed
    from brecha.sources.tables import Tables

    t = Tables(spark, small_root)
    names = ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")
    at = F.col("processed_at")
    times = sorted(r[0] for r in t.crypto_payloads.select(at).distinct().collect())
    late_body, late_crypto, rest = times[2], times[5:8], times[8]
    seed = load_exchange_names(t.exchange_names)
    build = lambda tables: history_from_landed(tables, seed)

    def land(part, names, cond):
        for n in names:
            getattr(t, n).filter(cond & (at <= F.lit(times[-1]))).write.parquet(f"{scratch}/landed/{n}/{part}")

    def run(**options):
        landed = {n: f"{scratch}/landed/{n}/*" for n in names}
        return streaming.history_stream(spark, landed, f"{scratch}/history", f"{scratch}/ck", build, **options)

    crypto, others = names[2:3], (names[0], names[1], names[3])
    land("a", others, at < F.lit(rest))
    land("a", crypto, (at < F.lit(late_crypto[0])) & (at != F.lit(late_body)))
    before = run(grace=timedelta(0))  # closes every batch seen
    kept = before.collect()
    assert before.filter(at == F.lit(late_body)).count() > 0
    land("b", crypto, (at >= F.lit(late_crypto[0])) & (at < F.lit(rest)) | (at == F.lit(late_body)))
    run(grace=timedelta(0))
    land("c", names, at >= F.lit(rest))
    got = run(complete=True)

    price = ["processed_at", "source_reference", "exchange_rate_name", "total_bid_price", "total_ask_price", "updated_at"]
    expected = build({n: getattr(t, n).filter(at <= F.lit(times[-1])) for n in names})
    assert got.select(price).exceptAll(expected.select(price)).count() == 0
    assert expected.select(price).exceptAll(got.select(price)).count() == 0
    assert spark.createDataFrame(kept, HISTORY_SCHEMA).exceptAll(got).count() == 0  # stored rows stay as they were
    assert run(complete=True).count() == got.count()
