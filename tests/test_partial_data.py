"""Bodies cut short, batches that land in parts, and quotes without a name."""

import datetime as dt
import json

from pyspark.sql import functions as F

from brecha import streaming
from brecha.operators import reports
from brecha.sources import payloads
from brecha.sources.schemas import HISTORY_COLUMNS

AT = dt.datetime(2024, 3, 1, 12)


def test_a_body_cut_anywhere_yields_nothing(spark):
    # Made-up prices.
    body = json.dumps({"blue": {"ask": 10.0, "bid": 9.0, "timestamp": 1.0}, "ahorro": {"price": 8.0, "timestamp": 1.0}})
    landed = spark.createDataFrame([(AT, body[:n]) for n in range(len(body))], "processed_at timestamp_ntz, payload string")
    assert payloads.ingest_other(landed).count() == 0
    nothing = landed.limit(0)
    assert payloads.payload_quarantine(nothing, landed, nothing).count() == len(body)


def test_a_null_venue_sends_the_body_to_quarantine(spark):
    landed = spark.createDataFrame([(AT, '{"a": null, "b": {"ask": 1.0}}')], "processed_at timestamp_ntz, payload string")
    assert payloads.ingest_crypto(landed).count() == 0


def test_nameless_quote_raises_an_alert_with_a_message(spark, small_root):
    row = spark.read.parquet(f"{small_root}/rate_history.parquet").where("source_reference = 'Criptoya - Cripto'").limit(1)
    odd = row.withColumns({"exchange_rate_name": F.lit(None).cast("string"), "total_bid_price": F.lit(300.0),
                           "official_wholesale_dollar": F.lit(100.0)})
    alerts = reports.alert_outbox(odd.select(*HISTORY_COLUMNS)).collect()
    assert [a for a in alerts if "official" in str(a).lower()] and not any(a["payload"] is None for a in alerts)


def test_alerts_of_a_batch_split_over_two_files(spark, small_root, scratch):
    history = spark.read.parquet(f"{small_root}/rate_history.parquet").select(*HISTORY_COLUMNS).distinct()
    cut = history.select("processed_at").distinct().orderBy("processed_at").collect()[5][0]
    half = F.pmod(F.xxhash64("exchange_rate_name"), F.lit(2)) == 0
    path = f"{scratch}/history"
    first = (F.col("processed_at") < F.lit(cut)) | (F.col("processed_at") == F.lit(cut)) & half
    run = lambda: streaming.alerts_stream(spark, path, f"{scratch}/outbox", f"{scratch}/state", f"{scratch}/checkpoint")
    history.where(first).coalesce(1).write.parquet(path)
    run()
    history.where(~first).coalesce(1).write.mode("append").parquet(path)
    got, expected = run(), reports.alert_outbox(history)
    assert expected.count() and got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert run().count() == expected.count()
