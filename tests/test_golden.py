"""A two-batch case with hand-computed results, through the whole chain.

Every quote, venue and ticker below is made up for the test. The venue names,
bonds and tickers differ from the defaults, so the case also shows that names
and lists come from the configuration.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brecha.config import MonitorConfig, SharePair
from brecha.operators import mart, reports
from brecha.plans.refresh import history_from_landed

CFG = MonitorConfig(
    top_exchanges=("Binance", "Ripio"),
    report_extra_names=("Binance P2P",),
    mep_bonds=("al30", "gd30", "lede"),
    dollar_keys=("ahorro", "tarjeta", "blue", "mep"),
    tickers=("GGAL.BA", "GGAL", "YPFD.BA", "YPF", "PAMP.BA", "PAM"),
    share_pairs=(
        SharePair("GGAL", "GGAL.BA", "GGAL", 10.0),
        SharePair("YPF", "YPFD.BA", "YPF", 1.0),
        SharePair("PAMP", "PAMP.BA", "PAM", 25.0),
    ),
)

B1 = datetime(2024, 6, 12, 11, 0)
B2 = datetime(2024, 6, 12, 11, 30)
E1, E2 = 1718200800, 1718202600


def _official(epoch):
    rows = [(1, 29000.0), (4, 1000.0), (5, 900.0)]
    return json.dumps({"results": [
        {"idVariable": i, "cdSerie": 9100 + i, "descripcion": f"Indicador {i} (en pesos)", "fecha": "2024-06-12",
         "valor": v} for i, v in rows
    ]})


def _dollar(epoch, blue_bid, blue_ask):
    mep = {
        "al30": {"ci": {"price": 1240.0, "variation": 0.1, "timestamp": epoch},
                 "24hs": {"price": 1250.0, "variation": 0.1, "timestamp": epoch}},
        "gd30": {"ci": {"price": 1260.0, "variation": 0.1, "timestamp": epoch},
                 "24hs": {"price": 1250.0, "variation": 0.1, "timestamp": epoch}},
        "lede": {"ci": {"price": None, "variation": None, "timestamp": epoch},
                 "24hs": {"price": 1250.0, "variation": 0.1, "timestamp": epoch}},
        "tx26": {"ci": {"price": 1.0, "variation": 0.0, "timestamp": epoch}},
    }
    return json.dumps({
        "ahorro": {"price": 1500.0, "variation": 0.1, "timestamp": epoch},
        "tarjeta": {"price": 1500.0, "variation": 0.1, "timestamp": epoch},
        "blue": {"ask": blue_ask, "bid": blue_bid, "variation": 0.1, "timestamp": epoch},
        "oficial": {"price": 950.0, "variation": 0.1, "timestamp": epoch},
        "mep": mep,
    })


def _crypto(epoch, venues):
    return json.dumps({
        k: {"ask": a, "totalAsk": a, "bid": b, "totalBid": b, "time": epoch} for k, (b, a) in venues.items()
    })


@pytest.fixture(scope="module")
def history(spark):
    landed_schema = "processed_at timestamp_ntz, payload string"
    official = spark.createDataFrame([(B1, _official(E1)), (B2, _official(E2))], landed_schema)
    dollar = spark.createDataFrame([(B1, _dollar(E1, 1280.0, 1300.0)), (B2, _dollar(E2, 1310.0, 1330.0))],
                                   landed_schema)
    crypto = spark.createDataFrame([
        (B1, _crypto(E1, {"binance": (1320.0, 1330.0), "ripio": (1280.0, 1300.0),
                          "binancep2p": (1400.0, 1410.0), "newp2p": (1200.0, 1210.0)})),
        (B2, _crypto(E2, {"binance": (1320.0, 1330.0), "ripio": (1300.0, None),
                          "binancep2p": (1400.0, 1410.0)})),
        # A body that is not JSON lands too, and must change nothing.
        (B2, "<html>rate limited</html>"),
    ], landed_schema)
    bar_ts = datetime(2024, 6, 12, 14, 0, tzinfo=timezone.utc)
    bar_rows = []
    for b in (B1, B2):
        bar_rows += [(b, "GGAL.BA", bar_ts, 3900.0), (b, "GGAL", bar_ts, 30.0),
                     (b, "YPFD.BA", bar_ts, 26200.0), (b, "YPF", bar_ts, 20.0),
                     (b, "PAMP.BA", bar_ts, 500.0)]
    bars = spark.createDataFrame(bar_rows, T.StructType([
        T.StructField("processed_at", T.TimestampNTZType()), T.StructField("ticker", T.StringType()),
        T.StructField("bar_ts", T.TimestampType()), T.StructField("adj_close", T.DoubleType()),
    ]))
    seed = spark.createDataFrame(
        [("binance", "Binance"), ("ripio", "Ripio"), ("binancep2p", "Binance P2P")],
        "exchange_name_original string, exchange_name_new string",
    )
    tables = {"official_payloads": official, "dollar_payloads": dollar, "crypto_payloads": crypto,
              "price_bars": bars}
    return history_from_landed(tables, seed, CFG).cache()


def _by_name(df, batch):
    return {r["exchange_rate_name"]: r for r in df.filter(F.col("processed_at") == batch).collect()}


def test_row_counts(history):
    assert history.filter(F.col("processed_at") == B1).count() == 18
    assert history.filter(F.col("processed_at") == B2).count() == 17
    m = mart.build_mart(history, CFG)
    assert m.filter(F.col("processed_at") == B1).count() == 16
    assert m.filter(F.col("processed_at") == B2).count() == 15


def test_benchmarks_and_averages(history):
    for batch in (B1, B2):
        rows = history.filter(F.col("processed_at") == batch).collect()
        assert {(r.official_retailer_dollar, r.official_wholesale_dollar, r.avg_mep_dollar) for r in rows} == {
            (1000.0, 900.0, 1250.0)}
    b1, b2 = _by_name(history, B1), _by_name(history, B2)
    assert b1["Official Retailer Dollar"].avg_total_bid_price == 950.0
    assert b1["Black Market Dollar"].avg_total_bid_price == 1280.0
    assert b2["Black Market Dollar"].avg_total_bid_price == 1310.0
    assert b1["Binance"].avg_total_bid_price == 1300.0
    assert b2["Binance"].avg_total_bid_price == pytest.approx(1340.0)
    assert b1["CCL GGAL"].avg_total_bid_price == pytest.approx(1305.0)
    assert b1["Black Market Dollar"].updated_at == datetime(2024, 6, 12, 11, 0)


def test_tokens_repeat_for_unchanged_quotes(history):
    b1, b2 = _by_name(history, B1), _by_name(history, B2)
    assert b1["Official Retailer Dollar"].exchange_rate_token != b1["Official Wholesale Dollar"].exchange_rate_token
    assert b1["Official Retailer Dollar"].exchange_rate_token == b2["Official Retailer Dollar"].exchange_rate_token


def test_mart_values(history):
    m = mart.build_mart(history, CFG)
    b1, b2 = _by_name(m, B1), _by_name(m, B2)
    assert b1["Binance"].max_total_bid_price == 1320.0
    assert b1["Binance"].min_total_ask_price == 1300.0
    assert b1["Binance"].arbitrage_ratio == pytest.approx(0.015385, abs=1e-6)
    assert b2["Binance"].min_total_ask_price == 0.0 and b2["Binance"].arbitrage_ratio is None
    bmd1, bmd2 = b1["Black Market Dollar"], b2["Black Market Dollar"]
    assert bmd1.gap_over_official_wholesale_exchange_rate == pytest.approx(0.422222, abs=1e-6)
    assert bmd1.gap_over_mep_exchange_rate == pytest.approx(0.024, abs=1e-9)
    assert bmd2.gap_over_official_wholesale_exchange_rate == pytest.approx(0.455556, abs=1e-6)
    assert bmd1.change_total_bid_price is None
    assert bmd2.change_total_bid_price == pytest.approx(0.023438, abs=1e-6)
    assert bmd2.change_gap_over_official_wholesale_exchange_rate == pytest.approx(0.078947, abs=1e-6)
    assert bmd2.change_gap_over_mep_exchange_rate == pytest.approx(1.0, abs=1e-9)
    assert b1["CCL GGAL"].spread == -1.0
    for name in ("MEP lede CI", "CCL PAMP"):
        r = b1[name]
        assert r.total_bid_price == 0.0 and r.spread is None
        assert r.gap_over_official_wholesale_exchange_rate == -1.0 and r.gap_over_mep_exchange_rate == -1.0
    assert b1["newp2p"].is_p2p_exchange is False and "newp2p" not in b2
    assert b1["Binance P2P"].is_p2p_exchange is True


def test_report(history):
    rep = reports.report_backfill(history, CFG)
    for batch in (B1, B2):
        rows = rep.filter(F.col("processed_at") == batch).orderBy("position").collect()
        assert len(rows) == 13
        assert rows[0].exchange_rate_name == "Binance P2P" and rows[0].position == 1
    newest = reports.rate_report(history, CFG).orderBy("position").collect()
    assert [r.exchange_rate_name for r in newest] == [
        r.exchange_rate_name for r in rep.filter(F.col("processed_at") == B2).orderBy("position").collect()]


def _alerts(df, batch):
    return sorted(r.exchange_rate_name for r in df.filter(F.col("processed_at") == batch).collect())


def test_alerts(history):
    og = reports.official_gap_alerts(history, CFG)
    assert _alerts(og, B1) == ["Binance", "Binance P2P", "CCL YPF"]
    assert _alerts(og, B2) == ["Binance", "Binance P2P", "Black Market Dollar", "CCL YPF"]
    mg = reports.mep_gap_alerts(history, CFG)
    assert _alerts(mg, B1) == ["Binance", "Binance P2P", "CCL GGAL", "CCL YPF"]
    assert _alerts(mg, B2) == ["Binance", "Binance P2P", "Black Market Dollar", "CCL GGAL", "CCL YPF", "Ripio"]
    arb = reports.arbitrage_alerts(history, CFG).collect()
    assert [(r.processed_at, r.exchange_rate_name, r.ratio_pct) for r in arb] == [(B1, "Binance", 1.54)]
    rise = {r.exchange_rate_name: r for r in reports.price_rise_alerts(history, CFG).collect()}
    assert set(rise) == {"Black Market Dollar", "Ripio"}
    assert rise["Black Market Dollar"].rise_pct == 2.34
    # 1.5625 is exact in binary, so the tie goes to the even digit.
    assert rise["Ripio"].rise_pct == 1.56
    out = reports.alert_outbox(history, CFG).collect()
    assert {(r.kind, r.seq) for r in out} == {("official_gap", 1), ("mep_gap", 2), ("arbitrage", 3), ("price_rise", 4)}
    assert all(json.loads(r.payload) == {"body": r.body} for r in out)
