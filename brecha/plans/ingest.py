"""Jobs over the landed payloads, price bars and the venue lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.config import DEFAULT, MonitorConfig
from brecha.functions.names import map_names
from brecha.functions.timefx import epoch_seconds_to_local
from brecha.operators import history as hist
from brecha.operators import staging
from brecha.operators.quality import check_unique
from brecha.plans.refresh import history_from_raw, write_raw_tables
from brecha.session import run_folder
from brecha.sources import bars, payloads
from brecha.sources.seed import load_exchange_names as _load_names
from brecha.sources.tables import Tables


def exchange_names(spark: SparkSession, root: str) -> DataFrame:
    """The validated venue-name lookup; a broken lookup stops the job."""
    return _load_names(Tables(spark, root).exchange_names)


def raw_official(spark: SparkSession, root: str) -> DataFrame:
    return payloads.ingest_official(Tables(spark, root).official_payloads)


def raw_other(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return payloads.ingest_other(Tables(spark, root).dollar_payloads, cfg)


def raw_mep(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return payloads.ingest_mep(Tables(spark, root).dollar_payloads, cfg)


def raw_crypto(spark: SparkSession, root: str) -> DataFrame:
    return payloads.ingest_crypto(Tables(spark, root).crypto_payloads)


def aligned_bars(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return bars.align_latest_bars(Tables(spark, root).price_bars, cfg)


def raw_ccl(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return bars.implied_ccl_rates(aligned_bars(spark, root, cfg), cfg)


def quarantine(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    return payloads.payload_quarantine(t.official_payloads, t.dollar_payloads, t.crypto_payloads, cfg)


def key_drift(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, root)
    # The validated lookup; Spark broadcasts it while it is small.
    return payloads.payload_key_drift(t.dollar_payloads, t.crypto_payloads, exchange_names(spark, root), cfg)


def localized_epochs(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Every raw quote time (other, MEP, crypto) as Buenos Aires wall time."""
    def conv(df: DataFrame, source: str, col: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), "processed_at", "index", F.col(col).alias("epoch"),
            epoch_seconds_to_local(col, cfg.local_tz).alias("updated_at"),
        )
    return (
        conv(raw_other(spark, root, cfg), "other", "timestamp")
        .unionByName(conv(raw_mep(spark, root, cfg), "mep", "timestamp"))
        .unionByName(conv(raw_crypto(spark, root), "crypto", "time"))
    )


def mapped_exchange_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw crypto key with whether it matched the lookup and its display name."""
    keys = raw_crypto(spark, root).select(F.col("index").alias("raw_key")).distinct()
    return map_names(keys, "raw_key", exchange_names(spark, root), "exchange_rate_name",
                     matched_col="matched").select("raw_key", "matched", "exchange_rate_name")


def unmapped_venues(spark: SparkSession, root: str) -> DataFrame:
    """Raw crypto keys the lookup does not map, with batches seen and first / last batch."""
    rows = raw_crypto(spark, root)
    mapped = map_names(rows, "index", exchange_names(spark, root), "__name", matched_col="__matched")
    return mapped.filter(~F.col("__matched")).groupBy(F.col("index").alias("raw_key")).agg(
        F.countDistinct("processed_at").alias("batches"),
        F.min("processed_at").alias("first_seen"),
        F.max("processed_at").alias("last_seen"),
    )


def stage_official(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return staging.stage_official(raw_official(spark, root), cfg)


def stage_other(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return staging.stage_other(raw_other(spark, root, cfg), cfg)


def stage_crypto(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return staging.stage_crypto(raw_crypto(spark, root), exchange_names(spark, root), cfg)


def stage_mep(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return staging.stage_mep(raw_mep(spark, root, cfg), cfg)


def stage_ccl(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return staging.stage_ccl(raw_ccl(spark, root, cfg), cfg)


def staged(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> dict[str, DataFrame]:
    return {
        "stage_official": stage_official(spark, root, cfg),
        "stage_other": stage_other(spark, root, cfg),
        "stage_crypto": stage_crypto(spark, root, cfg),
        "stage_mep": stage_mep(spark, root, cfg),
        "stage_ccl": stage_ccl(spark, root, cfg),
    }


def union_quotes(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return hist.union_quotes(*staged(spark, root, cfg).values())


def build_history(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """All landed payloads and bars as the 15-column history.

    The landed JSON is parsed once, into raw tables in this run's folder,
    and the history is built from those.
    """
    t = Tables(spark, root)
    landed = {n: getattr(t, n) for n in ("official_payloads", "dollar_payloads", "crypto_payloads", "price_bars")}
    raw = write_raw_tables(spark, landed, run_folder(spark, "build_history"), cfg)
    return history_from_raw(raw, exchange_names(spark, root), cfg)


def duplicate_crypto_names(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Display names occurring more than once in a batch of staged crypto quotes.

    Built from every landed crypto row, repeats included, so a body landed
    twice shows up here.
    """
    t = Tables(spark, root)
    parsed = payloads.parse_crypto(t.crypto_payloads).filter("valid")
    raw = parsed.select("processed_at", F.explode("body").alias("index", "q")).select(
        "processed_at", "index", "q.bid", "q.totalBid", "q.ask", "q.totalAsk", "q.time"
    )
    quotes = staging.stage_crypto(raw, exchange_names(spark, root), cfg)
    return check_unique(quotes, "exchange_rate_name", ["processed_at"]).select(
        "processed_at", "exchange_rate_name", "copies"
    )


def official_indicator_series(spark: SparkSession, root: str) -> DataFrame:
    """One daily value per official indicator and date, the latest publication winning."""
    rows = raw_official(spark, root).withColumn("day", F.try_to_date(F.col("fecha"), "yyyy-MM-dd")).filter(
        F.col("valor").isNotNull() & F.col("day").isNotNull()
    )
    return rows.groupBy("idVariable", F.col("day").alias("fecha")).agg(
        F.max_by(F.struct("valor", "descripcion"), F.struct("processed_at", "valor")).alias("v"),
        F.min("processed_at").alias("first_seen"),
    ).select("idVariable", "fecha", "v.valor", "v.descripcion", "first_seen")


def batch_coverage(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per batch in any landed table: valid quote counts per source, and whether all five landed."""
    t = Tables(spark, root)
    ids = [i for i, _ in cfg.official_indicators]
    tagged = [
        raw_official(spark, root).filter(F.col("idVariable").isin(*ids)).select("processed_at", F.lit("official").alias("k")),
        raw_other(spark, root, cfg).select("processed_at", F.lit("other").alias("k")),
        raw_mep(spark, root, cfg).select("processed_at", F.lit("mep").alias("k")),
        raw_crypto(spark, root).select("processed_at", F.lit("crypto").alias("k")),
        t.price_bars.select("processed_at", "ticker", "bar_ts", "adj_close").distinct().select(
            "processed_at", F.lit("bar").alias("k")),
    ]
    for name in ("official_payloads", "dollar_payloads", "crypto_payloads"):
        tagged.append(getattr(t, name).select("processed_at", F.lit(None).cast("string").alias("k")))
    rows = tagged[0]
    for df in tagged[1:]:
        rows = rows.unionByName(df)
    out = rows.groupBy("processed_at").agg(
        *[F.count_if(F.col("k") == F.lit(k)).alias(f"{k}_rows") for k in ("official", "other", "mep", "crypto", "bar")]
    )
    complete = None
    for k in ("official", "other", "mep", "crypto", "bar"):
        c = F.col(f"{k}_rows") > 0
        complete = c if complete is None else complete & c
    return out.withColumn("complete", complete)

