"""Flattening landed API responses into raw quote rows.

Each landed table holds ``processed_at`` (the batch) and ``payload`` (the
response body as text). Bodies are parsed once with an explicit schema;
``from_json`` gives NULL for text that is not JSON of that shape, which is how
bad bodies are told apart and sent to quarantine. An exact repeat of a landed
row (same batch, same body) counts once.

All of this is narrow work on each row except the de-duplication, which is an
aggregate on (processed_at, payload) with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brecha.config import DEFAULT, MonitorConfig
from brecha.sources import schemas


def landed_once(landed: DataFrame) -> DataFrame:
    """Drop exact repeats of a landed row."""
    return landed.dropDuplicates(["processed_at", "payload"])


# --- parsing and validity -------------------------------------------------

def parse_official(landed: DataFrame) -> DataFrame:
    """Add ``body`` (parsed) and ``valid``: a JSON object with an array ``results``."""
    body = F.from_json("payload", schemas.OFFICIAL_BODY)
    return landed.withColumn("body", body).withColumn(
        "valid", F.coalesce(F.col("body.results").isNotNull(), F.lit(False))
    )


def parse_dollar(landed: DataFrame) -> DataFrame:
    """Add ``body`` and ``valid``: the body parses as a JSON object."""
    # from_json also reads the start of a truncated body; the key listing wants a whole object.
    return landed.withColumn("body", F.from_json("payload", schemas.DOLLAR_BODY)).withColumn(
        "valid", _object_keys(F.col("payload")).isNotNull()
    )


def parse_crypto(landed: DataFrame) -> DataFrame:
    """Add ``body`` and ``valid``: a JSON object whose every value is an object."""
    whole = _object_keys(F.col("payload")).isNotNull()
    objects = F.forall(F.map_values("body"), lambda venue: venue.isNotNull())
    return landed.withColumn("body", F.from_json("payload", schemas.CRYPTO_BODY)).withColumn(
        "valid", F.coalesce(whole & objects, F.lit(False))
    )


def _object_keys(payload: Column) -> Column:
    """Top-level keys of a JSON object; null when the text is not an object."""
    return F.json_object_keys(payload)


def dollar_quarantine_rule(parsed: DataFrame, cfg: MonitorConfig = DEFAULT) -> Column:
    """Bad dollar body: not a JSON object, or none of the expected keys."""
    keys = _object_keys(F.col("payload"))
    has_expected = F.arrays_overlap(keys, F.array(*[F.lit(k) for k in cfg.dollar_keys]))
    return ~F.coalesce(F.col("valid") & has_expected, F.lit(False))


# --- raw tables -----------------------------------------------------------

def ingest_official(landed: DataFrame) -> DataFrame:
    """One raw row per element of ``results`` of each valid official body."""
    parsed = parse_official(landed_once(landed)).filter("valid")
    return parsed.select(
        "processed_at", F.inline("body.results")
    ).select("processed_at", "idVariable", "cdSerie", "descripcion", "fecha", "valor")


def ingest_other(landed: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """One raw row per saving, tourist and parallel dollar key present in a body."""
    parsed = parse_dollar(landed_once(landed)).filter("valid")
    entries = [
        F.when(
            F.col(f"body.{key}").isNotNull(),
            F.struct(
                F.lit(key).alias("index"),
                F.col(f"body.{key}.price").alias("price"),
                F.col(f"body.{key}.bid").alias("bid"),
                F.col(f"body.{key}.ask").alias("ask"),
                F.col(f"body.{key}.timestamp").alias("timestamp"),
            ),
        )
        for key, _, _ in cfg.other_rates
    ]
    return (
        parsed.select("processed_at", F.explode(F.array(*entries)).alias("q"))
        .filter(F.col("q").isNotNull())
        .select("processed_at", "q.index", "q.price", "q.bid", "q.ask", "q.timestamp")
    )


def ingest_mep(landed: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """One raw row per kept bond and settlement term, named ``MEP <bond> CI`` / ``MEP <bond> 24 hs``."""
    parsed = parse_dollar(landed_once(landed)).filter("valid")
    bonds = F.map_filter(
        "body.mep", lambda k, v: k.isin(*cfg.mep_bonds)
    )
    suffix = F.create_map(*[x for term, label in cfg.mep_terms for x in (F.lit(term), F.lit(label))])
    rows = (
        parsed.select("processed_at", F.explode(bonds).alias("bond", "terms"))
        .select("processed_at", "bond", F.explode("terms").alias("term", "q"))
        .filter(F.col("term").isin(*[t for t, _ in cfg.mep_terms]) & F.col("q").isNotNull())
    )
    return rows.select(
        "processed_at",
        F.concat(F.lit("MEP "), F.col("bond"), F.lit(" "), suffix[F.col("term")]).alias("index"),
        "q.price", "q.variation", "q.timestamp",
    )


def ingest_crypto(landed: DataFrame) -> DataFrame:
    """One raw row per top-level key (venue) of each valid crypto body, key kept as delivered."""
    parsed = parse_crypto(landed_once(landed)).filter("valid")
    return parsed.select("processed_at", F.explode("body").alias("index", "q")).select(
        "processed_at", "index", "q.bid", "q.totalBid", "q.ask", "q.totalAsk", "q.time"
    )


def payload_quarantine(
    official: DataFrame, dollar: DataFrame, crypto: DataFrame, cfg: MonitorConfig = DEFAULT
) -> DataFrame:
    """Landed rows whose body is not the shape its loader expects; repeats kept."""
    bad_official = parse_official(official).filter(~F.col("valid"))
    parsed_dollar = parse_dollar(dollar)
    bad_dollar = parsed_dollar.filter(dollar_quarantine_rule(parsed_dollar, cfg))
    bad_crypto = parse_crypto(crypto).filter(~F.col("valid"))
    return (
        bad_official.select(F.lit("official").alias("source"), "processed_at", "payload")
        .unionByName(bad_dollar.select(F.lit("dollar").alias("source"), "processed_at", "payload"))
        .unionByName(bad_crypto.select(F.lit("crypto").alias("source"), "processed_at", "payload"))
    )


def payload_key_drift(
    dollar: DataFrame, crypto: DataFrame, seed: DataFrame, cfg: MonitorConfig = DEFAULT
) -> DataFrame:
    """Top-level keys the loaders do not expect, per source, with when they were seen.

    Expected crypto keys are the lookup's raw keys, compared exactly.
    """
    d = parse_dollar(dollar).filter("valid")
    dollar_keys = d.select("processed_at", F.explode(_object_keys(F.col("payload"))).alias("key_name"))
    dollar_keys = dollar_keys.filter(~F.col("key_name").isin(*cfg.dollar_keys)).withColumn(
        "source", F.lit("dollar")
    )
    mep_keys = d.select("processed_at", F.explode(F.map_keys("body.mep")).alias("key_name"))
    mep_keys = mep_keys.filter(~F.col("key_name").isin(*cfg.mep_bonds)).withColumn(
        "source", F.lit("mep")
    )
    crypto_keys = crypto.select("processed_at", F.explode(_object_keys(F.col("payload"))).alias("key_name"))
    known = seed.select(F.col("exchange_name_original").alias("key_name")).distinct()
    crypto_keys = crypto_keys.join(known, "key_name", "left_anti").withColumn("source", F.lit("crypto"))
    keys = dollar_keys.unionByName(mep_keys).unionByName(crypto_keys)
    return keys.groupBy("source", "key_name").agg(
        F.countDistinct("processed_at").alias("batches"),
        F.min("processed_at").alias("first_seen"),
        F.max("processed_at").alias("last_seen"),
    )
