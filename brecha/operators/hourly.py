"""Hourly readings of the tick stream: a reference price of the crypto dollar, and which rates move first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brecha.operators.routes import standing
from brecha.operators.ticks import normalized_key

HOUR = 3_600 * 1_000_000  # microseconds


def _hour(number: str = "hour"):
    return F.timestamp_micros(F.col(number) * HOUR)


def crypto_dollar_index(ticks: DataFrame) -> DataFrame:
    """Per hour, the median over all crypto venues of their mean mid price, weighted by how long each stood.

    A tick stands until its venue's next one, but half an hour at most. While one with a missing, zero or
    negative price stands, its venue has no price. A burst of ticks weighs no more than the time it lasts,
    and one venue no more than any other.
    """
    quotes = standing(ticks.filter(F.col("feed") == "crypto").withColumn("venue", normalized_key())).filter("bid > 0 AND ask > 0")
    hour = F.floor(F.col("start") / HOUR)
    edge = (hour + 1) * HOUR
    part = lambda at, span: F.struct(at.alias("hour"), span.alias("span"))
    parts = F.array(part(hour, F.least("stop", edge) - F.col("start")), part(hour + 1, F.col("stop") - edge))
    pieces = quotes.select("venue", ((F.col("bid") + F.col("ask")) / 2).alias("mid"), F.explode(parts).alias("part")).select(
        "venue", "mid", "part.*").filter("span > 0")
    prices = pieces.groupBy("hour", "venue").agg((F.sum(F.col("mid") * F.col("span")) / F.sum("span")).alias("price"))
    return prices.groupBy("hour").agg(F.count(F.lit(1)).alias("venues"), F.median("price").alias("index_price")).select(
        _hour().alias("hour"), "venues", "index_price")


def hourly_moves(ticks: DataFrame) -> DataFrame:
    """Change of each rate's last bid of an hour against the hour before: feed, rate_key, hour (a number) and move."""
    latest = F.max_by("total_bid", F.struct("quoted_at", "tick_id"))
    prices = ticks.filter("total_bid > 0 AND quoted_at IS NOT NULL").groupBy(
        "feed", normalized_key().alias("rate_key"), F.floor(F.unix_micros("quoted_at") / HOUR).alias("hour")).agg(latest.alias("price"))
    series = Window.partitionBy("feed", "rate_key").orderBy("hour")  # a row for each hour, however many ticks
    return prices.withColumns({"before": F.lag("price").over(series), "last": F.lag("hour").over(series)}).filter(
        "last = hour - 1").select("feed", "rate_key", "hour", (F.col("price") / F.col("before") - 1).alias("move"))


def leaders(ticks: DataFrame, feed: str = "dollar", rate_key: str = "blue", most_hours: int = 6) -> DataFrame:
    """How each rate's hourly moves relate to those of one rate, by default the street dollar, hours later or earlier.

    With a positive ``lead_hours`` the other rate moves first. The correlation is null with fewer than three
    pairs of moves, or when either side never varies.
    """
    moves = hourly_moves(ticks)
    own = (F.col("feed") == feed) & (F.col("rate_key") == rate_key)
    leads = F.explode(F.sequence(F.lit(-most_hours), F.lit(most_hours)))
    led = moves.filter(own).select("hour", F.col("move").alias("led"), leads.alias("lead_hours")).withColumn(
        "hour", F.col("hour") - F.col("lead_hours"))
    varies = (F.count(F.lit(1)) >= 3) & (F.min("move") < F.max("move")) & (F.min("led") < F.max("led"))
    return moves.filter(~own).join(led, "hour").groupBy("feed", "rate_key", "lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varies, F.try_divide(
            F.covar_pop("move", "led"), F.stddev_pop("move") * F.stddev_pop("led"))).alias("correlation"))
