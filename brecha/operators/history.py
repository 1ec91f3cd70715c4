"""The conformed, append-only rate history (15 columns).

``build_history`` unions the five staged quote sets, zero-fills the four
prices, adds the content token and the three per-batch benchmarks. Benchmarks
are per-batch aggregates joined back to the batch's rows (see
``operators.common.with_group_stats``); the as-of variant needs each row's
own provider time and so is a window over the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brecha.config import DEFAULT, OFFICIAL_RETAILER, OFFICIAL_WHOLESALE, MonitorConfig
from brecha.functions.timefx import micros_since_epoch
from brecha.functions.token import quote_token as token_expr
from brecha.operators.common import join_null_safe, with_group_stats
from brecha.sources.schemas import HISTORY_COLUMNS, QUOTE_COLUMNS

PRICE_COLUMNS = ("bid_price", "total_bid_price", "ask_price", "total_ask_price")

# Benchmark columns and the rows they come from.
OFFICIAL_BENCHMARKS = (
    ("official_retailer_dollar", OFFICIAL_RETAILER),
    ("official_wholesale_dollar", OFFICIAL_WHOLESALE),
)


def union_quotes(*staged: DataFrame) -> DataFrame:
    """Bag union by column name; a column a staging lacks is null."""
    out = staged[0]
    for df in staged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    for c in QUOTE_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(
        *[F.col(c).cast("double").alias(c) if c in PRICE_COLUMNS or c.startswith("avg_") else F.col(c)
          for c in QUOTE_COLUMNS]
    )


def zero_fill_prices(df: DataFrame) -> DataFrame:
    """Null -> 0.0 for the four price columns; every other column unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in PRICE_COLUMNS})


def with_quote_token(df: DataFrame, out: str = "exchange_rate_token") -> DataFrame:
    """Add the content token computed from the ten quote fields (processed_at excluded)."""
    return df.withColumn(out, token_expr(dict(df.dtypes)))


def _latest_value(candidate: Column, value: Column) -> Column:
    """Aggregate: the value of the candidate row with the latest updated_at.

    Null updated_at counts as earliest; ties go to the greatest value. Struct
    ordering compares updated_at first, then the value, nulls lowest.
    """
    pair = F.struct(F.col("updated_at").alias("t"), value.alias("v"))
    return F.max(F.when(candidate & value.isNotNull(), pair))["v"]


def _official_stats() -> dict[str, Column]:
    return {
        col: _latest_value(F.col("exchange_rate_name") == F.lit(name), F.col("total_bid_price"))
        for col, name in OFFICIAL_BENCHMARKS
    }


def _mep_stats() -> dict[str, Column]:
    return {
        "avg_mep_dollar": _latest_value(
            F.col("exchange_rate_name").startswith("MEP"), F.col("avg_total_bid_price")
        )
    }


def attach_official_benchmarks(df: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Each batch's retail and wholesale official rate on every row of the batch."""
    return with_group_stats(df.drop(*[c for c, _ in OFFICIAL_BENCHMARKS if c in df.columns]),
                            ["processed_at"], _official_stats())


def attach_mep_benchmark(df: DataFrame) -> DataFrame:
    """Each batch's average bond-implied dollar on every row of the batch."""
    return with_group_stats(df.drop(*[c for c in ["avg_mep_dollar"] if c in df.columns]),
                            ["processed_at"], _mep_stats())


def attach_benchmarks(df: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """All three batch benchmarks in one aggregation and one join."""
    drop = [c for c in ["official_retailer_dollar", "official_wholesale_dollar", "avg_mep_dollar"]
            if c in df.columns]
    return with_group_stats(df.drop(*drop), ["processed_at"], {**_official_stats(), **_mep_stats()})


def attach_benchmarks_asof(df: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Benchmarks known at each row's own provider time within its batch.

    Candidates are rows of the same batch with updated_at at or before the
    row's; the latest wins (ties: greatest value). Rows with null updated_at
    get null. A row's value depends only on its (batch, updated_at), so:

    1. candidates are aggregated per (batch, updated_at), combined map-side;
    2. a running maximum over those distinct times, in hour buckets, with
       each bucket's carry taken from a per-(batch, hour) summary, so no
       batch is ordered in one task;
    3. the result is joined back to the rows on (batch, updated_at).
    """
    specs = {
        col: (F.col("exchange_rate_name") == F.lit(name), F.col("total_bid_price"))
        for col, name in OFFICIAL_BENCHMARKS
    }
    specs["avg_mep_dollar"] = (F.col("exchange_rate_name").startswith("MEP"), F.col("avg_total_bid_price"))
    batch = ["__batch", "__batch_null"]
    keyed = df.drop(*[c for c in specs if c in df.columns]).withColumns({
        "__batch": F.coalesce(F.col("processed_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
        "__batch_null": F.col("processed_at").isNull(),
        "__t": micros_since_epoch(F.col("updated_at")),
    })

    def candidate(cond: Column, value: Column) -> Column:
        return F.max(F.when(cond & value.isNotNull(), F.struct(F.col("__t").alias("t"), value.alias("v"))))

    at = keyed.filter(F.col("__t").isNotNull()).groupBy(*batch, "__t").agg(
        *[candidate(c, v).alias(col) for col, (c, v) in specs.items()]
    ).withColumn("__hour", F.floor(F.col("__t") / F.lit(3_600_000_000)))
    part = [*batch, "__hour"]
    so_far = Window.partitionBy(*part).orderBy("__t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = at.select(*part, "__t", *[F.max(col).over(so_far).alias(col) for col in specs])
    summary = at.groupBy(*part).agg(*[F.max(col).alias(col) for col in specs])
    before = Window.partitionBy(*batch).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, *[F.max(col).over(before).alias(f"__carry_{col}") for col in specs])
    asof = within.join(carry, part, "left").select(
        *batch, "__t", *[F.greatest(col, f"__carry_{col}")["v"].alias(col) for col in specs]
    )
    return keyed.join(asof, [*batch, "__t"], "left").drop(*batch, "__t")


def build_history(quotes: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Union output -> the 15-column history: zero-fill, token, benchmarks."""
    filled = zero_fill_prices(quotes)
    tokened = with_quote_token(filled)
    return attach_benchmarks(tokened, cfg).select(*HISTORY_COLUMNS)


def history_dedup(history: DataFrame) -> DataFrame:
    """The distinct rows of the history over all 15 columns."""
    return history.select(*HISTORY_COLUMNS).distinct()


RATE_KEY = ("processed_at", "source_reference", "exchange_rate_name")


def missing_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose batch holds no stored row of the same source and name (null is a name of its own)."""
    return join_null_safe(rows, stored.select(*RATE_KEY).distinct(), RATE_KEY, "left_anti")


def late_quotes(quotes: DataFrame, stored: DataFrame) -> DataFrame:
    """One zero-filled quote, with its token, for each rate that ``stored`` lacks in its batch.

    Of a rate that landed more than once, the highest quote stays: by total bid, total ask, provider
    time, bid and ask, then by the other columns.
    """
    late = with_quote_token(missing_rows(zero_fill_prices(quotes), stored))
    first = ["total_bid_price", "total_ask_price", "updated_at", "bid_price", "ask_price"]
    rest = [c for c in late.columns if c not in (*RATE_KEY, *first)]
    return late.groupBy(*RATE_KEY).agg(F.max(F.struct(*first, *rest)).alias("quote")).select(*RATE_KEY, "quote.*")


def joined_to_batches(late: DataFrame, stored: DataFrame) -> DataFrame:
    """``late`` quotes as history rows, with the benchmarks of their batch's stored and late rows together."""
    batches = late.select("processed_at").distinct()
    around = join_null_safe(stored, batches, ["processed_at"], "left_semi")
    columns = [c for c in HISTORY_COLUMNS if c in late.columns]
    together = around.select(*columns, F.lit(False).alias("__late")).unionByName(late.select(*columns, F.lit(True).alias("__late")))
    return attach_benchmarks(together).filter("__late").select(*HISTORY_COLUMNS)


def history_audit(stored: DataFrame, rebuilt: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per batch and source: how many rates two versions of the history hold, lack and price differently.

    Both sides go through one grouped union, which compares null names like any other and needs no
    full outer join. A name held more than once on a side counts once, with its greatest prices.
    """
    def side(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(*RATE_KEY, "total_bid_price", "total_ask_price", F.lit(is_stored).alias("stored"))

    def greatest(column: str, is_stored: bool) -> Column:
        return F.max(F.when(F.col("stored") == F.lit(is_stored), F.col(column)))

    differs = [F.coalesce(F.abs(greatest(c, True) - greatest(c, False)) > tolerance, F.lit(False))
               for c in ("total_bid_price", "total_ask_price")]
    rates = side(stored, True).unionByName(side(rebuilt, False)).groupBy(*RATE_KEY).agg(
        F.bool_or("stored").alias("is_stored"), F.bool_or(~F.col("stored")).alias("is_rebuilt"), (differs[0] | differs[1]).alias("changed"))
    return rates.groupBy("processed_at", "source_reference").agg(
        F.count_if("is_stored").alias("stored_rates"),
        F.count_if("is_rebuilt").alias("rebuilt_rates"),
        F.count_if(~F.col("is_stored")).alias("missing_rates"),
        F.count_if(~F.col("is_rebuilt")).alias("extra_rates"),
        F.count_if("changed").alias("changed_rates"),
    )


def carried_official_rates(official: DataFrame, times: DataFrame, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The retail and wholesale rate known at each slot end of ``times`` (processed_at, local wall time).

    ``official`` holds raw official rows. The latest batch at or before the slot end counts, however old it
    is; within a batch the latest date, then the greatest value. A batch after the slot end is
    never used. Batches are first reduced to one row per slot, so the running value goes over
    one row per half hour of the calendar, whatever the volume.
    """
    step = F.lit(cfg.slot_minutes * 60 * 1_000_000)
    end = F.timestamp_add("MICROSECOND", F.ceil(micros_since_epoch(F.col("processed_at")) / step) * step,
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    ids = {col: next(i for i, n in cfg.official_indicators if n == name) for col, name in OFFICIAL_BENCHMARKS}
    known = official.filter(F.col("processed_at").isNotNull() & F.col("valor").isNotNull()).withColumns(
        {"published": F.struct("processed_at", "fecha", "valor"), "processed_at": end})
    per_slot = known.groupBy("processed_at").agg(
        *[F.max(F.when(F.col("idVariable") == i, F.col("published"))).alias(col) for col, i in ids.items()])
    wanted = times.select("processed_at").distinct().withColumn("wanted", F.lit(True))
    so_far = Window.orderBy("processed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = per_slot.join(wanted, "processed_at", "full").select(
        "processed_at", "wanted", *[F.last(col, ignorenulls=True).over(so_far)["valor"].alias(col) for col in ids])
    return timeline.filter("wanted").drop("wanted")
