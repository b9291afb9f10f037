"""Dashboard queries over the stored 1-minute bar table.

The stored table keeps window bounds and ingest times as ISO text; `served_bars`
reads them as instants. Every query reads the table as stored (repeated loads
count) unless it goes through `dedup_served_bars` first. The latest day is one
scalar subquery over all symbols, so Spark plans it once and broadcasts the value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.numbers import pct_change
from barforge.functions.times import day_of, parse_iso_instant
from barforge.schemas import SERVED_BAR_SCHEMA

TOP_K = 10


def served_bars(stored: DataFrame) -> DataFrame:
    """The stored bars with window_start, window_end and ingest_ts read as instants."""
    return stored.select(
        "symbol",
        parse_iso_instant(F.col("window_start")).alias("window_start"),
        parse_iso_instant(F.col("window_end")).alias("window_end"),
        "window_label", "open", "high", "low", "close", "volume_sum", "count", "source",
        "first_event_time_ms", "last_event_time_ms",
        parse_iso_instant(F.col("ingest_ts")).alias("ingest_ts"))


def _start_ts() -> Column:
    return parse_iso_instant(F.col("window_start"))


PARTITION_COLUMN = "bar_date"


def _day(stored: DataFrame) -> Column:
    """UTC day of window_start; read from the `bar_date` partition column when the
    table has one, so filters on the day prune whole partitions."""
    if PARTITION_COLUMN in stored.columns:
        return F.col(PARTITION_COLUMN)
    return day_of(_start_ts())


def latest_day_value(stored: DataFrame) -> Column:
    """UTC date of the greatest window_start over all rows, as a scalar subquery."""
    return stored.agg(F.max(_day(stored))).scalar()


def latest_day(stored: DataFrame) -> DataFrame:
    return stored.agg(F.max(_day(stored)).alias("day"))


def latest_day_bars(stored: DataFrame) -> DataFrame:
    """Every stored row whose window_start falls on the latest day, columns unchanged."""
    return stored.where(_day(stored) == latest_day_value(stored))


def partition_by_day(stored: DataFrame, target: str) -> None:
    """Write the stored bars partitioned by the UTC day of window_start (`bar_date`).

    The dashboard's latest-day panels then read one day's partition instead of
    the whole history.
    """
    (stored.withColumn(PARTITION_COLUMN, day_of(_start_ts())).hint("rebalance", PARTITION_COLUMN)
     .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(target))


def series(stored: DataFrame, symbol: str, value: str) -> DataFrame:
    """(time, value) of one symbol, matched exactly, ordered by time."""
    return (stored.where(F.col("symbol") == F.lit(symbol))
            .select(_start_ts().alias("time"), F.col(value).alias("value"))
            .orderBy("time"))


def close_series(stored: DataFrame, symbol: str) -> DataFrame:
    return series(stored, symbol, "close")


def volume_series(stored: DataFrame, symbol: str) -> DataFrame:
    return series(stored, symbol, "volume_sum")


def symbols(stored: DataFrame) -> DataFrame:
    """Distinct symbols exactly as stored, in binary order."""
    return stored.select("symbol").where(F.col("symbol").isNotNull()).distinct().orderBy("symbol")


def _volume_per_symbol(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.try_sum("volume_sum").alias("total_volume"))


def _movers_per_symbol(rows: DataFrame, keys) -> DataFrame:
    """Day open from the row with the least window_start, day close from the greatest.

    Equal window_start: the greatest ingest time wins, then the least value.
    """
    ws = F.unix_micros(_start_ts())
    ing = F.unix_micros(parse_iso_instant(F.col("ingest_ts")))
    first_key = F.struct(ws.alias("w"), (-ing).alias("i"), F.col("open").alias("v"))
    last_key = F.struct(ws.alias("w"), ing.alias("i"), (-F.col("close")).alias("v"))
    per = rows.groupBy(*keys).agg(F.min_by("open", first_key).alias("day_open"),
                                  F.max_by("close", last_key).alias("day_close"))
    return per.withColumn("pct_change", pct_change(F.col("day_open"), F.col("day_close")))


def top_volumes(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k symbols with the largest total volume on the latest day; ties by symbol."""
    return (_volume_per_symbol(latest_day_bars(stored), ["symbol"])
            .orderBy(F.desc_nulls_last("total_volume"), F.asc("symbol")).limit(k))


def top_movers(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k symbols with the largest signed percent change on the latest day."""
    return (_movers_per_symbol(latest_day_bars(stored), ["symbol"])
            .select("symbol", "pct_change")
            .orderBy(F.desc_nulls_last("pct_change"), F.asc("symbol")).limit(k))


def _ranked_per_day(per: DataFrame, measure: str, k: int) -> DataFrame:
    w = Window.partitionBy("day").orderBy(F.desc_nulls_last(measure), F.asc("symbol"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "symbol", measure))


def top_volumes_by_day(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top-volume panel for every UTC day: (day, rank, symbol, total_volume).

    Per-day ranking runs after the (symbol, day) aggregate, so each day's window
    partition holds one row per symbol, not the raw bars.
    """
    rows = stored.withColumn("day", _day(stored)).where(F.col("day").isNotNull())
    return _ranked_per_day(_volume_per_symbol(rows, ["day", "symbol"]), "total_volume", k)


def top_movers_by_day(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    rows = stored.withColumn("day", _day(stored)).where(F.col("day").isNotNull())
    return _ranked_per_day(_movers_per_symbol(rows, ["day", "symbol"]), "pct_change", k)


def load_rank() -> Column:
    """Orders the loads of one bar: the latest made last, ties by count, volume_sum, close, then open."""
    return F.struct(F.unix_micros(parse_iso_instant(F.col("ingest_ts"))).alias("i"),
                    F.col("count").alias("c"), F.col("volume_sum").alias("v"),
                    F.col("close").alias("cl"), F.col("open").alias("o"))


def dedup_served_bars(stored: DataFrame) -> DataFrame:
    """One bar per (symbol, window_start, window_label): the last by `load_rank`.

    `max_by` over a struct keeps partial aggregation, so copies collapse map-side.
    """
    cols = [f.name for f in SERVED_BAR_SCHEMA.fields]
    keep = F.max_by(F.struct(*[F.col(c) for c in cols]), load_rank()).alias("_row")
    return (stored.groupBy("symbol", "window_start", "window_label").agg(keep)
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def served_daily_rollup(stored: DataFrame) -> DataFrame:
    """One bar per (symbol, UTC day) from the deduplicated minute bars."""
    bars_ = dedup_served_bars(stored).withColumn("_ws", _start_ts()).withColumn("day", day_of(F.col("_ws")))
    return (bars_.where(F.col("day").isNotNull())
            .groupBy("symbol", "day")
            .agg(F.min_by("open", F.col("_ws")).alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", F.col("_ws")).alias("close"),
                 F.try_sum("volume_sum").alias("volume_sum"),
                 F.sum("count").alias("count"),
                 F.count(F.lit(1)).alias("bars")))


def series_where(stored: DataFrame, condition: Column, value: str) -> DataFrame:
    """(time, value) of the rows matching `condition`, ordered by time."""
    return (stored.where(condition)
            .select(_start_ts().alias("time"), F.col(value).alias("value"))
            .orderBy("time"))


def dashboard_panels(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    """All four dashboard panels in one table: panel, symbol, time and value.

    `close` and `volume` have a row for each bar; `top_volumes` and `top_movers` rank the symbols
    of the latest day, at whose start they are timed. Sums are exact, and a change that isn't
    finite is null.
    """
    def panel(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("panel"), value.cast("double").alias("value"))

    lines = stored.select("symbol", _start_ts().alias("time"), F.inline(F.array(
        panel("close", F.col("close")), panel("volume", F.col("volume_sum")))))
    latest = latest_day_bars(stored)
    day = F.timestamp_micros(F.unix_date(latest_day_value(stored)) * F.lit(86_400_000_000))
    change = F.col("pct_change")
    ranked = {"top_volumes": latest.groupBy("symbol").agg(F.sum(F.col("volume_sum").cast("decimal(38,0)")).alias("value")),
              "top_movers": _movers_per_symbol(latest, ["symbol"]).select(
                  "symbol", F.when(F.abs(change) < float("inf"), change).alias("value"))}
    out = lines.select("panel", "symbol", "time", "value")
    for name, rows in ranked.items():
        best = rows.orderBy(F.desc_nulls_last("value"), "symbol").limit(k)
        out = out.union(best.select(F.lit(name), "symbol", day, F.col("value").cast("double")))
    return out
