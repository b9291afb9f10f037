"""OHLCV bars over tumbling windows, and the closing rule.

Open and close follow arrival order (`seq`), not event time. Every delivered
row counts: nothing is deduplicated. The aggregate is one `groupBy` whose
buffers (`min_by`, `max_by`, `try_sum`, `count`) merge, so Spark combines
partial bars map-side and a hot symbol never lands whole in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.config import DAY, MINUTE
from barforge.functions.times import format_iso_instant, format_iso_micros, window_start_of
from barforge.operators.clock import window_ts
from barforge.schemas import BAR_COLUMNS, BAR_FIELDS


def ohlcv(quotes: DataFrame, size_ms: int, order_by: str = "seq", ts_col: str = "window_ts",
          **more: Column) -> DataFrame:
    """One bar per (symbol, window) holding at least one quote.

    `quotes` needs symbol, open, high, low, close, volume, source,
    event_time_ms, the arrival-order column and the window timestamp. `more` names
    further aggregates to keep with each bar.
    """
    order = F.col(order_by)
    start = window_start_of(F.col(ts_col), size_ms)
    return (quotes
            .withColumn("window_start", start)
            .groupBy("symbol", "window_start")
            .agg(F.min_by("open", order).alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", order).alias("close"),
                 F.try_sum("volume").alias("volume_sum"),
                 F.count(F.lit(1)).alias("count"),
                 F.min_by("source", order).alias("source"),
                 F.min_by("event_time_ms", order).alias("first_event_time_ms"),
                 F.max_by("event_time_ms", order).alias("last_event_time_ms"),
                 *[value.alias(name) for name, value in more.items()])
            .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
            .select(*BAR_COLUMNS, *more))


def bars(quotes: DataFrame, spec: dict, basis: str = "event") -> DataFrame:
    """Bars of one series (MINUTE or DAY) over normalized quotes, placed by `basis`."""
    return ohlcv(quotes.withColumn("window_ts", window_ts(basis)), spec["size_ms"])


def minute_bars(quotes: DataFrame, basis: str = "event") -> DataFrame:
    return bars(quotes, MINUTE, basis)


def daily_bars(quotes: DataFrame, basis: str = "event") -> DataFrame:
    return bars(quotes, DAY, basis)


def closed_bars(bar_rows: DataFrame, final_stream_time: Column, grace_ms: int) -> DataFrame:
    """Bars whose window_end plus grace is at or before the final stream time.

    Windows still open at the end are withheld, as an idle stream never emits them.
    """
    grace = F.expr(f"INTERVAL {grace_ms} MILLISECONDS")
    return bar_rows.where(F.col("window_end") + grace <= final_stream_time)


def final_stream_time(quotes: DataFrame, basis: str = "event") -> Column:
    """Greatest window timestamp over all quotes, as a scalar subquery."""
    return quotes.agg(F.max(window_ts(basis))).scalar()


def format_bars(bar_rows: DataFrame, label: str, now: Column | None = None) -> DataFrame:
    """Bars for output: ISO window bounds, the label and the time the bar was made."""
    now = F.current_timestamp() if now is None else now
    return bar_rows.select(
        "symbol",
        format_iso_instant(F.col("window_start")).alias("window_start"),
        format_iso_instant(F.col("window_end")).alias("window_end"),
        F.lit(label).alias("window_label"),
        "open", "high", "low", "close", "volume_sum", "count", "source",
        "first_event_time_ms", "last_event_time_ms",
        format_iso_micros(now).alias("ingest_ts"),
    ).select(*BAR_FIELDS)

