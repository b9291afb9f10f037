"""The window clock: which timestamp places a quote in a window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASES = ("event", "record")


def window_ts(basis: str = "event") -> Column:
    """Event time when positive, else the send time ('event'); the send time alone ('record')."""
    if basis == "event":
        return F.when(F.col("event_time_ms") > 0, F.timestamp_millis(F.col("event_time_ms"))) \
            .otherwise(F.col("record_ts"))
    if basis == "record":
        return F.col("record_ts")
    raise ValueError(f"basis must be one of {BASES}, got {basis!r}")


def with_window_clock(quotes: DataFrame, basis: str = "event") -> DataFrame:
    return quotes.withColumn("window_ts", window_ts(basis))


def window_clock(quotes: DataFrame, basis: str = "event") -> DataFrame:
    """seq, symbol and window_ts for each normalized quote."""
    return quotes.select("seq", "symbol", window_ts(basis).alias("window_ts"))
