"""Normalization of valid quotes: symbol case, default source, event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.config import DEFAULT_SOURCE
from barforge.functions.text import is_blank, upper_symbol
from barforge.functions.times import instant_ms, quote_time_ms
from barforge.operators.decode import materialize


def event_time(date: Column, time: Column, fetched_at: Column, now: Column):
    """(event_time_ms, origin) of a quote.

    The quote's own date and time when both parse, else its fetch instant,
    else `now`; a result of exactly 0 also falls back to `now`. Negative
    results are kept.
    """
    return _combine(quote_time_ms(date, time), instant_ms(fetched_at), now)


def _combine(q_ms: Column, f_ms: Column, now: Column):
    parsed = F.coalesce(q_ms, f_ms, F.lit(0).cast("long"))
    clock = F.unix_millis(now)
    value = F.when(parsed == 0, clock).otherwise(parsed)
    origin = (F.when(parsed == 0, F.lit("clock"))
              .when(q_ms.isNotNull(), F.lit("quote"))
              .otherwise(F.lit("fetched_at")))
    return value, origin


def quote_event_time(valid: DataFrame) -> DataFrame:
    """seq, event_time_ms and origin ('quote', 'fetched_at' or 'clock') of each valid quote.

    The clock is the record's send time, so replays are deterministic.
    """
    value, origin = event_time(F.col("date"), F.col("time"), F.col("fetched_at"), F.col("record_ts"))
    return valid.select("seq", value.alias("event_time_ms"), origin.alias("origin"))


def normalize_quotes(valid: DataFrame, now: Column | None = None, with_origin: bool = False) -> DataFrame:
    """Upper-case the symbol (untrimmed), default a blank source, attach event_time_ms.

    `now` is the clock for the event-time fallback; it defaults to each record's
    send time (`record_ts`).
    """
    now = F.col("record_ts") if now is None else now
    clocks = materialize(materialize(valid, {"_q_ms": quote_time_ms(F.col("date"), F.col("time"))}),
                         {"_f_ms": F.when(F.col("_q_ms").isNull(), instant_ms(F.col("fetched_at")))})
    value, origin = _combine(F.col("_q_ms"), F.col("_f_ms"), now)
    timed = materialize(clocks, {"_event_time_ms": value, "_origin": origin})
    cols = [
        "seq", "src_partition", "record_ts", F.col("_event_time_ms").alias("event_time_ms"),
        upper_symbol(F.col("symbol")).alias("symbol"), "date", "time", "open", "high", "low",
        "close", "volume",
        F.when(is_blank(F.col("source")), F.lit(DEFAULT_SOURCE)).otherwise(F.col("source")).alias("source"),
        "fetched_at",
    ]
    if with_origin:
        cols.append(F.col("_origin").alias("origin"))
    return timed.select(*cols)
