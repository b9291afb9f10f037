"""Feed-health and data-quality views over the quote stream and the stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.config import MINUTE
from barforge.functions.times import day_of, parse_iso_instant, window_start_of
from barforge.operators.clock import window_ts

BAR_MEASURES = ("open", "high", "low", "close", "volume_sum", "count")


def dead_letter_summary(validated: DataFrame) -> DataFrame:
    """Rejected records per (reason, UTC hour of send time): rows and distinct seq."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("record_ts")) / 3600) * 3600)
    return (validated.where(F.col("reason").isNotNull())
            .groupBy("reason", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("seq").alias("distinct_records")))


def quote_quality_by_symbol(marked: DataFrame) -> DataFrame:
    """Per symbol: quotes, late rows (1m and 1d), clock fallbacks, zero and inverted prices.

    `marked` is normalized quotes with `origin`, `late_1m` and `late_1d`.
    """
    zero = (F.col("open") == 0) | (F.col("high") == 0) | (F.col("low") == 0) | (F.col("close") == 0)

    def n(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return marked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"),
        n(F.col("late_1m")).alias("late_1m"),
        n(F.col("late_1d")).alias("late_1d"),
        n(F.col("origin") == "fetched_at").alias("fetched_fallback"),
        n(F.col("origin") == "clock").alias("clock_fallback"),
        n(zero).alias("zero_price"),
        n(F.col("high") < F.col("low")).alias("high_below_low"))


def repeated_polls(quotes: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct quote states, repeats and the volume counted again.

    Two aggregations: first per (symbol, state) - which pre-aggregates map-side,
    so a hot symbol's copies collapse before the shuffle - then per symbol.
    """
    state = ["symbol", "date", "time", "open", "high", "low", "close", "volume"]
    per_state = quotes.groupBy(*state).agg(F.count(F.lit(1)).alias("_n"))
    return per_state.groupBy("symbol").agg(
        F.sum("_n").cast("long").alias("quotes"),
        F.count(F.lit(1)).alias("states"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeats"),
        _repeat_volume().alias("repeat_volume"))


def _repeat_volume():
    """Sum of (copies - 1) * volume, null when a product or the sum leaves 64 bits."""
    extra = F.try_multiply(F.col("_n") - 1, F.col("volume"))
    overflowed = F.count_if(extra.isNull() & F.col("volume").isNotNull())
    return F.when(overflowed == 0, F.try_sum(extra))


def window_shift_quotes(quotes: DataFrame, size_ms: int = MINUTE["size_ms"]) -> DataFrame:
    """Quotes whose window by send time differs from their window by quote time."""
    ev = window_start_of(window_ts("event"), size_ms)
    rec = window_start_of(window_ts("record"), size_ms)
    shift = F.floor((F.unix_micros("record_window") - F.unix_micros("event_window"))
                    / F.lit(60_000_000)).cast("long")
    return (quotes.select("seq", "symbol", ev.alias("event_window"), rec.alias("record_window"))
            .where(F.col("event_window") != F.col("record_window"))
            .withColumn("shift_minutes", shift))


def bars_reconciliation(recomputed: DataFrame, stored_dedup: DataFrame) -> DataFrame:
    """Every (symbol, window_start) where stored and recomputed bars disagree.

    status is 'only_stored', 'only_recomputed' or 'different'; diff_columns lists
    the differing measures in a fixed order. A full outer join on the bar key:
    both sides are one row per key, so the join is a plain shuffle join.
    """
    s = stored_dedup.select("symbol", parse_iso_instant(F.col("window_start")).alias("window_start"),
                            *[F.col(c).alias(f"s_{c}") for c in BAR_MEASURES], F.lit(True).alias("_s"))
    r = recomputed.select("symbol", "window_start", *[F.col(c).alias(f"r_{c}") for c in BAR_MEASURES],
                          F.lit(True).alias("_r"))
    j = s.join(r, ["symbol", "window_start"], "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c))
                               for c in BAR_MEASURES]), lambda x: x.isNotNull())
    status = (F.when(F.col("_r").isNull(), F.lit("only_stored"))
              .when(F.col("_s").isNull(), F.lit("only_recomputed"))
              .when(F.size(diffs) > 0, F.lit("different")))
    empty = F.array().cast("array<string>")
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("symbol", "window_start", "status",
                    F.when(F.col("status") == "different", diffs).otherwise(empty).alias("diff_columns")))


def approx_symbols_per_day(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per UTC day (HyperLogLog++, relative std. error `rsd`)."""
    return (quotes.withColumn("day", day_of(window_ts("event")))
            .groupBy("day").agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols")))


APPROX_TOP_SCHEMA = "symbol string, weight double, dropped double"


def approx_top_volumes(quotes: DataFrame, k: int = 10, capacity: int = 1000) -> DataFrame:
    """Approximate k heaviest symbols by traded volume, with bounded memory per task.

    Each partition keeps a weighted Misra-Gries summary of at most `capacity`
    symbols: batch volumes are added per symbol, and when the summary grows past
    `capacity` every counter is lowered by the (capacity+1)-th largest one and
    non-positive counters are dropped. Summaries merge by adding counters, so a
    `groupBy(symbol)` over at most partitions x capacity rows combines them.
    For every symbol, est_volume <= true volume <= est_volume + max_error, where
    max_error is the sum of what the partitions subtracted. Both are doubles, as
    summed volumes may pass the 64-bit range.
    """
    if capacity < k:
        raise ValueError("capacity must be at least k")

    def summarize(batches):
        import pandas as pd

        counters = pd.Series(dtype="float64")
        dropped = 0.0
        for pdf in batches:
            sums = pdf["volume"].astype("float64").groupby(pdf["symbol"], dropna=True).sum()
            counters = counters.add(sums, fill_value=0.0)
            if len(counters) > capacity:
                cut = float(counters.nlargest(capacity + 1).iloc[-1])
                counters = counters - cut
                counters = counters[counters > 0]
                dropped += cut
        out = pd.DataFrame({"symbol": counters.index.astype("object"), "weight": counters.values,
                            "dropped": 0.0})
        yield pd.concat([out, pd.DataFrame({"symbol": [None], "weight": [0.0], "dropped": [dropped]})])

    summaries = quotes.select("symbol", "volume").mapInPandas(summarize, APPROX_TOP_SCHEMA)
    max_error = summaries.agg(F.sum("dropped")).scalar()
    return (summaries.where(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.sum("weight").alias("weight"))
            .orderBy(F.desc("weight"), F.asc("symbol")).limit(k)
            .select("symbol", F.col("weight").alias("est_volume"), max_error.alias("max_error")))


def dead_letter_rates(validated: DataFrame) -> DataFrame:
    """Per UTC hour of send time: records, accepted, rejected, the rejected share and
    the count per reason (one column per reason), to watch feed health over time."""
    from barforge.operators.validate import REASONS

    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("record_ts")) / 3600) * 3600)
    reason = F.col("reason")
    per_reason = [F.count_if(F.coalesce(reason == r, F.lit(False))).alias(r) for r in REASONS]
    out = validated.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason.isNotNull()).alias("rejected"),
        *per_reason)
    return out.withColumn("rejected_share", F.col("rejected") / F.col("records"))
