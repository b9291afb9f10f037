"""The exact lateness rule of the stream, computed in batch.

Stream time is one clock over all symbols and partitions: before a row it is
the greatest window timestamp among rows with a smaller `seq`. A row is late
when its window end plus the grace period is at or before that stream time.

A running maximum over the whole table must not run in one task, and no group
of identical redeliveries may land whole in one task either. So:

1. collapse the rows to one per `seq` - copies share their timestamp, and the
   aggregate collapses them map-side before any shuffle;
2. cut those unique whole numbers into ranges of equal width, which hold at
   most that many keys however sparse or dense `seq` is;
3. a window ordered by `seq` gives the maximum of the earlier keys in a range;
4. the ranges' own maxima are scanned the same way, level by level, until one
   range spans every 64-bit number;
5. join the stream time back to the rows on `seq`; a hot `seq` is split across
   tasks by the adaptive skew-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.config import MINUTE
from barforge.functions.times import window_start_of
from barforge.operators.clock import window_ts

# Width of a range of keys, and so the most keys one window task sorts. Three levels span all 64-bit keys.
RANGE_WIDTH = 2 ** 21


def _earlier_greatest(keys: DataFrame, width: int, span: int = 1) -> DataFrame:
    """(_k, _before) for unique whole numbers `_k`: the greatest `_us` among smaller keys.

    `span` is how many of the original keys one `_k` stands for.
    """
    ranged = keys.withColumn("_range", F.expr(f"_k div {width}"))
    within = Window.partitionBy("_range").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_inside", F.max("_us").over(within))
    if span * width >= 2 ** 63:
        return inside.select("_k", F.col("_inside").alias("_before"))
    ranges = ranged.groupBy("_range").agg(F.max("_us").alias("_us")).withColumnRenamed("_range", "_k")
    earlier = _earlier_greatest(ranges, RANGE_WIDTH, span * width).select(
        F.col("_k").alias("_range"), F.col("_before").alias("_outside"))
    return inside.join(earlier, "_range").select("_k", F.greatest("_outside", "_inside").alias("_before"))


def with_stream_time(df: DataFrame, ts_col: str = "window_ts", order_by: str = "seq",
                     initial_stream_time: Column | None = None, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add `stream_time`: the greatest `ts_col` among rows with a smaller `order_by`
    (null before the first row). `initial_stream_time` seeds the clock, as when a
    stream resumes with earlier rows already seen. Rows sharing `order_by`, a whole
    number, are copies and must share `ts_col`."""
    keys = df.groupBy(F.col(order_by).alias("_k")).agg(F.max(F.unix_micros(ts_col)).alias("_us"))
    times = _earlier_greatest(keys, range_width).withColumnRenamed("_k", order_by)
    st = F.col("_before")
    if initial_stream_time is not None:
        st = F.greatest(st, F.unix_micros(initial_stream_time))
    return (df.join(times, order_by, "left")
            .withColumn("stream_time", F.timestamp_micros(st)).drop("_before"))


def late_condition(spec: dict, ts_col: str = "window_ts") -> Column:
    """True when the row's window end plus grace is at or before the stream time before it."""
    start = window_start_of(F.col(ts_col), spec["size_ms"])
    close_at = start + F.expr(f"INTERVAL {spec['size_ms'] + spec['grace_ms']} MILLISECONDS")
    return F.coalesce(close_at <= F.col("stream_time"), F.lit(False))


def mark_late(quotes: DataFrame, specs=(MINUTE,), basis: str = "event", order_by: str = "seq",
              initial_stream_time: Column | None = None, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add window_ts, stream_time and a `late_<label>` flag per window series."""
    staged = quotes if "window_ts" in quotes.columns else quotes.withColumn("window_ts", window_ts(basis))
    df = with_stream_time(staged, "window_ts", order_by, initial_stream_time, range_width)
    for spec in specs:
        df = df.withColumn(f"late_{spec['label']}", late_condition(spec))
    return df


def late_quotes(quotes: DataFrame, spec: dict = MINUTE, basis: str = "event",
                range_width: int = RANGE_WIDTH) -> DataFrame:
    """seq, symbol, window_start and stream_time of each late row."""
    marked = mark_late(quotes, (spec,), basis, range_width=range_width)
    return marked.where(F.col(f"late_{spec['label']}")).select(
        "seq", "symbol", window_start_of(F.col("window_ts"), spec["size_ms"]).alias("window_start"),
        "stream_time")
