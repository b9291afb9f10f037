"""Closed OHLCV bars from the quote stream with the exact lateness rule.

Spark's watermark is global, moves only between micro-batches and filters one
batch late, so it keeps rows the per-record rule drops. The exact rule needs the
stream time before every row: the greatest window timestamp among all earlier
rows, over all symbols and partitions. Each micro-batch therefore runs in
`foreachBatch`:

1. normalize the batch and find the stream time that its own earlier rows give each
   row (`timed_quotes`): one shuffle deals the quotes into ranges of `seq`, each range is
   scanned in order, and the ranges' own maxima are carried on to the later ones; every
   series that is fed from the batch shares it, and adds the clock carried over from the
   previous batch;
2. write the late rows to a side output;
3. fold the admitted rows into the open windows carried over as partial bars
   (`min_by`/`max_by` keyed by seq, so partials merge exactly);
4. emit the windows whose end plus grace is at or before the new stream time,
   and carry the rest, with the new clock, to the next batch.

Everything a batch writes is keyed by its batch id and overwritten on a retry,
and the carried state is read from the previous batch id, so a restart from the
checkpoint neither loses nor repeats a bar.
"""

import datetime
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.times import window_start_of
from barforge.operators import lateness
from barforge.operators.bars import format_bars
from barforge.operators.clock import window_ts
from barforge.plans.quotes import normalized_quotes
from barforge.sources import sinks

PARTIAL_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("open_seq", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close_seq", T.LongType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume_sum", T.LongType()),
    T.StructField("overflow", T.BooleanType()),
    T.StructField("count", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("first_event_time_ms", T.LongType()),
    T.StructField("last_event_time_ms", T.LongType()),
])
CLOCK_SCHEMA = T.StructType([T.StructField("stream_us", T.LongType())])
# Records that one range of `seq` holds, and so about how many one window task sorts; very large batches get larger ranges.
RANGE_WIDTH = 50_000
MOST_RANGES = 128


def partial_bars(quotes: DataFrame, size_ms: int) -> DataFrame:
    """Mergeable partial bars of quotes with `window_ts` and `seq`."""
    seq = F.col("seq")
    return (quotes.withColumn("window_start", window_start_of(F.col("window_ts"), size_ms))
            .groupBy("symbol", "window_start")
            .agg(F.min(seq).alias("open_seq"), F.min_by("open", seq).alias("open"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max(seq).alias("close_seq"), F.max_by("close", seq).alias("close"),
                 F.try_sum("volume").alias("volume_sum"),
                 F.count(F.lit(1)).alias("count"),
                 F.min_by("source", seq).alias("source"),
                 F.min_by("event_time_ms", seq).alias("first_event_time_ms"),
                 F.max_by("event_time_ms", seq).alias("last_event_time_ms"))
            .withColumn("overflow", F.col("volume_sum").isNull())
            .select(*PARTIAL_SCHEMA.fieldNames()))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial bars of the same (symbol, window_start)."""
    o, c = F.col("open_seq"), F.col("close_seq")
    summed = F.try_sum("volume_sum")
    overflow = F.bool_or("overflow") | summed.isNull()
    return (partials.groupBy("symbol", "window_start")
            .agg(F.min(o).alias("open_seq"), F.min_by("open", o).alias("open"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max(c).alias("close_seq"), F.max_by("close", c).alias("close"),
                 F.when(~overflow, summed).alias("volume_sum"), overflow.alias("overflow"),
                 F.sum("count").cast("long").alias("count"),
                 F.min_by("source", o).alias("source"),
                 F.min_by("first_event_time_ms", o).alias("first_event_time_ms"),
                 F.max_by("last_event_time_ms", c).alias("last_event_time_ms"))
            .select(*PARTIAL_SCHEMA.fieldNames()))


def seq_bounds(records: DataFrame, range_width: int = RANGE_WIDTH) -> list[int]:
    """Where to cut a batch's `seq` so that each range holds about `range_width` records; a range includes its bound.

    A `seq` with so many copies that it fills a range gets that range to itself.
    """
    count, least = records.agg(F.count("*"), F.min("seq")).first()
    n = min(-(-count // range_width), MOST_RANGES)
    if n < 2 or least is None:
        return []
    # counted from the least, since percentiles are found as doubles, which are exact up to 2^53
    above = F.try_subtract(F.col("seq"), F.lit(least).cast("long"))
    steps = records.agg(F.percentile_approx(above, [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    often = {a for a, b in zip(steps, steps[1:]) if a == b}
    return sorted({least + s for s in steps} | {least + s - 1 for s in often})


def _range_of(bounds: list[int], first: int = 0) -> str:
    """SQL for how many bounds lie below `seq`, found by halving."""
    if not bounds:
        return str(first)
    m = len(bounds) // 2
    return f"if(seq <= {bounds[m]}L, {_range_of(bounds[:m], first)}, {_range_of(bounds[m + 1:], first + m + 1)})"


@contextmanager
def timed_quotes(quotes: DataFrame, bounds: list[int], basis: str = "event"):
    """What bars need of a batch's quotes, with `window_ts` and the `stream_time` of the batch's earlier rows.

    `bounds` are the batch's `seq_bounds`. The rows are kept in Spark's cache within the block.
    """
    # copies of the only seq of a range have no earlier row there, so they may stay apart
    single = [i for i in range(1, len(bounds)) if bounds[i] == bounds[i - 1] + 1]
    placed = quotes.select("seq", "symbol", "open", "high", "low", "close", "volume", "source", "event_time_ms",
                           window_ts(basis).alias("window_ts"), F.expr(_range_of(bounds)).alias("_range"))
    placed = placed.withColumn("_part", F.when(F.col("_range").isin(single), F.spark_partition_id()))
    earlier = Window.partitionBy("_range", "_part").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    us = F.unix_micros("window_ts")
    inside = placed.withColumn("_inside", F.max(us).over(earlier)).drop("_part").persist()
    try:
        greatest = dict(inside.groupBy("_range").agg(F.max(us)).collect())
        before = [None]
        for i in range(len(bounds)):
            before.append(max((t for t in (before[-1], greatest.get(i)) if t is not None), default=None))
        outside = F.get(F.lit(before).cast("array<long>"), F.col("_range"))
        yield inside.withColumn("stream_time", F.timestamp_micros(F.greatest("_inside", outside))).drop("_range", "_inside")
    finally:
        inside.unpersist()


class ExactBarStream:
    """`foreachBatch` handler emitting each closed bar once under the exact lateness rule."""

    def __init__(self, spec: dict, output_path: str | None, state_path: str, late_path: str | None = None,
                 basis: str = "event", range_width: int = RANGE_WIDTH, topic: dict | None = None):
        self.spec = spec
        self.output_path = output_path.rstrip("/") if output_path else None
        self.state_path = state_path.rstrip("/")
        self.late_path = late_path.rstrip("/") if late_path else None
        self.basis = basis
        self.range_width = range_width
        self.topic = topic
        self._written = set()  # state versions this handler wrote in this run

    def _open_path(self, batch_id: int) -> str:
        return f"{self.state_path}/open/v={batch_id}"

    def _clock_path(self, batch_id: int) -> str:
        return f"{self.state_path}/clock/v={batch_id}"

    def _previous(self, spark: SparkSession, batch_id: int):
        """(open partial bars, stream time in epoch microseconds) carried from the previous batch."""
        if batch_id == 0:
            return spark.createDataFrame([], PARTIAL_SCHEMA), None
        opened = spark.read.schema(PARTIAL_SCHEMA).parquet(self._open_path(batch_id - 1))
        clock = spark.read.schema(CLOCK_SCHEMA).parquet(self._clock_path(batch_id - 1)).first()
        return opened, (clock["stream_us"] if clock else None)

    def _prune(self, spark: SparkSession, batch_id: int) -> None:
        """Drop the state two batches back if this handler wrote it in this run.

        A retried batch reads only the version just before it, so the newest two
        versions are kept; versions from earlier runs are left alone.
        """
        old = batch_id - 2
        if old not in self._written:
            return
        from barforge.session import hadoop_fs
        for path in (self._open_path(old), self._clock_path(old)):
            fs, p = hadoop_fs(spark, path)
            fs.delete(p, True)
        self._written.discard(old)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with timed_quotes(normalized_quotes(batch), seq_bounds(batch, self.range_width), self.basis) as timed:
            self.take(timed, batch_id)

    def _is_done(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether this batch's state, which is written last, is complete."""
        from barforge.session import hadoop_fs
        fs, mark = hadoop_fs(spark, f"{self._clock_path(batch_id)}/_SUCCESS")
        return fs.exists(mark)

    def take(self, quotes: DataFrame, batch_id: int) -> None:
        """Add a batch of `timed_quotes`; one that is already done changes nothing."""
        spark = quotes.sparkSession
        if self._is_done(spark, batch_id):
            return
        spec, label = self.spec, self.spec["label"]
        opened, clock = self._previous(spark, batch_id)
        batch_max = quotes.agg(F.max(F.unix_micros("window_ts"))).first()[0]
        if clock is not None:
            quotes = quotes.withColumn("stream_time", F.greatest("stream_time", F.timestamp_micros(F.lit(clock))))
        is_late = lateness.late_condition(spec)
        times = [t for t in (clock, batch_max) if t is not None]
        new_clock = max(times) if times else None
        if self.late_path:
            late = quotes.where(is_late).select(
                "seq", "symbol", window_start_of(F.col("window_ts"), spec["size_ms"]).alias("window_start"),
                "stream_time")
            late.write.mode("overwrite").parquet(f"{self.late_path}/batch_id={batch_id}")
        merged = merge_partials(opened.unionByName(partial_bars(quotes.where(~is_late), spec["size_ms"]))).persist()
        try:
            interval = F.expr(f"INTERVAL {spec['size_ms'] + spec['grace_ms']} MILLISECONDS")
            if new_clock is not None:
                is_closed = F.col("window_start") + interval <= F.timestamp_micros(F.lit(new_clock))
            else:
                is_closed = F.lit(False)
            closed = merged.where(is_closed).withColumn(
                "window_end", F.col("window_start") + F.expr(f"INTERVAL {spec['size_ms']} MILLISECONDS"))
            if self.output_path:
                (format_bars(closed, label).write.mode("overwrite")
                 .parquet(f"{self.output_path}/batch_id={batch_id}"))
            if self.topic:
                sinks.write_bars(format_bars(closed, label), **self.topic, batch_id=batch_id)
            merged.where(~is_closed).write.mode("overwrite").parquet(self._open_path(batch_id))
            spark.createDataFrame([(new_clock,)], CLOCK_SCHEMA).write.mode("overwrite") \
                .parquet(self._clock_path(batch_id))
            self._written.add(batch_id)
            self._prune(spark, batch_id)
        finally:
            merged.unpersist()


def start_bar_stream(records: DataFrame, spec: dict, output_path: str | None, checkpoint_path: str,
                     late_path: str | None = None, basis: str = "event", trigger: dict | None = None,
                     range_width: int = RANGE_WIDTH, topic: dict | None = None):
    """Start the closed-bar stream of one series (MINUTE or DAY) over a record stream.

    `topic` holds the arguments of `sinks.write_bars` (target, fmt, options) to publish closed
    bars as keyed JSON, with `output_path` or, where that is None, alone. Give the source a rate
    option such as maxFilesPerTrigger, or the first batch is the whole history.
    `checkpoint_path` holds both Spark's offsets and the carried window state.
    """
    handler = ExactBarStream(spec, output_path, f"{checkpoint_path.rstrip('/')}/bar_state", late_path,
                             basis, range_width, topic)
    writer = (records.writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/offsets")
              .queryName(f"bars_{spec['label']}_{datetime.datetime.now().strftime('%H%M%S%f')}"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_bar_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The bars a stream has emitted so far, without the batch id."""
    return spark.read.parquet(output_path).drop("batch_id")

