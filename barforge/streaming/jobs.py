"""The other streaming jobs: dead letters, watermark bars, the loader, line publishing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.config import MINUTE
from barforge.operators.bars import format_bars
from barforge.operators.clock import window_ts
from barforge.operators.encode import encode_dead_letter_json
from barforge.operators.validate import dead_letter_rows
from barforge.plans.quotes import normalized_quotes
from barforge.plans.stores import StoreLoader
from barforge.sources import sinks


def _writer(df: DataFrame, checkpoint_path: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint_path)
    return w.trigger(**(trigger or {"availableNow": True}))


def start_dead_letter_stream(records: DataFrame, output_path: str, checkpoint_path: str,
                             trigger: dict | None = None, fmt: str = "parquet", options: dict | None = None):
    """Stateless: every failing record, with its original key, appended as it arrives.

    Parquet keeps the columns; any other format gets keyed JSON records, and for Kafka
    `output_path` is the topic.
    """
    rows = dead_letter_rows(records)
    if fmt == "parquet":
        return _writer(rows, checkpoint_path, trigger).format(fmt).outputMode("append").start(output_path)
    writer = _writer(encode_dead_letter_json(rows).drop("seq"), checkpoint_path, trigger).format(fmt).options(**(options or {}))
    return writer.option("topic", output_path).start() if fmt == "kafka" else writer.start(output_path)


def watermark_bars(records: DataFrame, spec: dict = MINUTE) -> DataFrame:
    """Bars with Spark's own watermark (delay = the grace period) instead of the per-row rule.

    Closed windows are emitted once the global watermark passes their end; rows
    behind the watermark are dropped by the engine.
    """
    quotes = normalized_quotes(records).withColumn("window_ts", window_ts("event"))
    size = f"{spec['size_ms']} milliseconds"
    seq = F.col("seq")
    agg = (quotes.withWatermark("window_ts", f"{spec['grace_ms']} milliseconds")
           .groupBy("symbol", F.window("window_ts", size))
           .agg(F.min_by("open", seq).alias("open"), F.max("high").alias("high"),
                F.min("low").alias("low"), F.max_by("close", seq).alias("close"),
                F.try_sum("volume").alias("volume_sum"), F.count(F.lit(1)).alias("count"),
                F.min_by("source", seq).alias("source"),
                F.min_by("event_time_ms", seq).alias("first_event_time_ms"),
                F.max_by("event_time_ms", seq).alias("last_event_time_ms")))
    bars = agg.select("symbol", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "open", "high", "low", "close",
                      "volume_sum", "count", "source", "first_event_time_ms", "last_event_time_ms")
    return format_bars(bars, spec["label"])


def start_watermark_bar_stream(records: DataFrame, output_path: str, checkpoint_path: str,
                               spec: dict = MINUTE, trigger: dict | None = None):
    return (_writer(watermark_bars(records, spec), checkpoint_path, trigger)
            .format("parquet").outputMode("append").start(output_path))


class TopicLoader:
    """`foreachBatch` handler loading the output topics into their tables, each record once.

    The store's own marks say what is loaded, so a retried batch adds nothing, and offsets that
    occur in several topics or partitions name different records.
    """

    def __init__(self, store: str, fmt: str = "parquet", options: dict | None = None):
        self.loader = StoreLoader(store, fmt, options)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.loader.load(batch)
        finally:
            batch.unpersist()


def start_loader_stream(topic_records: DataFrame, store: str, checkpoint_path: str, trigger: dict | None = None,
                        fmt: str = "parquet", options: dict | None = None):
    """Load the three topics continuously into a store, however late a record or its redelivery comes."""
    return _writer(topic_records, checkpoint_path, trigger).foreachBatch(TopicLoader(store, fmt, options)).start()


def read_loaded_table(spark: SparkSession, tables_root: str, table: str) -> DataFrame:
    """A table that the loader filled as files, without the partition its records came from."""
    return spark.read.parquet(f"{tables_root.rstrip('/')}/{table}").drop("src_partition")


def line_records(lines: DataFrame, key: str = "") -> DataFrame:
    """Records of payload lines (value, file_name, block), one per non-empty line, with its number in the file.

    A large file is read as several blocks by several tasks. Lines are numbered within their
    block, and the blocks before it are counted in. `lines` must be read anew as it was before.
    """
    told = lines.withColumn("_at", F.monotonically_increasing_id())
    blocks = told.groupBy("file_name", "block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("block")) - F.col("_lines")
    return (told.join(blocks.withColumn("_before", before), ["file_name", "block"]).where(F.col("value") != "")
            .select("file_name", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_number"),
                    F.lit(key).alias("key"), "value", F.current_timestamp().alias("record_ts")))


def start_line_stream(spark: SparkSession, folder: str, output_path: str, checkpoint_path: str,
                      key: str = "", trigger: dict | None = None, options: dict | None = None):
    """Watch a folder of payload files and publish each new line once; a retried batch replaces its records."""
    lines = spark.readStream.options(**(options or {})).text(folder).select(
        "value", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_records(line_records(batch, key), output_path, batch_id=batch_id)

    return _writer(lines, checkpoint_path, trigger).foreachBatch(publish).start()
