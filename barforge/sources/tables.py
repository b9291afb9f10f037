"""Batch and streaming readers for the quote topic, the output topics, the feed
tables and the stored bar table.

Tables are Parquet by default; `fmt` and `options` select another source such as
Kafka (whose key and value are cast to strings) or JDBC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a table with a declared schema; only the declared columns are read."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "jdbc":
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_quote_records(spark: SparkSession, path: str, fmt: str = "parquet",
                       options: dict | None = None) -> DataFrame:
    """The quote topic: seq, src_partition, key, value, record_ts. Arrival order is seq."""
    if fmt == "kafka":
        return _kafka_records(spark.read, options or {})
    return read_table(spark, path, schemas.RECORD_SCHEMA, fmt, options)


def broker_records(rows: DataFrame) -> DataFrame:
    """Rows in the broker's layout (topic, partition, offset, bytes as key and value) as records.

    `seq` is the offset, which names a record only together with its topic and partition.
    """
    return rows.select(
        F.col("offset").alias("seq"), "topic", F.col("partition").alias("src_partition"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("record_ts"))


def _kafka_topics(reader, options: dict) -> DataFrame:
    """Kafka topic rows as records named by topic, partition and offset."""
    return broker_records(reader.format("kafka").options(**{"startingOffsets": "earliest", **options}).load())


def _kafka_records(reader, options: dict) -> DataFrame:
    """One Kafka topic's rows as raw records in one order.

    Kafka orders records only within a partition. `seq` is the offset times 4096
    plus the partition (up to 4096 partitions): it keeps each partition's order
    and interleaves partitions by offset, which is the arrival order for a
    one-partition topic.
    """
    return _kafka_topics(reader, options).withColumn("seq", F.col("seq") * 4096 + F.col("src_partition")).drop("topic")


def stream_quote_records(spark: SparkSession, path: str, fmt: str = "parquet",
                         options: dict | None = None) -> DataFrame:
    """The quote topic as a stream with the declared record schema."""
    if fmt == "kafka":
        return _kafka_records(spark.readStream, options or {})
    return (spark.readStream.format(fmt).schema(schemas.RECORD_SCHEMA)
            .options(**(options or {})).load(path))


def read_topic_records(spark: SparkSession, path: str | None, fmt: str = "parquet",
                       options: dict | None = None) -> DataFrame:
    """The output topics' records. For Kafka, the options name the topics to subscribe to."""
    if fmt == "kafka":
        return _kafka_topics(spark.read, options or {})
    return read_table(spark, path, schemas.TOPIC_RECORD_SCHEMA, fmt, options)


def stream_topic_records(spark: SparkSession, path: str | None, options: dict | None = None,
                         fmt: str = "parquet") -> DataFrame:
    if fmt == "kafka":
        return _kafka_topics(spark.readStream, options or {})
    return (spark.readStream.format(fmt).schema(schemas.TOPIC_RECORD_SCHEMA)
            .options(**(options or {})).load(path))


def read_served_bars(spark: SparkSession, path: str, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """The stored 1-minute bar table with its text columns as stored."""
    return read_table(spark, path, schemas.SERVED_BAR_SCHEMA, fmt, options)


def read_feed_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FEED_RESPONSE_SCHEMA)


def read_feed_pollers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FEED_POLLER_SCHEMA)


def read_quote_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.QUOTE_LINE_SCHEMA)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files of payloads, one line per row, with the file each came from."""
    return (spark.read.text(path)
            .select(F.col("value"), F.input_file_name().alias("file_name")))


def stream_text_lines(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """A folder of payload text files as a stream; each new file is read once."""
    return (spark.readStream.options(**(options or {})).text(path)
            .select(F.col("value"), F.input_file_name().alias("file_name")))


def read_lines(spark: SparkSession, path: str, key: str = "") -> DataFrame:
    """Text files of payloads as quote records: one per line, empty lines skipped
    (white-space-only lines are kept), under a constant key, stamped with the read time."""
    return (read_text_lines(spark, path).where(F.col("value") != "")
            .select(F.lit(key).alias("key"), "value", F.current_timestamp().alias("record_ts"), "file_name"))
