"""Declared schemas. Every reader applies one of these; nothing is inferred."""

from pyspark.sql import types as T

# Raw record of the input topic: producer key and payload, send time, arrival order.
RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
])

# Raw records whose producers stamp the poller that sent them.
POLLER_RECORD_SCHEMA = T.StructType([*RECORD_SCHEMA, T.StructField("poller_id", T.LongType())])

# Records of the three output topics as a loader reads them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
])

# The ten fields of a quote payload, in wire order.
STRING_QUOTE_FIELDS = ("symbol", "date", "time", "source", "fetched_at")
PRICE_FIELDS = ("open", "high", "low", "close")
QUOTE_FIELDS = ("symbol", "date", "time", "open", "high", "low", "close",
                "volume", "source", "fetched_at")

QUOTE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
])

# Bar as written to the bar topics and tables (text window bounds).
BAR_FIELDS = ("symbol", "window_start", "window_end", "window_label", "open", "high",
              "low", "close", "volume_sum", "count", "source",
              "first_event_time_ms", "last_event_time_ms", "ingest_ts")

SERVED_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("window_label", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume_sum", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("first_event_time_ms", T.LongType()),
    T.StructField("last_event_time_ms", T.LongType()),
    T.StructField("ingest_ts", T.StringType()),
])

# Bar columns as computed (typed window bounds), before formatting.
BAR_COLUMNS = ("symbol", "window_start", "window_end", "open", "high", "low", "close",
               "volume_sum", "count", "source", "first_event_time_ms", "last_event_time_ms")

DEAD_LETTER_FIELDS = ("raw", "error", "ingest_ts")

FEED_POLLER_SCHEMA = T.StructType([
    T.StructField("poller_id", T.LongType()),
    T.StructField("symbols", T.StringType()),
    T.StructField("url_template", T.StringType()),
    T.StructField("poll_interval_ms", T.IntegerType()),
    T.StructField("topic", T.StringType()),
])

FEED_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("poller_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
])

QUOTE_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])
