"""Where a job finds its tables: one Parquet table per name inside a folder."""

from pyspark.sql import SparkSession

from barforge import schemas, session, sources


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def quote_records(spark: SparkSession, tables_dir: str):
    return session.spread(sources.read_quote_records(spark, table_path(tables_dir, "quote_records")))


def poller_records(spark: SparkSession, tables_dir: str):
    return session.spread(sources.read_table(spark, table_path(tables_dir, "poller_records"), schemas.POLLER_RECORD_SCHEMA))


def topic_records(spark: SparkSession, tables_dir: str):
    return sources.read_topic_records(spark, table_path(tables_dir, "topic_records"))


def served_bars_1m(spark: SparkSession, tables_dir: str):
    return sources.read_served_bars(spark, table_path(tables_dir, "served_bars_1m"))


def feed_responses(spark: SparkSession, tables_dir: str):
    return sources.read_feed_responses(spark, table_path(tables_dir, "feed_responses"))


def feed_pollers(spark: SparkSession, tables_dir: str):
    return sources.read_feed_pollers(spark, table_path(tables_dir, "feed_pollers"))


def quote_lines(spark: SparkSession, tables_dir: str):
    return sources.read_quote_lines(spark, table_path(tables_dir, "quote_lines"))
