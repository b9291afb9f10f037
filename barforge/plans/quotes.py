"""The shared front of every quote job: records -> validated -> normalized quotes."""

from pyspark.sql import Column, DataFrame, SparkSession

from barforge.operators.normalize import normalize_quotes
from barforge.operators.validate import valid_quotes
from barforge import session
from barforge.plans import catalog


def normalized_quotes(records: DataFrame, now: Column | None = None, with_origin: bool = False) -> DataFrame:
    """Valid quotes, normalized, with event time; `now` defaults to each record's send time."""
    return normalize_quotes(valid_quotes(records), now=now, with_origin=with_origin)


def load_normalized(spark: SparkSession, tables_dir: str, with_origin: bool = False):
    """(raw records, normalized quotes) of a folder's quote topic table."""
    records = catalog.quote_records(spark, tables_dir)
    return records, normalized_quotes(records, with_origin=with_origin)


def landed_normalized(spark: SparkSession, tables_dir: str, with_origin: bool = False):
    """(raw records, normalized quotes landed as a table) for jobs that read them more than once."""
    records, quotes = load_normalized(spark, tables_dir, with_origin)
    return records, session.land(spark, quotes, "normalized_quotes")
