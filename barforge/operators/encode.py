"""JSON encoding of quotes, bars and dead letters for the topics.

Bars and dead letters leave null fields out; quotes carry all of theirs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.schemas import BAR_FIELDS, QUOTE_FIELDS


def quote_json() -> Column:
    """The ten quote fields as one JSON object; the producer writes null fields too."""
    return F.to_json(F.struct(*[F.col(f) for f in QUOTE_FIELDS]), {"ignoreNullFields": "false"})


def encode_quotes(quotes: DataFrame, key: str = "") -> DataFrame:
    """Quote payloads: one JSON object with the ten quote fields, under a constant key."""
    return quotes.select(F.lit(key).alias("key"),
                         quote_json().alias("value"))


def encode_bar_json(formatted: DataFrame) -> DataFrame:
    """Bars as keyed records: the symbol as key, the fourteen bar fields as JSON value."""
    return formatted.select(F.col("symbol").alias("key"),
                            F.to_json(F.struct(*[F.col(f) for f in BAR_FIELDS])).alias("value"))


def encode_dead_letter_json(dead_letters: DataFrame) -> DataFrame:
    """Dead letters under their original record key, with raw, error and ingest_ts as JSON."""
    return dead_letters.select("seq", "key", F.to_json(F.struct("raw", "error", "ingest_ts")).alias("value"))
