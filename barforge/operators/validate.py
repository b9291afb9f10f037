"""Validation of decoded quotes, routing to valid quotes or dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge import schemas
from barforge.functions.text import is_blank
from barforge.functions.times import format_iso_micros
from barforge.operators.decode import materialize, with_decoded_payload

# Reasons in the order they are checked; the first that applies wins.
REASONS = ("empty_payload", "parse_error", "null_quote", "missing_symbol",
           "missing_datetime", "invalid_ohlc", "invalid_volume")

PARSE_ERROR_DETAIL = "payload is not a quote object with typed fields"


def _reason(value: Column) -> Column:
    c = F.col
    any_nan = F.isnan(c("open")) | F.isnan(c("high")) | F.isnan(c("low")) | F.isnan(c("close"))
    return (F.when(is_blank(value), F.lit("empty_payload"))
            .when(c("null_literal"), F.lit("null_quote"))
            .when(~c("decoded"), F.lit("parse_error"))
            .when(is_blank(c("symbol")), F.lit("missing_symbol"))
            .when(is_blank(c("date")) | is_blank(c("time")), F.lit("missing_datetime"))
            .when(any_nan, F.lit("invalid_ohlc"))
            .when(c("volume") < 0, F.lit("invalid_volume")))


def with_validation(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode each record and add `reason`: the first failed rule, or null when valid."""
    return judge(with_decoded_payload(records, value_col), value_col)


def judge(decoded: DataFrame, value_col: str = "value") -> DataFrame:
    """Add `reason` to records whose payload is decoded."""
    return materialize(decoded, {"reason": _reason(F.col(value_col))})


def validate_quotes(records: DataFrame) -> DataFrame:
    """seq, value and reason for every record."""
    return with_validation(records).select("seq", "value", "reason")


def valid_quotes(records: DataFrame) -> DataFrame:
    """Records that pass validation, unwrapped into typed (not yet normalized) quotes."""
    v = with_validation(records)
    return v.where(F.col("reason").isNull()).select(
        "seq", "src_partition", "record_ts",
        *schemas.QUOTE_FIELDS)


def error_text(reason: Column) -> Column:
    """Dead-letter error text: the reason, with a detail after parse errors."""
    return F.when(reason == "parse_error", F.concat(F.lit("parse_error: "), F.lit(PARSE_ERROR_DETAIL))) \
        .otherwise(reason)


def dead_letter_rows(records: DataFrame, now: Column | None = None) -> DataFrame:
    """One dead letter per failing record: raw payload, reason, error text and ingest time.

    `now` defaults to the processing time.
    """
    now = F.current_timestamp() if now is None else now
    v = with_validation(records)
    return v.where(F.col("reason").isNotNull()).select(
        "seq", F.col("key"), F.col("value").alias("raw"), "reason",
        error_text(F.col("reason")).alias("error"),
        format_iso_micros(now).alias("ingest_ts"))


def split_valid(records: DataFrame):
    """(valid quotes, dead letters) from one validation pass; each record goes to exactly one."""
    return split_judged(with_validation(records))


def split_judged(v: DataFrame):
    """(valid quotes, dead letters) of records that `with_validation` has judged."""
    valid = v.where(F.col("reason").isNull()).select(
        "seq", "src_partition", "record_ts", *schemas.QUOTE_FIELDS)
    dead = v.where(F.col("reason").isNotNull()).select(
        "seq", "key", F.col("value").alias("raw"), "reason", error_text(F.col("reason")).alias("error"),
        format_iso_micros(F.current_timestamp()).alias("ingest_ts"))
    return valid, dead
