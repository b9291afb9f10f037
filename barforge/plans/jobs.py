"""Batch jobs over a folder of tables. Each takes (spark, tables_dir, ...) and
returns a DataFrame; jobs that write tables also take the target folder."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import config, session
from barforge.functions.numbers import pct_change
from barforge.functions.text import is_blank
from barforge.functions.times import day_of, parse_iso_instant
from barforge.operators import bars as B
from barforge.operators import encode, feed, lateness, loader, monitoring, serving
from barforge.operators.clock import window_clock as _window_clock
from barforge.operators.clock import window_ts
from barforge.operators.normalize import normalize_quotes, quote_event_time as _quote_event_time
from barforge.operators.validate import dead_letter_rows as _dead_letter_rows
from barforge.operators.validate import valid_quotes as _valid_quotes
from barforge.operators.validate import validate_quotes as _validate_quotes
from barforge.operators.validate import with_validation
from barforge.plans import catalog
from barforge.plans.quotes import landed_normalized, load_normalized
from barforge.schemas import QUOTE_FIELDS

MINUTE, DAY = config.MINUTE, config.DAY


# ---- records, decoding, validation, normalization -------------------------------------------

def read_quote_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.quote_records(spark, tables_dir)


def decode_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barforge.operators.decode import decode_quotes as run
    return run(catalog.quote_records(spark, tables_dir))


def validate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _validate_quotes(catalog.quote_records(spark, tables_dir))


def valid_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_quotes(catalog.quote_records(spark, tables_dir))


def dead_letter_rows(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    return _dead_letter_rows(catalog.quote_records(spark, tables_dir), now).drop("key")


def normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_normalized(spark, tables_dir)[1]


def quote_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quote_event_time(_valid_quotes(catalog.quote_records(spark, tables_dir)))


def window_clock(spark: SparkSession, tables_dir: str, basis: str = "event") -> DataFrame:
    return _window_clock(normalized(spark, tables_dir), basis)


def validate_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation outcome of each published text line (empty lines are not published)."""
    lines = catalog.quote_lines(spark, tables_dir).where(F.col("value") != "")
    return with_validation(lines).select("line_id", "reason")


# ---- bars -------------------------------------------------------------------------------------

def minute_bars(spark: SparkSession, tables_dir: str, basis: str = "event") -> DataFrame:
    return B.minute_bars(normalized(spark, tables_dir), basis)


def daily_bars(spark: SparkSession, tables_dir: str, basis: str = "event") -> DataFrame:
    return B.daily_bars(normalized(spark, tables_dir), basis)


def minute_bars_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minute_bars(spark, tables_dir, "record")


def daily_bars_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_bars(spark, tables_dir, "record")


def _late(spark, tables_dir, spec):
    _, quotes = landed_normalized(spark, tables_dir)
    return lateness.late_quotes(quotes, spec)


def late_quotes_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _late(spark, tables_dir, MINUTE)


def late_quotes_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _late(spark, tables_dir, DAY)


def _closed(spark, tables_dir, spec):
    # the greatest window time is one more aggregate of each bar, so only the bars are kept, not the quotes
    rows = session.land(spark, B.ohlcv(
        normalized(spark, tables_dir).withColumn("window_ts", window_ts("event")), spec["size_ms"],
        last_window_ts=F.max("window_ts")), f"bars_{spec['label']}")
    return B.closed_bars(rows, rows.agg(F.max("last_window_ts")).scalar(), spec["grace_ms"]).drop("last_window_ts")


def closed_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _closed(spark, tables_dir, MINUTE)


def closed_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _closed(spark, tables_dir, DAY)


def admitted_bars(records: DataFrame, quotes: DataFrame, spec: dict, basis: str = "event") -> DataFrame:
    """Bars as the stream emits them: late rows dropped, closed windows only.

    `quotes` is read several times (prefix scan, marking, final stream time); pass landed quotes (`landed_normalized`) so the payloads are decoded once.
    """
    marked = lateness.mark_late(quotes, (spec,), basis)
    kept = marked.where(~F.col(f"late_{spec['label']}"))
    bar_rows = B.ohlcv(kept, spec["size_ms"])
    return B.closed_bars(bar_rows, B.final_stream_time(quotes, basis), spec["grace_ms"])


def admitted_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, quotes = landed_normalized(spark, tables_dir)
    return admitted_bars(records, quotes, MINUTE)


def admitted_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, quotes = landed_normalized(spark, tables_dir)
    return admitted_bars(records, quotes, DAY)


def format_bar_rows(spark: SparkSession, tables_dir: str, label: str = "1m",
                    now: Column | None = None) -> DataFrame:
    quotes = normalized(spark, tables_dir)
    spec = MINUTE if label == "1m" else DAY
    return B.format_bars(B.bars(quotes, spec), spec["label"], now)


def encode_bar_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.encode_bar_json(format_bar_rows(spark, tables_dir))


def encode_dead_letter_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.encode_dead_letter_json(_dead_letter_rows(catalog.quote_records(spark, tables_dir)))


def top_movers_of_bars(bar_rows: DataFrame, k: int = serving.TOP_K) -> DataFrame:
    """Top movers of computed bars (one row per symbol and window) on their latest day."""
    latest = bar_rows.agg(day_of(F.max("window_start"))).scalar()
    day_rows = bar_rows.where(day_of(F.col("window_start")) == latest)
    per = day_rows.groupBy("symbol").agg(F.min_by("open", "window_start").alias("o"),
                                         F.max_by("close", "window_start").alias("c"))
    return (per.select("symbol", pct_change(F.col("o"), F.col("c")).alias("pct_change"))
            .orderBy(F.desc_nulls_last("pct_change"), F.asc("symbol")).limit(k))


def records_to_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records to 1-minute bars to the latest day's top movers.

    The bars are landed once: the latest day and the day's rows both read them,
    and the bar table is far smaller than the records it comes from.
    """
    bar_rows = session.land(spark, B.minute_bars(normalized(spark, tables_dir)), "minute_bars")
    return top_movers_of_bars(bar_rows)


# ---- quality and monitoring -------------------------------------------------------------------

def repeated_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.repeated_polls(normalized(spark, tables_dir))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.dead_letter_summary(with_validation(catalog.quote_records(spark, tables_dir)))


def quote_quality_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quotes = landed_normalized(spark, tables_dir, with_origin=True)
    marked = lateness.mark_late(quotes, (MINUTE, DAY))
    return monitoring.quote_quality_by_symbol(marked)


def window_shift_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.window_shift_quotes(normalized(spark, tables_dir))


def bars_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, quotes = landed_normalized(spark, tables_dir)
    recomputed = admitted_bars(records, quotes, MINUTE)
    stored = serving.dedup_served_bars(catalog.served_bars_1m(spark, tables_dir))
    return monitoring.bars_reconciliation(recomputed, stored)


def approx_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_symbols_per_day(normalized(spark, tables_dir))


# ---- stored bars and the dashboard ------------------------------------------------------------

def _stored(spark, tables_dir):
    return catalog.served_bars_1m(spark, tables_dir)


def served_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.served_bars(_stored(spark, tables_dir))


def latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.latest_day(_stored(spark, tables_dir))


def latest_day_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.latest_day_bars(_stored(spark, tables_dir))


def _default_symbol(stored: DataFrame) -> Column:
    """The symbol picker's first entry, as the dashboard preselects it."""
    return stored.agg(F.min("symbol")).scalar()


def close_series(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    stored = _stored(spark, tables_dir)
    if symbol is not None:
        return serving.close_series(stored, symbol)
    return serving.series_where(stored, F.col("symbol") == _default_symbol(stored), "close")


def volume_series(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    stored = _stored(spark, tables_dir)
    if symbol is not None:
        return serving.volume_series(stored, symbol)
    return serving.series_where(stored, F.col("symbol") == _default_symbol(stored), "volume_sum")


def top_volumes(spark: SparkSession, tables_dir: str, k: int = serving.TOP_K) -> DataFrame:
    return serving.top_volumes(_stored(spark, tables_dir), k)


def top_movers(spark: SparkSession, tables_dir: str, k: int = serving.TOP_K) -> DataFrame:
    return serving.top_movers(_stored(spark, tables_dir), k)


def symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.symbols(_stored(spark, tables_dir))


def top_volumes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.top_volumes_by_day(_stored(spark, tables_dir))


def top_movers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.top_movers_by_day(_stored(spark, tables_dir))


def dedup_served_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.dedup_served_bars(_stored(spark, tables_dir))


def served_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.served_daily_rollup(_stored(spark, tables_dir))


# ---- loader -----------------------------------------------------------------------------------

def loaded_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loader.loaded_daily_bars(catalog.topic_records(spark, tables_dir))


def loaded_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loader.loaded_dead_letters(catalog.topic_records(spark, tables_dir))


# ---- feed -------------------------------------------------------------------------------------

def feed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_cells(catalog.feed_responses(spark, tables_dir))


def feed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_quotes(catalog.feed_responses(spark, tables_dir))


def feed_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_skipped(catalog.feed_responses(spark, tables_dir))


def poller_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.poller_symbols(catalog.feed_pollers(spark, tables_dir))


def feed_urls(spark: SparkSession, tables_dir: str,
              default_template: str = config.DEFAULT_URL_TEMPLATE) -> DataFrame:
    return feed.feed_urls(catalog.feed_pollers(spark, tables_dir), default_template).drop("symbol")


def fetch_feed(spark: SparkSession, tables_dir: str, timeout_s: float = config.FETCH_TIMEOUT_S) -> DataFrame:
    urls = feed.feed_urls(catalog.feed_pollers(spark, tables_dir))
    return feed.fetch_feed(urls, timeout_s, partitions=spark.sparkContext.defaultParallelism)


FEED_NOW = datetime.datetime(2025, 6, 14, tzinfo=datetime.timezone.utc)


def feed_to_minute_bars(spark: SparkSession, tables_dir: str,
                        now: datetime.datetime = FEED_NOW) -> DataFrame:
    """Fetched responses to 1-minute bars in one batch job.

    Arrival order is the fetch instant, then response_id (a missing fetch time first).
    """
    quotes = feed.feed_quotes(catalog.feed_responses(spark, tables_dir))
    valid = quotes.where(~is_blank(F.col("symbol")) & ~is_blank(F.col("date")) & ~is_blank(F.col("time"))
                         & (F.col("volume") >= 0))
    fetched_us = F.coalesce(F.unix_micros(parse_iso_instant(F.col("fetched_at"))),
                            F.lit(-(2 ** 63)).cast("long"))
    clock = F.lit(now).cast("timestamp")
    norm = (normalize_quotes(valid.withColumn("record_ts", clock)
                             .withColumn("seq", F.col("response_id")).withColumn("src_partition", F.lit(0)),
                             now=clock)
            .withColumn("_arrival", F.struct(fetched_us.alias("t"), F.col("seq").alias("id")))
            .withColumn("window_ts", F.timestamp_millis(F.col("event_time_ms"))))
    return B.ohlcv(norm, MINUTE["size_ms"], order_by="_arrival")


def feed_poll_to_records(spark: SparkSession, tables_dir: str, key: str = "", target: str | None = None,
                         skipped_target: str | None = None) -> DataFrame:
    """Write a quote record for every usable response; returns the target's records.

    Responses without a quote are logged with their reason in `skipped_target`. Targets
    default to new folders under the cluster's shared folder.
    """
    responses = catalog.feed_responses(spark, tables_dir)
    records = feed.feed_quotes(responses).select(
        "response_id", F.lit(key).alias("key"), encode.quote_json().alias("value"),
        F.current_timestamp().alias("record_ts"))
    feed.feed_skipped(responses).write.mode("append").parquet(
        skipped_target or session.work_dir(spark, "feed_skipped"))
    return _published(spark, records, target or session.work_dir(spark, "feed_records"))


def _published(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    records.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def lines_to_records(spark: SparkSession, tables_dir: str, key: str = "",
                     target: str | None = None) -> DataFrame:
    """Write one record per non-empty line, unchanged, under a constant key; returns the target's records."""
    lines = catalog.quote_lines(spark, tables_dir).where(F.col("value") != "")
    records = lines.select("line_id", F.lit(key).alias("key"), "value",
                           F.current_timestamp().alias("record_ts"))
    return _published(spark, records, target or session.work_dir(spark, "line_records"))


def approx_top_volumes(spark: SparkSession, tables_dir: str, k: int = 10, capacity: int = 1000) -> DataFrame:
    return monitoring.approx_top_volumes(normalized(spark, tables_dir), k, capacity)


def dead_letter_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.dead_letter_rates(with_validation(catalog.quote_records(spark, tables_dir)))
