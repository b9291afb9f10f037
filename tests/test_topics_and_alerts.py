"""Price alerts, publishing on topics, loading into a store, number tokens."""

import json

import pytest
from pyspark.sql import functions as F

from barforge.operators import alerts
from barforge.operators.bars import format_bars
from barforge.operators.decode import decode_quotes
from barforge.plans import catalog, stores
from barforge.plans.jobs import admitted_bars
from barforge.plans.quotes import normalized_quotes
from barforge.sources import read_topic_records, stream_quote_records
from barforge.sources.tables import broker_records
from barforge.streaming.alerts import start_alert_stream
from barforge.streaming.pipeline import start_publishing


def _expected_alerts(quotes, percent=5.0):
    last, out, seen = {}, [], set()
    for r in sorted(quotes, key=lambda r: r.seq):
        if r.seq in seen or not 0 < r.close < float("inf"):
            continue
        seen.add(r.seq)
        before = last.get(r.symbol)
        if before is not None and abs((r.close - before) / before * 100) >= percent:
            out.append((r.seq, r.symbol, before, r.close))
        last[r.symbol] = r.close
    return out


def _found(df):
    return sorted((r.seq, r.symbol, r.previous_close, r.close) for r in df.collect())


def test_alerts_look_back_over_ranges_and_carried_closes(spark):
    # made-up closes: a repeated row, values that are passed over, and gaps between ranges
    rows = [("A", 1, 100.0), ("A", 2, 105.0), ("A", 2, 105.0), ("A", 3, 0.0), ("A", 4, float("inf")), ("A", 25, 99.0),
            ("B", 7, 10.0), ("B", 8, 10.4), ("A", 26, 99.0), ("B", 300, 5.0), ("C", 5, -1.0)]
    quotes = spark.createDataFrame(rows, "symbol string, seq long, close double")
    closes = alerts.usable_closes(quotes)
    want = [(2, "A", 100.0, 105.0), (25, "A", 105.0, 99.0), (300, "B", 10.4, 5.0)]
    for width in (1, 10, 1_000_000):
        assert _found(alerts.price_alerts(closes, range_width=width)) == want
        early, late = closes.where("seq <= 2"), closes.where("seq >= 2")  # seq 2 is delivered again
        assert _found(alerts.price_alerts(late, alerts.last_closes(early), range_width=width)) == want[1:]
    assert _found(alerts.price_alerts(closes.limit(0))) == []


def test_alert_stream_equals_a_plain_loop(spark, odd_dir, scratch_dir):
    records = catalog.quote_records(spark, odd_dir)
    want = _expected_alerts(normalized_quotes(records).select("seq", "symbol", "close").collect())
    middle = records.approxQuantile("seq", [0.5], 0.0)[0]
    for part in (F.col("seq") <= middle, F.col("seq") > middle):  # the second run resumes the first
        records.where(part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        start_alert_stream(stream_quote_records(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out",
                           f"{scratch_dir}/chk").awaitTermination()
    assert want and _found(spark.read.parquet(f"{scratch_dir}/out")) == want


def test_published_topics_hold_bars_and_dead_letters(spark, odd_dir, scratch_dir):
    records = catalog.quote_records(spark, odd_dir)
    records.coalesce(1).write.parquet(f"{scratch_dir}/in")
    for _ in range(2):  # a restart without new records publishes nothing more
        for q in start_publishing(spark, f"{scratch_dir}/in", {"fmt": "json", "root": f"{scratch_dir}/topics"},
                                  f"{scratch_dir}/chk").values():
            q.awaitTermination()

    def topic(name):
        return [(r.key, json.loads(r.value)) for r in spark.read.schema("key string, value string").json(
            f"{scratch_dir}/topics/{name}").collect()]

    from barforge.config import DAY, MINUTE
    from barforge.operators.validate import dead_letter_rows
    for name, spec in (("eod-agg-1m", MINUTE), ("eod-agg-daily", DAY)):
        bars = format_bars(admitted_bars(records, normalized_quotes(records), spec), spec["label"]).collect()
        want = sorted((r.symbol, r.window_start, r["count"], r.close) for r in bars)
        assert sorted((k, v["window_start"], v["count"], float(v["close"])) for k, v in topic(name)) == want
    dead = sorted((str(r.key), str(r.raw)) for r in dead_letter_rows(records).collect())
    assert sorted((str(k), str(v.get("raw"))) for k, v in topic("eod-dlt")) == dead


def _broker_rows(records):
    return broker_records(records.select(
        "topic", F.col("src_partition").alias("partition"), F.col("seq").alias("offset"), F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"), F.col("record_ts").alias("timestamp")))


def test_marks_spare_reading_stored_keys(spark, scratch_dir, monkeypatch):
    # made up: one topic in two partitions, loaded in growing ranges of offsets
    bar = '{"symbol":"A.US","window_start":"2025-06-02T10:00:00Z"}'
    log = spark.range(40).selectExpr("id div 2 as seq", "'eod-agg-1m' as topic", "cast(id % 2 as int) as src_partition",
                                     "'A.US' as key", f"'{bar}' as value", "current_timestamp() as record_ts")
    asked = []
    keys = stores.StoreLoader._stored_keys
    monkeypatch.setattr(stores.StoreLoader, "_stored_keys",
                        lambda self, spark, table, ranges: asked.append(sorted(ranges)) or keys(self, spark, table, ranges))
    for where in ("seq < 5", "seq < 9", "seq between 9 and 12", "seq < 20", "seq < 20"):
        table = stores.load_store(log.where(where), scratch_dir, "parquet")["eod-agg-1m"]
    assert asked == [[(0, 0, 4), (1, 0, 4)]]  # only the first load, before there were marks
    assert spark.read.parquet(table).count() == 40
    stores.load_store(log.where("seq = 3"), scratch_dir, "parquet")
    assert asked[1:] == [[(0, 3, 3), (1, 3, 3)]] and spark.read.parquet(table).count() == 40


def test_number_tokens_keep_their_spelling(spark):
    payloads = ['{"symbol": 1.50, "date": 1e3, "time": 7}', '{"symbol": 2.0, "x": {"symbol": 2.00}, "symbol": 1.10}',
                '{"symbol": 1.50, "x": {"symbol": 1.5}}',
                '{"a{": ["}", {"symbol": 1.5, "y": [{}]}], "symbol": 1.50, "x": [[{"symbol": 1.500}]]} {"symbol": 1.5}']
    records = spark.createDataFrame(list(enumerate(payloads)), "seq long, value string")
    got = [(r.symbol, r.date, r.time) for r in decode_quotes(records).orderBy("seq").collect()]
    assert got == [("1.50", "1e3", "7"), ("1.10", None, None), ("1.50", None, None), ("1.50", None, None)]
