"""Exact round trips through the topic encodings, and the text-line reader."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from barforge.operators import encode, feed
from barforge.operators.decode import decode_quotes
from barforge.operators.validate import dead_letter_rows
from barforge.plans import catalog
from barforge.sources import read_lines


def _as_topic(records, topic):
    w = Window.orderBy("key", "value")
    return records.select((F.row_number().over(w)).cast("long").alias("seq"), F.lit(topic).alias("topic"),
                          F.lit(0).alias("src_partition"), "key", "value",
                          F.current_timestamp().alias("record_ts"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_quote_json_round_trip(spark, odd_dir):
    quotes = feed.feed_quotes(catalog.feed_responses(spark, odd_dir))
    payloads = quotes.select(F.col("response_id").alias("seq"),
                             F.to_json(F.struct(*[c for c in quotes.columns if c != "response_id"])).alias("value"))
    decoded = decode_quotes(payloads)
    assert _same(decoded, quotes.withColumnRenamed("response_id", "seq"))


def test_read_lines_skips_only_empty_lines(spark, scratch_dir):
    # made-up payload lines for the test
    lines = ['{"symbol":"a.us","date":"2024-01-02","time":"10:00"}', "", "   ", "ping (1/5)", ""]
    with open(os.path.join(scratch_dir, "drop-0001.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = read_lines(spark, scratch_dir, key="poller-1").collect()
    assert sorted(r.value for r in got) == sorted(l for l in lines if l != "")
    assert {r.key for r in got} == {"poller-1"}


def test_split_valid_routes_each_record_once(spark, odd_dir):
    from barforge.operators.validate import split_valid, valid_quotes
    records = catalog.quote_records(spark, odd_dir)
    valid, dead = split_valid(records)
    assert valid.count() + dead.count() == records.count()
    assert _same(valid, valid_quotes(records))
    assert _same(dead.select("seq", "raw", "reason"), dead_letter_rows(records).select("seq", "raw", "reason"))


def test_encoded_quotes_decode_back(spark, odd_dir):
    quotes = feed.feed_quotes(catalog.feed_responses(spark, odd_dir))
    encoded = encode.encode_quotes(quotes, key="poller-1")
    assert {r.key for r in encoded.select("key").distinct().collect()} == {"poller-1"}
    payloads = encoded.withColumn("seq", F.lit(1).cast("long"))
    decoded = decode_quotes(payloads).drop("seq")
    assert _same(decoded, quotes.drop("response_id"))
