"""Streaming jobs over files in a folder: results do not depend on batching or restarts."""

import glob
import os
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barforge.config import DAY, MINUTE
from barforge.operators import lateness
from barforge.operators.bars import format_bars
from barforge.operators.validate import dead_letter_rows
from barforge.plans import catalog
from barforge.plans.jobs import admitted_bars
from barforge.plans.quotes import normalized_quotes
from barforge.schemas import RECORD_SCHEMA
from barforge.streaming import bars as SB
from barforge.streaming import jobs as SJ
from barforge.streaming.pipeline import start_pipeline


def _stage(records, folder, n_files):
    records.repartitionByRange(n_files, "seq").sortWithinPartitions("seq").write.parquet(folder)
    files = sorted(glob.glob(os.path.join(folder, "part-*.parquet")))
    base = time.time() - 100
    for i, f in enumerate(files):
        os.utime(f, (base + i, base + i))
    return files


def _stream(spark, folder, per_trigger):
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("per_trigger", [1, 100])
@pytest.mark.parametrize("spec", [MINUTE, DAY], ids=["1m", "1d"])
def test_exact_stream_equals_batch(spark, odd_dir, scratch_dir, per_trigger, spec):
    records = catalog.quote_records(spark, odd_dir)
    _stage(records, f"{scratch_dir}/in", 6)
    q = SB.start_bar_stream(_stream(spark, f"{scratch_dir}/in", per_trigger), spec, f"{scratch_dir}/out",
                            f"{scratch_dir}/chk", late_path=f"{scratch_dir}/late", range_width=50)
    q.awaitTermination()
    got = SB.read_bar_output(spark, f"{scratch_dir}/out").drop("ingest_ts")
    want = format_bars(admitted_bars(records, normalized_quotes(records), spec), spec["label"]).drop("ingest_ts")
    assert _same(got, want)
    kept = glob.glob(f"{scratch_dir}/chk/bar_state/open/v=*")
    assert 1 <= len(kept) <= 2


@pytest.mark.parametrize("width", [10_000, 300, 20])
def test_a_batch_is_timed_without_a_join(spark, width):
    # made up: numbers far beyond 2^53, a third of the rows are copies of one of them
    quotes = spark.range(3000).select(
        (F.when(F.col("id") % 3 == 0, 5000).otherwise(F.col("id") * 7) + 223849267302150784).alias("seq"),
        *[F.lit("a").alias(c) for c in ("symbol", "source")], *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1).cast("long").alias("volume"), F.timestamp_millis(F.lit(5)).alias("record_ts"),
        F.when(F.col("id") % 3 == 0, 77_000).otherwise(F.col("id") * 7919 % 100_000 + 1).alias("event_time_ms"))
    bounds = SB.seq_bounds(quotes, width)
    assert (len(bounds) > 1) == (width < 3000)
    if bounds:  # the common number has a range to itself
        assert {223849267302155783, 223849267302155784} <= set(bounds)
    with SB.timed_quotes(quotes, bounds) as timed:
        assert "Join" not in timed._jdf.queryExecution().executedPlan().toString()
        assert _same(timed, lateness.with_stream_time(timed.drop("stream_time")).select(*timed.columns))


def test_restart_resumes_without_repeats(spark, odd_dir, scratch_dir):
    records = catalog.quote_records(spark, odd_dir)
    files = _stage(records, f"{scratch_dir}/staged", 6)
    live = f"{scratch_dir}/in"
    os.makedirs(live)
    for part in (files[:2], files[2:]):
        for f in part:
            shutil.copy2(f, live)
        SB.start_bar_stream(_stream(spark, live, 1), MINUTE, f"{scratch_dir}/out", f"{scratch_dir}/chk") \
            .awaitTermination()
    got = SB.read_bar_output(spark, f"{scratch_dir}/out").drop("ingest_ts")
    want = format_bars(admitted_bars(records, normalized_quotes(records), MINUTE), "1m").drop("ingest_ts")
    assert got.count() == got.dropDuplicates(["symbol", "window_start"]).count()
    assert _same(got, want)


def test_watermark_stream_emits_only_closed_windows(spark, odd_dir, scratch_dir):
    records = catalog.quote_records(spark, odd_dir)
    _stage(records, f"{scratch_dir}/in", 4)
    SJ.start_watermark_bar_stream(_stream(spark, f"{scratch_dir}/in", 1), f"{scratch_dir}/out",
                                  f"{scratch_dir}/chk").awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out")
    final = normalized_quotes(records).agg(
        F.max(F.when(F.col("event_time_ms") > 0, F.timestamp_millis("event_time_ms"))
              .otherwise(F.col("record_ts")))).first()[0]
    ends = [r.window_end for r in got.select(F.to_timestamp("window_end").alias("window_end")).collect()]
    assert ends and all(e.timestamp() + 60 <= final.timestamp() + 1e-6 for e in ends)
    assert got.count() == got.dropDuplicates(["symbol", "window_start"]).count()


def test_dead_letter_stream_keeps_keys(spark, odd_dir, scratch_dir):
    records = catalog.quote_records(spark, odd_dir)
    _stage(records, f"{scratch_dir}/in", 3)
    SJ.start_dead_letter_stream(_stream(spark, f"{scratch_dir}/in", 1), f"{scratch_dir}/out",
                                f"{scratch_dir}/chk").awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out").select("seq", "key", "raw", "reason")
    assert _same(got, dead_letter_rows(records).select("seq", "key", "raw", "reason"))


def test_loader_takes_late_records_once(spark, scratch_dir):
    # made up: one record sent days before the others, and one delivered again
    from barforge.schemas import TOPIC_RECORD_SCHEMA
    bar = '{"symbol":"A.US","window_start":"2025-06-02T10:00:00Z"}'
    loader = SJ.TopicLoader(f"{scratch_dir}/t")
    for batch, rows in enumerate([[(1, "2025-06-10")], [(2, "2025-06-02"), (1, "2025-06-10")], [(4, "2025-06-11")]]):
        frame = spark.createDataFrame([(s, t) for s, t in rows], "seq long, t string").select(
            "seq", F.lit("eod-agg-1m").alias("topic"), F.lit(0).alias("src_partition"), F.lit("A.US").alias("key"),
            F.lit(bar).alias("value"), F.to_timestamp("t").alias("record_ts"))
        assert set(frame.columns) == set(TOPIC_RECORD_SCHEMA.fieldNames())
        loader(frame, batch)
        loader(frame, batch)  # a retried batch
    assert sorted(r.seq for r in SJ.read_loaded_table(spark, f"{scratch_dir}/t", "eod_agg_1m").collect()) == [1, 2, 4]


def test_equal_offsets_of_different_topics_all_load(spark, scratch_dir):
    # made up: every topic and partition counts its offsets from 0
    bar = '{"symbol":"A.US","window_start":"2025-06-02T10:00:00Z","error":"e"}'
    rows = [(0, t, p, "k", bar) for t in ("eod-agg-1m", "eod-agg-daily", "eod-dlt") for p in (0, 1)]
    for i, row in enumerate(rows):
        batch = spark.createDataFrame([row], "seq long, topic string, src_partition int, key string, value string")
        for _ in range(2):  # each batch is retried, as after a restart
            SJ.TopicLoader(scratch_dir)(batch.withColumn("record_ts", F.current_timestamp()), i)
    for table in ("eod_agg_1m", "eod_agg_daily", "eod_dlt"):
        assert SJ.read_loaded_table(spark, scratch_dir, table).count() == 2


def test_pipeline_resumes_every_output(spark, odd_dir, scratch_dir, monkeypatch):
    records = catalog.quote_records(spark, odd_dir)
    _stage(records, f"{scratch_dir}/in", 2)
    take, calls = SB.ExactBarStream.take, []

    def stop_once(self, quotes, batch_id):
        calls.append((self.spec["label"], batch_id))
        if calls == [("1m", 0), ("1d", 0), ("1m", 1), ("1d", 1)]:
            raise RuntimeError("stopped after the minute bars of the second batch")
        take(self, quotes, batch_id)

    monkeypatch.setattr(SB.ExactBarStream, "take", stop_once)

    def run():
        queries = start_pipeline(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/chk",
                                 options={"maxFilesPerTrigger": 1})
        assert set(queries) == {"eod_agg_1m", "eod_agg_daily", "eod_dlt"} and len(set(queries.values())) == 1
        queries["eod_dlt"].awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    run()
    run()  # nothing new
    for table, spec in (("eod_agg_1m", MINUTE), ("eod_agg_daily", DAY)):
        got = SB.read_bar_output(spark, f"{scratch_dir}/out/{table}").drop("ingest_ts")
        want = format_bars(admitted_bars(records, normalized_quotes(records), spec), spec["label"]).drop("ingest_ts")
        assert _same(got, want)
    dead = spark.read.parquet(f"{scratch_dir}/out/eod_dlt").select("seq", "key", "raw", "reason")
    assert _same(dead, dead_letter_rows(records).select("seq", "key", "raw", "reason"))


def test_lines_of_split_files_keep_their_numbers(spark, scratch_dir):
    # made up: one file that several tasks read, and small ones; some lines are empty or blank
    files = {"big.txt": [f"line {i} " + "x" * (i % 90) if i % 7 else "" for i in range(3000)], "a.txt": ["", " ", "ü"], "b.txt": []}
    for name, lines in files.items():
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        with open(f"{scratch_dir}/in/{name}", "w") as out:
            out.write("".join(f"{line}\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(f"{scratch_dir}/in").rdd.getNumPartitions() > 5
        for _ in range(2):
            SJ.start_line_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/chk").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((os.path.basename(r.file_name), r.line_number, r.value) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert got == sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines) if line)
