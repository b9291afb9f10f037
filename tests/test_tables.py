"""Jobs that write tables: idempotent reruns, partition replacement, merges."""

from pyspark.sql import functions as F

from barforge import session
from barforge.plans import jobs, tables
from barforge.schemas import SERVED_BAR_SCHEMA


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_replaces_only_recomputed_dates(spark, sf_small, scratch_dir):
    target = f"{scratch_dir}/history"
    # an older date already in the table must survive the backfill
    old = spark.createDataFrame([("OLD.US", "2001-01-01 00:00:00")], "symbol string, ws string").select(
        "symbol", F.to_timestamp("ws").alias("window_start"),
        (F.to_timestamp("ws") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        F.lit(1.0).alias("open"), F.lit(1.0).alias("high"), F.lit(1.0).alias("low"), F.lit(1.0).alias("close"),
        F.lit(1).cast("long").alias("volume_sum"), F.lit(1).cast("long").alias("count"),
        F.lit("stooq").alias("source"), F.lit(0).cast("long").alias("first_event_time_ms"),
        F.lit(0).cast("long").alias("last_event_time_ms"))
    tables.backfill_bars(old, target)
    first = tables.backfill_minute_bars(spark, sf_small, target)
    assert _same(first.drop("bar_date"), jobs.minute_bars(spark, sf_small))
    first_rows = sorted(map(tuple, first.collect()), key=str)
    second = tables.backfill_minute_bars(spark, sf_small, target)
    assert sorted(map(tuple, second.collect()), key=str) == first_rows
    assert spark.read.parquet(target).where(F.col("symbol") == "OLD.US").count() == 1


def test_merge_bars_prefers_source(spark):
    def bar(sym, ws, close, ingest):
        return (sym, ws, ws, "1m", 1.0, 1.0, 1.0, close, 1, 1, None, 0, 0, ingest)
    target = spark.createDataFrame([bar("A", "t1", 1.0, "i0"), bar("B", "t1", 2.0, "i0")], SERVED_BAR_SCHEMA)
    source = spark.createDataFrame([bar("A", "t1", 9.0, "i1"), bar("C", "t1", 3.0, "i1")], SERVED_BAR_SCHEMA)
    merged = {r.symbol: r.close for r in tables.merge_bars(target, source).collect()}
    assert merged == {"A": 9.0, "B": 2.0, "C": 3.0}
    again = tables.merge_bars(tables.merge_bars(target, source), source)
    assert _same(again, tables.merge_bars(target, source))


def test_upsert_publishes_snapshots(spark, sf_small, scratch_dir):
    root = f"{scratch_dir}/bars"
    now = F.lit("2025-06-14 00:00:00").cast("timestamp")
    first = tables.upsert_minute_bars(spark, sf_small, root, now=now)
    keys = first.select("symbol", "window_start", "window_label")
    assert keys.count() == keys.distinct().count()
    second = tables.upsert_minute_bars(spark, sf_small, root, now=now)
    assert _same(first, second)
    # the stored bars, then one snapshot for each merge
    assert len([p for p in __import__("os").listdir(f"{root}/_pointers") if not p.startswith(".")]) == 3


def test_upsert_rewrites_only_the_days_it_touches(spark, scratch_dir):
    def bars(*rows):
        return spark.createDataFrame([(s, w, w, "1m", 1.0, 1.0, 1.0, c, 1, 1, None, 0, 0, "i") for s, w, c in rows], SERVED_BAR_SCHEMA)

    one, two, odd = "2025-06-02T10:00:00Z", "2025-06-03T10:00:00Z", "not a time"
    tables.publish_snapshot(spark, bars(("A", one, 1.0), ("A", two, 1.0), ("A", odd, 1.0)), scratch_dir)
    before, old = tables._day_folders(spark, scratch_dir), tables.read_snapshot(spark, scratch_dir)
    tables.upsert_bars(spark, scratch_dir, bars(("A", two, 2.0), ("B", two, 3.0), ("B", "2025-06-04T00:00:00Z", 4.0)))
    after = tables._day_folders(spark, scratch_dir)
    assert {d for d in after if before.get(d) == after[d]} == {"bar_date=2025-06-02", "bar_date=__HIVE_DEFAULT_PARTITION__"}
    got = sorted((r.symbol, r.window_start, r.close) for r in tables.read_snapshot(spark, scratch_dir).collect())
    assert got == [("A", one, 1.0), ("A", two, 2.0), ("A", odd, 1.0), ("B", two, 3.0), ("B", "2025-06-04T00:00:00Z", 4.0)]
    assert old.count() == 3 and {r.close for r in old.collect()} == {1.0}  # a reader of the old snapshot is not disturbed


def test_newest_snapshot_wins_whatever_the_clock(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/snapshots"
    assert tables.read_snapshot(spark, root) is None
    for n, clock in enumerate((2e9, 1e9, 1.5e9)):
        monkeypatch.setattr("time.time", lambda: clock)
        rows = [(f"S{n}", "t", "t", "1m", 1.0, 1.0, 1.0, 1.0, 1, 1, None, 0, 0, "i")]
        tables.publish_snapshot(spark, spark.createDataFrame(rows, SERVED_BAR_SCHEMA), root)
        assert tables.read_snapshot(spark, root).first().symbol == f"S{n}"


def test_loader_writes_three_tables(spark, sf_small, scratch_dir):
    paths = tables.load_tables(jobs.catalog.topic_records(spark, sf_small), f"{scratch_dir}/serving")
    assert set(p.rsplit("/", 1)[1] for p in paths.values()) == {"eod_agg_1m", "eod_agg_daily", "eod_dlt"}
    assert _same(spark.read.parquet(paths["eod-agg-daily"]), jobs.loaded_daily_bars(spark, sf_small))
    assert _same(spark.read.parquet(paths["eod-dlt"]), jobs.loaded_dead_letters(spark, sf_small))


def test_intermediate_tables_go_with_their_block(spark):
    rows = spark.range(3)
    before = session.land(spark, rows, "kept_before")
    with session.temporary_tables(spark):
        kept = session.land(spark, rows, "kept", keep=True)
        with session.temporary_tables(spark):
            inner = session.land(spark, rows, "inner")
            assert inner.count() == 3
        outer = session.land(spark, rows, "outer")
        assert outer.count() == 3
        gone = [df.inputFiles()[0] for df in (inner, outer)]
    for path in gone:
        fs, file = session.hadoop_fs(spark, path)
        assert not fs.exists(file)
    assert before.count() == kept.count() == 3
