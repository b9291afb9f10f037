"""Reports over the feed and the stream: laws that must hold on the tables with odd rows."""

import json
import random

from pyspark.sql import functions as F

from barforge.operators import serving
from barforge.plans import catalog, jobs, reports
from barforge.schemas import QUOTE_FIELDS


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bars_by_day_keep_every_row(spark, odd_dir):
    stored, by_day = catalog.served_bars_1m(spark, odd_dir), reports.served_bars_by_day(spark, odd_dir)
    assert _same(by_day.drop("bar_date"), stored)
    assert _same(serving.latest_day_bars(by_day).drop("bar_date"), serving.latest_day_bars(stored))


def test_series_has_every_bar_once_and_no_gap(spark, odd_dir):
    rows = reports.gapless_minute_series(spark, odd_dir).orderBy("symbol", "minute").collect()
    assert rows and len({(r.symbol, r.minute) for r in rows}) == len(rows)
    for a, b in zip(rows, rows[1:]):
        if a.symbol == b.symbol and a.minute.date() == b.minute.date():
            assert (b.minute - a.minute).total_seconds() == 60
            assert not b.filled or (b.open, b.close, b["count"]) == (a.close, a.close, 0)


def test_outages_count_every_failure(spark, odd_dir):
    failures = reports.feed_outages(spark, odd_dir).agg(F.sum("failures")).first()[0]
    timed = jobs.feed_skipped(spark, odd_dir).join(catalog.feed_responses(spark, odd_dir).where(
        reports.instant_ms(F.col("fetched_at")).isNotNull()).select("response_id"), "response_id", "left_semi")
    assert failures == timed.count()


def test_outages_run_on_over_hours(spark):
    """Made-up fetches of two pollers, many at the same moment, against a plain loop."""
    rng = random.Random(4)
    rows = sorted((p, rng.randrange(0, 90_000, 600), i, rng.choice([None, "no_close", "empty", "empty"]))
                  for i, p in enumerate([1, 2] * 150))
    want, run = [], None
    for p, t, i, reason in rows + [(None, None, None, None)]:
        if run and (reason is None or p != run[0]):
            want.append((run[0], run[1], run[2], run[3], t if p == run[0] else None, run[4], sorted(run[5])))
            run = None
        if reason:
            run = run or [p, i, t, t, 0, set()]
            run[3], run[4] = t, run[4] + 1
            run[5].add(reason)
    fetches = spark.createDataFrame([(p, i, t, r) for p, t, i, r in rows], "poller_id long, response_id long, s long, reason string")
    got = reports.outages(fetches.select("poller_id", "response_id", "reason", F.timestamp_seconds("s").alias("t")))
    seconds = [F.unix_seconds(c).alias(c) for c in ("failed_from", "failed_until", "recovered_at")]
    got = got.select("poller_id", "first_response_id", *seconds, "failures", "reasons").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_causes_and_graces_agree_with_late_quotes(spark, odd_dir):
    late = jobs.late_quotes_1m(spark, odd_dir).count()
    assert reports.late_quote_causes(spark, odd_dir).agg(F.sum("late_quotes")).first()[0] == late
    rows = {(r.window_label, r.grace_minutes): r for r in reports.grace_tradeoff(spark, odd_dir).collect()}
    assert len(rows) == 2 * len(reports.GRACE_MINUTES)
    assert rows["1m", 1].late_quotes == late and rows["1d", 5].late_quotes == jobs.late_quotes_1d(spark, odd_dir).count()


def test_producers_write_whole_payloads(spark, odd_dir, scratch_dir):
    jobs.feed_poll_to_records(spark, odd_dir, target=f"{scratch_dir}/r", skipped_target=f"{scratch_dir}/s")
    values = [json.loads(r.value) for r in spark.read.parquet(f"{scratch_dir}/r").collect()]
    assert values and all(set(v) == set(QUOTE_FIELDS) for v in values)
    assert spark.read.parquet(f"{scratch_dir}/s").where("reason is null").count() == 0
    lines = jobs.lines_to_records(spark, odd_dir, target=f"{scratch_dir}/l")
    assert lines.count() == catalog.quote_lines(spark, odd_dir).where("value <> ''").count()
