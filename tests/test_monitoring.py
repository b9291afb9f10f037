"""Approximate and quality views against exact computations."""

from pyspark.sql import functions as F

from barforge.operators import monitoring
from barforge.plans import catalog, jobs
from barforge.plans.quotes import normalized_quotes


def test_approx_top_volumes_bounds(spark, sf_small):
    quotes = normalized_quotes(catalog.quote_records(spark, sf_small))
    exact = {r.symbol: r.v for r in quotes.groupBy("symbol").agg(F.sum(F.col("volume").cast("double")).alias("v"))
             .collect()}
    # a small capacity forces the summary to drop counters
    for capacity in (12, 1000):
        got = monitoring.approx_top_volumes(quotes.repartition(3), k=10, capacity=capacity).collect()
        assert 0 < len(got) <= 10
        for r in got:
            slack = 1e-9 * abs(exact[r.symbol]) + 2
            assert r.est_volume <= exact[r.symbol] + slack
            assert exact[r.symbol] <= r.est_volume + r.max_error + slack
        if capacity == 1000:
            top = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
            assert [r.symbol for r in got] == [s for s, _ in top]
            assert all(r.max_error == 0 for r in got)


def test_approx_top_volumes_may_pass_64_bits(spark):
    quotes = spark.createDataFrame([("A", 2 ** 62)] * 5 + [("B", 7)], "symbol string, volume long")
    got = monitoring.approx_top_volumes(quotes, k=2).collect()
    assert [(r.symbol, r.est_volume, r.max_error) for r in got] == [("A", 5.0 * 2 ** 62, 0.0), ("B", 7.0, 0.0)]


def test_approx_symbols_per_day_close_to_exact(spark, sf_small):
    from barforge.functions.times import day_of
    from barforge.operators.clock import window_ts
    quotes = normalized_quotes(catalog.quote_records(spark, sf_small))
    exact = {r.day: r.n for r in quotes.withColumn("day", day_of(window_ts("event")))
             .groupBy("day").agg(F.count_distinct("symbol").alias("n")).collect()}
    got = {r.day: r.symbols for r in monitoring.approx_symbols_per_day(quotes).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_dead_letter_summary_counts(spark, sf_small):
    from barforge.operators.validate import validate_quotes
    records = catalog.quote_records(spark, sf_small)
    rejected = validate_quotes(records).where(F.col("reason").isNotNull()).count()
    total = jobs.dead_letter_summary(spark, sf_small).agg(F.sum("records")).first()[0]
    assert total == rejected


def test_window_shift_sign(spark, sf_small):
    for r in jobs.window_shift_quotes(spark, sf_small).collect():
        minutes = (r.record_window - r.event_window).total_seconds() / 60
        assert r.shift_minutes == minutes and minutes != 0


def test_dead_letter_rates_add_up(spark, sf_small):
    from barforge.operators.validate import REASONS, validate_quotes
    rates = jobs.dead_letter_rates(spark, sf_small).collect()
    records = catalog.quote_records(spark, sf_small)
    assert sum(r.records for r in rates) == records.count()
    for r in rates:
        assert r.accepted + r.rejected == r.records
        assert sum(r[x] for x in REASONS) == r.rejected
    by_reason = {x: sum(r[x] for r in rates) for x in REASONS}
    want = {x: 0 for x in REASONS}
    for row in validate_quotes(records).where(F.col("reason").isNotNull()).collect():
        want[row.reason] += 1
    assert by_reason == want
