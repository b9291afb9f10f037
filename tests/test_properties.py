"""Properties over generated arrivals: the bucketed stream-time scan agrees with a
sequential scan whatever the bucket size and row placement, and bars conserve
rows and volume."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barforge.config import DAY, MINUTE
from barforge.operators import bars as B
from barforge.operators import lateness
from barforge.plans.quotes import normalized_quotes
from barforge.schemas import RECORD_SCHEMA
from tests import model

T0 = dt.datetime(2024, 1, 2, 23, 50, 0)

arrival = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(min_value=-900, max_value=900),
                    st.integers(min_value=1, max_value=50), st.integers(min_value=0, max_value=3))


def _records(spark, arrivals):
    rows, seq = [], 0
    for sym, t, price, copies in arrivals:
        seq += 1
        at = T0 + dt.timedelta(seconds=t)
        payload = json.dumps({"symbol": sym, "date": at.strftime("%Y-%m-%d"), "time": at.strftime("%H:%M:%S"),
                              "open": price, "high": price + 1, "low": price - 1, "close": price,
                              "volume": price * 10})
        # identical redeliveries share a seq
        for _ in range(1 + (copies == 3)):
            rows.append((seq, seq % 3, "", payload, at))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(arrivals=st.lists(arrival, min_size=1, max_size=40), bucket=st.integers(min_value=1, max_value=7))
def test_bucketed_scan_matches_sequential(spark, arrivals, bucket):
    records = _records(spark, arrivals)
    quotes = normalized_quotes(records).repartition(4)
    rows = [r.asDict() for r in records.collect()]
    want_quotes = model.normalized(rows)
    for spec in (MINUTE, DAY):
        got = sorted((r.seq, r.symbol, model.ts_micros(r.window_start), model.ts_micros(r.stream_time))
                     for r in lateness.late_quotes(quotes, spec, range_width=bucket).collect())
        assert got == sorted(model.late_rows(want_quotes, spec["size_ms"]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(arrivals=st.lists(arrival, min_size=1, max_size=40))
def test_bars_conserve_rows_and_volume(spark, arrivals):
    quotes = normalized_quotes(_records(spark, arrivals))
    totals = quotes.agg(F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v")).first()
    for spec in (MINUTE, DAY):
        for basis in ("event", "record"):
            b = B.bars(quotes, spec, basis).agg(F.sum("count").alias("n"), F.sum("volume_sum").alias("v")).first()
            assert (b.n, b.v) == (totals.n, totals.v)
