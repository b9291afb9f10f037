"""Small hand-built cases for decoding, event time, lateness and the dashboard queries."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barforge.config import DAY, MINUTE
from barforge.operators import lateness, serving
from barforge.operators.bars import closed_bars, final_stream_time, ohlcv
from barforge.operators.clock import window_ts
from barforge.operators.decode import decode_quotes
from barforge.operators.normalize import normalize_quotes
from barforge.operators.validate import validate_quotes, valid_quotes
from barforge.plans.jobs import admitted_bars
from barforge.plans.quotes import normalized_quotes
from barforge.schemas import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 2, 10, 0, 0)
AT = '"symbol":"a","date":"2024-01-02","time":"10:00:05"'

# payload -> expected validation outcome (None = valid)
CASES = [
    ("{%s,\"open\":1.5,\"volume\":2}" % AT, None),
    ("{%s,\"open\":null}" % AT, None),
    ("{%s,\"open\":\"1.5\",\"volume\":\"2\"}" % AT, None),
    ("{%s,\"volume\":2.9}" % AT, None),
    ("{%s,\"open\":-1,\"high\":1,\"low\":9}" % AT, None),
    ("{%s,\"open\":\"Infinity\"}" % AT, None),
    ("{%s,\"extra\":[1]}" % AT, None),
    ("{%s,\"symbol\":\"b\"}" % AT, None),
    ("{%s} (1/5)" % AT, None),
    ('{"symbol":12,"date":"x","time":"y"}', None),
    ("hello", "parse_error"),
    ("ping (1/5)", "parse_error"),
    ("{%s" % AT, "parse_error"),
    ("[{%s}]" % AT, "parse_error"),
    ("42", "parse_error"),
    ("{'symbol':'a'}", "parse_error"),
    ("{%s,\"open\":NaN}" % AT, "parse_error"),
    ("{%s,\"open\":true}" % AT, "parse_error"),
    ("{%s,\"open\":\"abc\"}" % AT, "parse_error"),
    ("{%s,\"volume\":\"2.9\"}" % AT, "parse_error"),
    ('{"symbol":{"x":1}}', "parse_error"),
    ("null", "null_quote"),
    ("null (2/5)", "null_quote"),
    ("{}", "missing_symbol"),
    ('{"Symbol":"a"}', "missing_symbol"),
    ('{"symbol":"\\t","volume":-1}', "missing_symbol"),
    ('{"symbol":"a","date":"2024-01-02"}', "missing_datetime"),
    ("{%s,\"close\":\"NaN\",\"volume\":-1}" % AT, "invalid_ohlc"),
    ("{%s,\"volume\":-1}" % AT, "invalid_volume"),
    ("", "empty_payload"),
    (" \t\n", "empty_payload"),
    (None, "empty_payload"),
]


def _records(spark, values, ts=T0):
    rows = [(i + 1, 0, "", v, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_validation_cases(spark):
    got = {r.seq: r.reason for r in validate_quotes(_records(spark, [v for v, _ in CASES])).collect()}
    assert [got[i + 1] for i in range(len(CASES))] == [w for _, w in CASES]


def test_decoded_values(spark):
    values = ["{%s,\"open\":\"1.5\",\"volume\":\"2\"}" % AT, "{%s,\"volume\":2.9}" % AT,
              "{%s,\"volume\":-2.9}" % AT, '{"symbol":12,"date":"x","time":"y"}',
              "{%s,\"symbol\":\"b\"}" % AT, "{%s,\"open\":null}" % AT]
    got = {r.seq: r for r in decode_quotes(_records(spark, values)).collect()}
    assert (got[1].open, got[1].volume, got[1].high) == (1.5, 2, 0.0)
    assert got[2].volume == 2 and got[3].volume == -2
    assert got[4].symbol == "12" and got[4].date == "x"
    assert got[5].symbol == "b"
    assert got[6].open == 0.0 and got[6].source is None


EVENT_TIME = [
    ("2024-01-02", "10:00:05", "2024-01-02T11:00:00Z", 1704189605000, "quote"),
    ("2024-01-02", "10:00", None, 1704189600000, "quote"),
    ("2024-01-02", "10:00:05.123999", None, 1704189605123, "quote"),
    ("2024-02-30", "10:00:05", "2024-01-02T11:00:00Z", 1704193200000, "fetched_at"),
    ("2024-1-2", "10:00:05", "2024-01-02T13:00:00+02:00", 1704193200000, "fetched_at"),
    ("2024-01-02", "24:00:00", "2024-01-02T11:00:00", None, "clock"),
    ("x", "y", None, None, "clock"),
    ("1970-01-01", "00:00:00", "2024-01-02T11:00:00Z", None, "clock"),
    ("1969-12-31", "23:59:59", None, -1000, "quote"),
    (" 2024-01-02", "10:00:05", "2024-01-02T11:00:00.5Z", 1704193200500, "fetched_at"),
]


def test_event_time_cases(spark):
    now = dt.datetime(2030, 1, 1, 0, 0, 0)
    now_ms = 1893456000000
    payloads = [json.dumps({"symbol": " aapl.us", "date": d, "time": t, "fetched_at": f})
                for d, t, f, _, _ in EVENT_TIME]
    quotes = normalize_quotes(valid_quotes(_records(spark, payloads)), now=F.lit(now).cast("timestamp"),
                              with_origin=True)
    got = {r.seq: r for r in quotes.collect()}
    for i, (_, _, _, ms, origin) in enumerate(EVENT_TIME):
        r = got[i + 1]
        assert (r.event_time_ms, r.origin) == (now_ms if ms is None else ms, origin), EVENT_TIME[i]
        assert r.symbol == " AAPL.US" and r.source == "stooq"


def test_symbol_case_mapping(spark):
    payload = json.dumps({"symbol": "straße.de", "date": "2024-01-02", "time": "10:00", "source": " "})
    r = normalized_quotes(_records(spark, [payload])).first()
    assert r.symbol == "STRASSE.DE" and r.source == "stooq"


# seq, symbol, seconds after T0 on both clocks, price
ARRIVALS = [(1, "A", 10, 10), (2, "A", 50, 11), (3, "A", 5, 12), (4, "A", 119, 13), (5, "A", 30, 14),
            (6, "B", 120, 15), (7, "A", 40, 16), (8, "A", 45, 17), (9, "B", 300, 18)]


def _arrival_records(spark):
    rows = []
    for seq, sym, t, p in ARRIVALS:
        at = T0 + dt.timedelta(seconds=t)
        payload = json.dumps({"symbol": sym, "date": at.strftime("%Y-%m-%d"), "time": at.strftime("%H:%M:%S"),
                              "open": p, "high": p, "low": p, "close": p, "volume": 1})
        rows.append((seq, 0, "", payload, at))
    # deliver them out of order across partitions: the rule follows seq, not position
    return spark.createDataFrame(list(reversed(rows)), RECORD_SCHEMA).repartition(3)


@pytest.mark.parametrize("range_width", [1_000_000, 2])
def test_late_rows_follow_arrival_order(spark, range_width):
    quotes = normalized_quotes(_arrival_records(spark))
    late = lateness.late_quotes(quotes, MINUTE, range_width=range_width)
    assert sorted(r.seq for r in late.collect()) == [7, 8]
    assert lateness.late_quotes(quotes, DAY, range_width=range_width).count() == 0


def test_admitted_bars_example(spark):
    records = _arrival_records(spark)
    bars = admitted_bars(records, normalized_quotes(records), MINUTE)
    got = {(r.symbol, int((r.window_start - T0).total_seconds())):
           (r.open, r.high, r.low, r.close, r["count"], r.first_event_time_ms, r.last_event_time_ms)
           for r in bars.collect()}
    base = 1704189600000
    assert got == {
        ("A", 0): (10.0, 14.0, 10.0, 14.0, 4, base + 10_000, base + 30_000),
        ("A", 60): (13.0, 13.0, 13.0, 13.0, 1, base + 119_000, base + 119_000),
        ("B", 120): (15.0, 15.0, 15.0, 15.0, 1, base + 120_000, base + 120_000),
    }
    assert admitted_bars(records, normalized_quotes(records), DAY).count() == 0


def test_closed_bars_keep_late_rows(spark):
    quotes = normalized_quotes(_arrival_records(spark)).withColumn("window_ts", window_ts("event"))
    closed = closed_bars(ohlcv(quotes, MINUTE["size_ms"]), final_stream_time(quotes), MINUTE["grace_ms"])
    first = [r for r in closed.collect() if r.symbol == "A" and r.window_start == T0][0]
    assert (first.close, first["count"]) == (17.0, 6)


SERVED = [
    ("OLD", "2024-01-01T10:00:00Z", 10, 20, 99999),
    ("A", "2024-01-01T23:59:00Z", 50, 60, 9000),
    ("A", "2024-01-02T10:01:00Z", 104, 110, 200),
    ("A", "2024-01-02T10:00:00Z", 100, 104, 100),
    ("B", "2024-01-02T10:00:00Z", 200, 190, 300),
    ("C", "2024-01-02T10:00:00Z", 800, 801, 50),
    ("Z", "2024-01-02T10:00:00Z", 0, 5, 10),
]


@pytest.fixture
def stored(spark):
    rows = []
    for sym, ws, o, c, v in SERVED:
        start = dt.datetime.strptime(ws, "%Y-%m-%dT%H:%M:%SZ")
        end = (start + dt.timedelta(minutes=1)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((sym, ws, end, "1m", float(o), float(max(o, c)), float(min(o, c)), float(c), v, 1,
                     "stooq", 0, 0, ws.replace("Z", ".000001Z")))
    from barforge.schemas import SERVED_BAR_SCHEMA
    return spark.createDataFrame(rows, SERVED_BAR_SCHEMA)


def test_dashboard_example(stored):
    assert [r.value for r in serving.close_series(stored, "A").collect()] == [60.0, 104.0, 110.0]
    assert [r.value for r in serving.volume_series(stored, "A").collect()] == [9000, 100, 200]
    assert [tuple(r) for r in serving.top_volumes(stored).collect()] == [("A", 300), ("B", 300), ("C", 50),
                                                                        ("Z", 10)]
    assert [tuple(r) for r in serving.top_movers(stored).collect()] == [("A", 10.0), ("C", 0.12), ("B", -5.0),
                                                                       ("Z", None)]
    assert [r.symbol for r in serving.symbols(stored).collect()] == ["A", "B", "C", "OLD", "Z"]
    assert serving.latest_day(stored).first().day == dt.date(2024, 1, 2)
    assert serving.close_series(stored, "a").count() == 0


def test_rounding_halves_to_even(spark):
    from barforge.functions.numbers import round_half_even
    df = spark.createDataFrame([(0.125,), (0.135,), (-0.125,), (1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.14, -0.12, 1.0]


def test_reconciliation_statuses(spark):
    from barforge.operators.monitoring import bars_reconciliation
    from barforge.schemas import SERVED_BAR_SCHEMA

    def stored_bar(sym, ws, close, count):
        return (sym, ws, ws, "1m", 1.0, 2.0, 0.5, close, 10, count, "stooq", 0, 0, "2024-01-02T10:02:00.000001Z")

    stored = spark.createDataFrame([stored_bar("A", "2024-01-02T10:00:00Z", 1.5, 3),
                                    stored_bar("B", "2024-01-02T10:00:00Z", 1.5, 3),
                                    stored_bar("C", "2024-01-02T10:00:00Z", 1.5, 3)], SERVED_BAR_SCHEMA)
    recomputed = spark.createDataFrame(
        [("A", T0, 1.0, 2.0, 0.5, 1.5, 10, 3), ("B", T0, 1.0, 2.0, 0.5, 1.7, 10, 4),
         ("D", T0, 1.0, 2.0, 0.5, 1.5, None, 3)],
        "symbol string, window_start timestamp, open double, high double, low double, close double, "
        "volume_sum long, count long")
    got = {r.symbol: (r.status, list(r.diff_columns)) for r in bars_reconciliation(recomputed, stored).collect()}
    assert got == {"B": ("different", ["close", "count"]), "C": ("only_stored", []),
                   "D": ("only_recomputed", [])}


def test_line_breaks_never_pass_as_times_or_numbers(spark):
    from barforge.functions import times
    from barforge.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT
    row = spark.range(1).select(
        times.quote_time_ms(F.lit("2025-06-02\n"), F.lit("10:00:05")), times.quote_time_ms(F.lit("2025-06-02"), F.lit("10:00:05\n")),
        times.instant_ms(F.lit("2025-06-02T10:00:05Z\n")), times.parse_iso_instant(F.lit("2025-06-02T10:00:05Z\n")),
        times.instant_ms(F.lit("2025-06-02T10:00:05+02:00\n"))).first()
    assert set(row) == {None}
    assert not any(spark.range(1).select(F.lit("1\n").rlike(DECIMAL_TEXT), F.lit("1\n").rlike(INTEGER_TEXT)).first())


def test_csv_cells(spark):
    from barforge.operators import feed
    long_cell = "x," * 60_000
    bodies = ["A,B\n,2", "A,B\n1,", 'A,B\n"a ""q"", b",2', f'A,B\n"{long_cell}",2']
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, status int, body string")
    got = {r.response_id: r.cells for r in feed.feed_cells(rows).collect()}
    assert got == {0: {"A": "", "B": "2"}, 1: {"A": "1", "B": ""}, 2: {"A": 'a "q", b', "B": "2"}, 3: {"A": long_cell, "B": "2"}}
