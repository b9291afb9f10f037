"""Payload formats, risk figures, source gaps and dashboard panels against plain loops."""

import math
import statistics as st

import pytest

from barforge.operators import serving
from barforge.plans import catalog, reports
from barforge.plans.quotes import load_normalized
from tests import model as M


def test_payload_formats_equal_a_plain_loop(spark, odd_dir):
    names = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    found, objects = {}, {}
    for r in {r.seq: r for r in catalog.quote_records(spark, odd_dir).collect()}.values():
        text = (r.value or "").lstrip(" \t\r\n")
        try:
            value, _ = M._DECODER.raw_decode(text)
        except (ValueError, M._Reject):
            continue
        if isinstance(value, dict):
            day = r.record_ts.date()
            objects[day] = objects.get(day, 0) + 1
            for field, v in value.items():
                key = (day, field, names[type(v)])
                found[key] = found.get(key, 0) + 1
    got = {(r.day, r.field, r.type): (r.records, r.share) for r in reports.payload_format_by_day(spark, odd_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == found and len({k[2] for k in found}) > 3
    assert all(share == pytest.approx(found[k] / objects[k[0]]) for k, (_, share) in got.items())


def test_risk_equals_a_plain_loop(spark, odd_dir):
    closes = {}
    for r in serving.served_daily_rollup(catalog.served_bars_1m(spark, odd_dir)).collect():
        if r.close is not None and 0 < r.close < math.inf:
            closes.setdefault(r.symbol, {})[r.day] = r.close
    returns = {s: {b: days[b] / days[a] - 1 for a, b in zip(sorted(days), sorted(days)[1:])} for s, days in closes.items()}
    market = {}
    for own in returns.values():
        for day, r in own.items():
            market.setdefault(day, []).append(r)
    got = {r.symbol: r for r in reports.symbol_risk(spark, odd_dir).collect()}
    assert set(got) == set(closes)
    for symbol, own in returns.items():
        r, high, fall = got[symbol], 0, 0
        for day in sorted(closes[symbol]):
            high = max(high, closes[symbol][day])
            fall = max(fall, 1 - closes[symbol][day] / high)
        assert r.returns == len(own) and r.max_drawdown == pytest.approx(fall)
        if len(own) < 2:
            assert r.volatility is None and r.beta is None
            continue
        means = [st.mean(market[day]) for day in own]
        assert r.volatility == pytest.approx(st.stdev(own.values()))
        assert r.beta == pytest.approx(st.covariance(list(own.values()), means) / st.variance(means), rel=1e-6)


def _gaps(rows, within):
    out = {}
    for q in rows:
        latest = {}
        for p in rows:
            if p[:1] == q[:1] and p[1] != q[1] and q[3] - within <= p[3] <= q[3]:
                latest[p[1]] = max(latest.get(p[1], (-math.inf,)), (p[3], p[2], p[4]))
        for other, (_, _, close) in latest.items():
            out.setdefault((q[0], q[1], other), []).append((q[4] - close) / close * 100)
    return {k: (len(v), pytest.approx(sum(v) / len(v), abs=1e-9), pytest.approx(max(map(abs, v)))) for k, v in out.items()}


def test_source_gaps_equal_comparing_all_quotes(spark, odd_dir):
    schema = "symbol string, source string, seq long, event_time_ms long, close double"
    # made up: quotes of the same moment, at both ends of the limit, before 1970, and without a usable price
    rows = [("X", "abc"[i % 3], i, (i * 37 % 50) * 100 - 2000, 100.0 + i * 7 % 11) for i in range(80)]
    odd = [("X", "a", 0, -2000, 100.0), ("X", "b", 900, 0, 0.0), ("X", "b", 901, 0, math.inf), ("Y", "a", 902, 0, 5.0)]
    got = reports.price_gaps(spark.createDataFrame(rows + odd, schema), within_ms=500).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _gaps(rows, 500)
    quotes = load_normalized(spark, odd_dir)[1].select("symbol", "source", "seq", "event_time_ms", "close")
    symbol = quotes.groupBy("symbol").count().orderBy("count", ascending=False).first().symbol
    real = quotes.where(quotes.symbol == symbol).distinct()
    got = reports.price_gaps(real).collect()
    assert got and {tuple(r)[:3]: tuple(r)[3:] for r in got} == _gaps(
        [tuple(r) for r in real.collect() if 0 < r.close < math.inf], 900_000)


def test_panels_agree_with_the_single_queries(spark, odd_dir):
    stored = catalog.served_bars_1m(spark, odd_dir)
    rows = serving.dashboard_panels(stored).collect()
    panels = {p: [r for r in rows if r.panel == p] for p in ("close", "volume", "top_volumes", "top_movers")}
    assert len(panels["close"]) == len(panels["volume"]) == stored.count()
    assert {(r.symbol, r.value) for r in panels["top_movers"]} == {tuple(r) for r in serving.top_movers(stored).collect()}
    day = serving.latest_day(stored).first().day
    sums = {}
    for r in serving.latest_day_bars(stored).collect():
        sums[r.symbol] = sums.get(r.symbol, 0) + r.volume_sum if r.volume_sum is not None else sums.get(r.symbol, 0)
    assert [(r.symbol, r.value) for r in panels["top_volumes"]] == sorted(
        ((s, float(v)) for s, v in sums.items()), key=lambda x: (-x[1], x[0]))[:10]
    assert {r.time.date() for r in panels["top_volumes"]} == {day}
