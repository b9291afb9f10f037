"""The record jobs against the row-by-row model, on the smallest tables and the odd ones."""

import math

import pytest

from barforge.config import DAY, MINUTE
from barforge.operators import bars as B
from barforge.operators import lateness, monitoring
from barforge.operators.decode import decode_quotes
from barforge.operators.validate import dead_letter_rows, validate_quotes, valid_quotes
from barforge.plans import catalog, jobs
from barforge.plans.quotes import normalized_quotes
from tests import model


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(spark, tables):
    return catalog.quote_records(spark, tables)


@pytest.fixture(scope="module")
def rows(records):
    return [r.asDict() for r in records.collect()]


@pytest.fixture(scope="module")
def model_quotes(rows):
    return model.normalized(rows)


def _same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_validation_reasons(records, rows):
    got = sorted((r.seq, r.reason or "") for r in validate_quotes(records).collect())
    want = sorted((r["seq"], model.reason(r["value"])[0] or "") for r in rows)
    assert got == want


def test_every_record_routed_once(records):
    n = records.count()
    assert valid_quotes(records).count() + dead_letter_rows(records).count() == n


def test_decoded_fields(records, rows):
    got = {}
    for r in decode_quotes(records).collect():
        got.setdefault(r.seq, r.asDict())
    want = {}
    for r in rows:
        if model.blank(r["value"]):
            continue
        status, q = model.decode(r["value"])
        if status == "ok":
            want.setdefault(r["seq"], q)
    assert set(got) == set(want)
    for seq, q in want.items():
        g = got[seq]
        for f in model.FIELDS:
            if f in model.PRICES:
                assert _same_float(g[f], q[f]), (seq, f, g[f], q[f])
            else:
                assert g[f] == q[f], (seq, f, g[f], q[f])


def test_dead_letters_keep_raw(records, rows):
    dl = dead_letter_rows(records).collect()
    by_seq = {r["seq"]: r["value"] for r in rows}
    for r in dl:
        assert r.raw == by_seq[r.seq]
        assert r.error == r.reason or (r.reason == "parse_error" and r.error.startswith("parse_error: "))
        assert r.ingest_ts.endswith("Z")


def test_normalized_event_time(records, model_quotes):
    got = sorted((r.seq, r.symbol, r.event_time_ms, r.origin, r.source)
                 for r in normalized_quotes(records, with_origin=True).collect())
    want = sorted((n["seq"], n["symbol"], n["event_time_ms"], n["origin"], n["source"]) for n in model_quotes)
    assert got == want


def _bar_dict(df):
    out = {}
    for r in df.collect():
        d = r.asDict()
        key = (d.pop("symbol"), model.ts_micros(d.pop("window_start")))
        d.pop("window_end")
        assert key not in out
        out[key] = d
    return out


@pytest.mark.parametrize("spec", [MINUTE, DAY], ids=["1m", "1d"])
@pytest.mark.parametrize("basis", ["event", "record"])
def test_bars(records, model_quotes, spec, basis):
    got = _bar_dict(B.bars(normalized_quotes(records), spec, basis))
    want = model.bars(model_quotes, spec["size_ms"], basis)
    assert got == want


@pytest.mark.parametrize("spec", [MINUTE, DAY], ids=["1m", "1d"])
@pytest.mark.parametrize("range_width", [1_000_000, 97])
def test_late_rows(records, model_quotes, spec, range_width):
    got = sorted((r.seq, r.symbol, model.ts_micros(r.window_start), model.ts_micros(r.stream_time))
                 for r in lateness.late_quotes(normalized_quotes(records), spec,
                                               range_width=range_width).collect())
    want = sorted(model.late_rows(model_quotes, spec["size_ms"]))
    assert got == want


@pytest.mark.parametrize("spec", [MINUTE, DAY], ids=["1m", "1d"])
def test_admitted_and_closed_bars(records, model_quotes, spec):
    late = {(s, sym) for s, sym, _, _ in model.late_rows(model_quotes, spec["size_ms"])}
    kept = [n for n in model_quotes if (n["seq"], n["symbol"]) not in late]
    final = max(model.window_us(n) for n in model_quotes)
    grace_us = spec["grace_ms"] * 1000
    size_us = spec["size_ms"] * 1000
    want = {k: v for k, v in model.bars(kept, spec["size_ms"]).items() if k[1] + size_us + grace_us <= final}
    got = _bar_dict(jobs.admitted_bars(records, normalized_quotes(records), spec))
    assert got == want
    closed_want = {k: v for k, v in model.bars(model_quotes, spec["size_ms"]).items()
                   if k[1] + size_us + grace_us <= final}
    quotes = normalized_quotes(records)
    closed = B.closed_bars(B.bars(quotes, spec), B.final_stream_time(quotes), spec["grace_ms"])
    assert _bar_dict(closed) == closed_want


def test_repeated_polls(records, model_quotes):
    got = {r.symbol: (r.quotes, r.states, r.repeats, r.repeat_volume)
           for r in monitoring.repeated_polls(normalized_quotes(records)).collect()}
    states = {}
    for n in model_quotes:
        key = tuple(n[f] for f in ("symbol", "date", "time", "open", "high", "low", "close", "volume"))
        states.setdefault(n["symbol"], {}).setdefault(key, []).append(n["volume"])
    want = {}
    for sym, per in states.items():
        quotes = sum(len(v) for v in per.values())
        extra = sum(v[0] * (len(v) - 1) for v in per.values())
        want[sym] = (quotes, len(per), quotes - len(per),
                     extra if model.LONG_MIN <= extra <= model.LONG_MAX else None)
    assert got == want


def test_quality_counts_add_up(spark, tables, model_quotes):
    got = {r.symbol: r.asDict() for r in jobs.quote_quality_by_symbol(spark, tables).collect()}
    late_1m = {}
    for seq, sym, _, _ in model.late_rows(model_quotes, MINUTE["size_ms"]):
        late_1m[sym] = late_1m.get(sym, 0) + 1
    assert {s: g["late_1m"] for s, g in got.items() if g["late_1m"]} == late_1m
    per_symbol = {}
    for n in model_quotes:
        per_symbol[n["symbol"]] = per_symbol.get(n["symbol"], 0) + 1
    assert {s: g["quotes"] for s, g in got.items()} == per_symbol
