"""Feed parsing against a plain-Python reading of the CSV rules."""

import math
import re

import pytest

from barforge.operators import feed
from barforge.plans import catalog


def _cells(line):
    out, i = [], 0
    while True:
        if i < len(line) and line[i] == '"':
            j, buf = i + 1, []
            while j < len(line):
                if line[j] == '"' and line[j + 1:j + 2] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            out.append("".join(buf))
            i = line.find(",", j)
        else:
            k = line.find(",", i)
            out.append(line[i:] if k < 0 else line[i:k])
            i = k
        if i < 0:
            return out
        i += 1


def _number(text, integer):
    if text is None or text in ("", "N/A"):
        return None
    if integer:
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        n = int(text)
        return n if -(2 ** 63) <= n < 2 ** 63 else None
    if re.fullmatch(r"(?i)[+-]?(inf|infinity)|nan", text):
        return float(text.lower().replace("infinity", "inf"))
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    v = float(text)
    return None if math.isinf(v) else v


def model(resp):
    """(reason, quote) of one response under the feed rules."""
    if resp["status"] is None or not 200 <= resp["status"] <= 299 or resp["body"] is None:
        return "fetch_failed", None
    lines = [l[:-1] if l.endswith("\r") else l for l in resp["body"].split("\n")]
    lines = [l for l in lines if l != ""]
    if len(lines) < 2:
        return "no_data", None
    header, row = _cells(lines[0]), _cells(lines[1])
    if len(header) != len(row):
        return "bad_row", None
    cells = dict(zip(header, row))
    values = {}
    for name in ("Open", "High", "Low", "Close", "Volume"):
        v = _number(cells.get(name), name == "Volume")
        if v is None:
            return name.lower(), None
        values[name.lower()] = v
    if any(math.isnan(values[p]) or math.isinf(values[p]) for p in ("open", "high", "low", "close")):
        return "not_finite", None
    return None, dict(values, date=cells.get("Date", ""), time=cells.get("Time", ""), cells=cells)


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def responses(spark, request):
    return catalog.feed_responses(spark, request.getfixturevalue(request.param))


def test_feed_quotes_and_skips(responses):
    rows = {r.response_id: r.asDict() for r in responses.collect()}
    want = {rid: model(r) for rid, r in rows.items()}
    skipped = {r.response_id: r.reason for r in feed.feed_skipped(responses).collect()}
    assert skipped == {rid: w[0] for rid, w in want.items() if w[0] is not None}
    quotes = {r.response_id: r.asDict() for r in feed.feed_quotes(responses).collect()}
    assert set(quotes) == {rid for rid, w in want.items() if w[0] is None}
    for rid, q in quotes.items():
        w = want[rid][1]
        assert q["symbol"] == rows[rid]["symbol"] and q["source"] == "stooq"
        assert q["fetched_at"] == rows[rid]["fetched_at"]
        for f in ("open", "high", "low", "close", "volume", "date", "time"):
            assert q[f] == w[f], (rid, f, q[f], w[f])


def test_feed_cells(responses):
    rows = {r.response_id: r.asDict() for r in responses.collect()}
    got = {r.response_id: dict(r.cells) for r in feed.feed_cells(responses).collect()}
    want = {}
    for rid, r in rows.items():
        reason, q = model(r)
        if reason not in ("fetch_failed", "no_data", "bad_row"):
            lines = [l[:-1] if l.endswith("\r") else l for l in r["body"].split("\n")]
            lines = [l for l in lines if l != ""]
            want[rid] = dict(zip(_cells(lines[0]), _cells(lines[1])))
    assert got == want


def test_poller_symbols(spark, sf_small):
    pollers = catalog.feed_pollers(spark, sf_small)
    got = sorted(tuple(r) for r in feed.poller_symbols(pollers).collect())
    want = []
    for p in pollers.collect():
        items = [s.strip() for s in (p.symbols or "").split(",")]
        for i, s in enumerate([s for s in items if s]):
            want.append((p.poller_id, i + 1, s))
    assert got == sorted(want)


def test_fetch_feed_reads_urls(spark, scratch_dir):
    import os

    from barforge.operators.feed import fetch_feed, feed_urls, feed_quotes

    body = "Symbol,Date,Time,Open,High,Low,Close,Volume\r\nAAPL.US,2024-01-02,10:00:05,100,101.5,99.5,101,1200\r\n"
    with open(os.path.join(scratch_dir, "aapl.us.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(body)
    pollers = spark.createDataFrame(
        [(1, "aapl.us, missing.us", f"file://{scratch_dir}/%s.csv", None, None)],
        "poller_id long, symbols string, url_template string, poll_interval_ms int, topic string")
    got = {r.symbol: r for r in fetch_feed(feed_urls(pollers), timeout_s=5, partitions=2).collect()}
    assert got["aapl.us"].body == body and got["aapl.us"].status == 200
    assert got["missing.us"].status is None and got["missing.us"].error
    responses = spark.createDataFrame(
        [(i, r.poller_id, r.symbol, r.status, r.body, r.fetched_at) for i, r in enumerate(got.values())],
        "response_id long, poller_id long, symbol string, status int, body string, fetched_at string")
    quotes = feed_quotes(responses).collect()
    assert [(q.symbol, q.open, q.close, q.volume, q.source) for q in quotes] == [
        ("aapl.us", 100.0, 101.0, 1200, "stooq")]


def test_feed_urls_fill_template(spark):
    from barforge.config import DEFAULT_URL_TEMPLATE
    pollers = spark.createDataFrame(
        [(1, "a.us,b&c", "http://feed.example.invalid/q?s=%s", None, None), (2, " x.de ", None, None, None)],
        "poller_id long, symbols string, url_template string, poll_interval_ms int, topic string")
    got = {(r.poller_id, r.position): r.url for r in feed.feed_urls(pollers).collect()}
    assert got == {(1, 1): "http://feed.example.invalid/q?s=a.us", (1, 2): "http://feed.example.invalid/q?s=b&c",
                   (2, 1): DEFAULT_URL_TEMPLATE.replace("%s", "x.de")}


def test_feed_to_minute_bars_follows_fetch_order(spark, sf_small):
    import datetime as dt

    from barforge.plans import jobs
    from tests import model as M

    responses = catalog.feed_responses(spark, sf_small)
    rows = {r.response_id: r.asDict() for r in responses.collect()}
    quotes = []
    for rid, r in rows.items():
        reason, q = model(r)
        if reason is not None or M.blank(r["symbol"]) or M.blank(q["date"]) or M.blank(q["time"]):
            continue
        if q["volume"] < 0:
            continue
        fetched = M.fetched_ms(r["fetched_at"]) if r["fetched_at"] else None
        now_ms = 1749859200000  # 2025-06-14T00:00:00Z
        qm = M.quote_ms(q["date"], q["time"])
        et = qm if qm is not None else (fetched if fetched is not None else 0)
        et = now_ms if et == 0 else et
        fetched_us = None
        if r["fetched_at"]:
            t = r["fetched_at"].replace("Z", "+00:00")
            try:
                fetched_us = int(dt.datetime.fromisoformat(t).timestamp() * 1_000_000)
            except ValueError:
                fetched_us = None
        order = (fetched_us if fetched_us is not None else -(2 ** 63), rid)
        quotes.append(dict(q, symbol=r["symbol"].upper(), event_time_ms=et, order=order, source="stooq"))
    groups = {}
    for q in sorted(quotes, key=lambda x: x["order"]):
        start = q["event_time_ms"] - q["event_time_ms"] % 60_000
        groups.setdefault((q["symbol"], start), []).append(q)
    want = {k: (g[0]["open"], max(x["high"] for x in g), min(x["low"] for x in g), g[-1]["close"],
                sum(x["volume"] for x in g), len(g), g[0]["event_time_ms"], g[-1]["event_time_ms"])
            for k, g in groups.items()}
    got = {(r.symbol, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)):
           (r.open, r.high, r.low, r.close, r.volume_sum, r["count"], r.first_event_time_ms, r.last_event_time_ms)
           for r in jobs.feed_to_minute_bars(spark, sf_small).collect()}
    assert got == want


def test_slow_fetches_of_one_task_overlap(spark):
    import time

    from barforge.operators.feed import fetch_feed

    def slow(url, timeout):
        time.sleep(0.5)
        if url == "u7":
            raise TimeoutError("too slow")
        return (404, None) if url == "u8" else (200, url.upper())

    urls = spark.range(40).coalesce(1).selectExpr("id as poller_id", "1 as position", "concat('s', id) as symbol", "concat('u', id) as url")
    fetch_feed(urls.limit(1), get=slow).collect()  # starts the Python worker
    start = time.time()
    got = {r.symbol: r for r in fetch_feed(urls, get=slow).collect()}
    assert time.time() - start < 10  # one after another they take 20 seconds
    assert len(got) == 40 and got["s3"].body == "U3" and got["s3"].error is None
    assert (got["s7"].status, got["s7"].error) == (None, "TimeoutError: too slow")
    assert (got["s8"].status, got["s8"].body, got["s8"].error) == (404, None, "status 404")
