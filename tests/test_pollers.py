"""Poller health and replay of dead letters against plain loops over the records."""

import datetime as dt
import json

import pytest

from barforge.plans import catalog, pollers
from barforge.schemas import QUOTE_FIELDS
from tests import model as M


def _once(spark, folder):
    return {r.seq: r for r in catalog.poller_records(spark, folder).collect()}.values()


def _repaired(value):
    """The payload after both repairs, or as it is where it holds no object."""
    if value is None:
        return value
    start = len(value) - len(value.lstrip(" \t\r\n"))
    try:
        found, _ = M._DECODER.raw_decode(value, start)
    except (ValueError, M._Reject):
        return value
    if not isinstance(found, dict):
        return value
    fixed = {name: v for name, v in found.items() if name in QUOTE_FIELDS}
    for name, v in found.items():
        lower = "".join(c.lower() if c.isascii() else c for c in name)
        if lower in QUOTE_FIELDS and lower not in found:
            fixed[lower] = v
    at = M.fetched_ms(fixed["fetched_at"]) if isinstance(fixed.get("fetched_at"), str) else None
    absent = any(fixed.get(f) is None or isinstance(fixed[f], str) and M.blank(fixed[f]) for f in ("date", "time"))
    if at is not None and absent:
        moment = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=at)
        fixed["date"], fixed["time"] = moment.strftime("%Y-%m-%d"), moment.strftime("%H:%M:%S")
    return json.dumps(fixed)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_repairs_equal_a_plain_loop(spark, odd_dir, folder):
    records = catalog.poller_records(spark, odd_dir.replace("odd", folder))
    want = {}
    for r in _once(spark, odd_dir.replace("odd", folder)):
        first = M.reason(r.value)[0]
        if first is not None:
            fixed = _repaired(r.value)
            left = first if M.blank(r.value) else M.reason(fixed)[0]
            want[r.seq] = (first, left, *[M.decode(fixed)[1][f] if left is None else None for f in QUOTE_FIELDS])
    got = {r.seq: tuple(r[c] for c in ("reason", "reason_left", *QUOTE_FIELDS)) for r in pollers.repaired_records(records).collect()}
    assert got == want and any(v[1] is None for v in want.values())


def test_replay_sends_nothing_twice(spark, odd_dir, scratch_dir, monkeypatch):
    records = catalog.poller_records(spark, odd_dir)
    middle = records.approxQuantile("seq", [0.5], 0.0)[0]

    def run(rows):
        return pollers.replay(rows, f"{scratch_dir}/outcomes", {"target": f"{scratch_dir}/topic"}, f"{scratch_dir}/quarantine")

    write = pollers.sinks.write_records

    def stopped(*args, **more):
        write(*args, **more)
        raise RuntimeError("stopped before the run was marked as sent")

    monkeypatch.setattr(pollers.sinks, "write_records", stopped)
    with pytest.raises(RuntimeError):
        run(records.where(f"seq <= {middle}"))
    monkeypatch.undo()
    for _ in range(2):
        outcomes = run(records)
    want = pollers.repaired_records(records)
    assert outcomes.count() == want.count() == outcomes.select("seq").distinct().count()
    sent = spark.read.parquet(f"{scratch_dir}/topic")
    assert sent.count() == want.where("reason_left is null").count() and all(M.reason(r.value)[0] is None for r in sent.collect())
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == want.where("reason_left is not null").count()


def test_poller_health_equals_a_plain_loop(spark, odd_dir):
    rows = [r for r in _once(spark, odd_dir) if r.poller_id is not None]
    polled = {p.poller_id: {s.strip().upper() for s in (p.symbols or "").split(",") if s.strip()}
              for p in catalog.feed_pollers(spark, odd_dir).collect()}
    want = {}
    for poller in {r.poller_id for r in rows} | set(polled):
        mine = sorted((r for r in rows if r.poller_id == poller), key=lambda r: r.record_ts)
        good = [r for r in mine if M.reason(r.value)[0] is None]
        gaps = [(b.record_ts - a.record_ts) // dt.timedelta(milliseconds=1) for a, b in zip(mine, mine[1:])]
        heard = {M.decode(r.value)[1]["symbol"].upper() for r in good}
        want[poller] = (len(mine), len(mine) - len(good), good[-1].record_ts if good else None, max(gaps, default=None),
                        sorted(polled.get(poller, set()) - heard))
    got = {r.poller_id: tuple(r)[1:] for r in pollers.poller_feed_health(spark, odd_dir).collect()}
    assert got == want
