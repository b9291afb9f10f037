"""A plain-Python model of the quote rules, row by row, used as the brute-force
answer the Spark jobs are compared with on small tables."""

import datetime as dt
import json
import math
import re

MINUTE_MS, DAY_MS = 60_000, 86_400_000
GRACE = {MINUTE_MS: MINUTE_MS, DAY_MS: 5 * MINUTE_MS}
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
FIELDS = ("symbol", "date", "time", "open", "high", "low", "close", "volume", "source", "fetched_at")
STRINGS = ("symbol", "date", "time", "source", "fetched_at")
PRICES = ("open", "high", "low", "close")
def blank(s):
    """Null, empty, or only white space (Unicode spaces and the ASCII separators)."""
    return s is None or all(ch.isspace() for ch in s)


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


_DECODER = json.JSONDecoder(parse_constant=_no_constants)


def decode(value):
    """('ok', fields) | ('parse_error', None) | ('null_quote', None)."""
    i = 0
    while i < len(value) and value[i] in " \t\r\n":
        i += 1
    if value.startswith("null", i):
        nxt = value[i + 4:i + 5]
        if not nxt or not (nxt.isalnum() or nxt in "_$"):
            return "null_quote", None
    try:
        obj, _ = _DECODER.raw_decode(value, i)
    except (ValueError, _Reject):
        return "parse_error", None
    if not isinstance(obj, dict):
        return "parse_error", None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in STRINGS:
            if v is None or isinstance(v, str):
                out[f] = v
            elif isinstance(v, bool) or isinstance(v, (dict, list)):
                return "parse_error", None
            else:
                out[f] = str(v)
        elif f == "volume":
            if v is None:
                out[f] = 0
            elif isinstance(v, bool) or isinstance(v, (dict, list)):
                return "parse_error", None
            elif isinstance(v, int):
                if not LONG_MIN <= v <= LONG_MAX:
                    return "parse_error", None
                out[f] = v
            elif isinstance(v, float):
                if math.isnan(v) or math.isinf(v) or not LONG_MIN <= int(v) <= LONG_MAX:
                    return "parse_error", None
                out[f] = int(v)
            elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
                n = int(v)
                if not LONG_MIN <= n <= LONG_MAX:
                    return "parse_error", None
                out[f] = n
            else:
                return "parse_error", None
        else:
            if v is None:
                out[f] = 0.0
            elif isinstance(v, bool) or isinstance(v, (dict, list)):
                return "parse_error", None
            elif isinstance(v, (int, float)):
                out[f] = float(v)
            elif isinstance(v, str) and (re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
                                         or v in ("NaN", "Infinity", "-Infinity")):
                out[f] = float(v)
            else:
                return "parse_error", None
    return "ok", out


def reason(value):
    if blank(value):
        return "empty_payload", None
    status, q = decode(value)
    if status != "ok":
        return status, None
    if blank(q["symbol"]):
        return "missing_symbol", q
    if blank(q["date"]) or blank(q["time"]):
        return "missing_datetime", q
    if any(math.isnan(q[p]) for p in PRICES):
        return "invalid_ohlc", q
    if q["volume"] < 0:
        return "invalid_volume", q
    return None, q


_EPOCH = dt.datetime(1970, 1, 1)


def _ms(d):
    delta = d - _EPOCH
    return delta.days * DAY_MS + delta.seconds * 1000 + delta.microseconds // 1000


def quote_ms(date, time):
    if date is None or time is None:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        return None
    m = re.fullmatch(r"([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{1,9}))?)?", time)
    if not m:
        return None
    try:
        day = dt.datetime.strptime(date, "%Y-%m-%d")
    except ValueError:
        return None
    frac = int((m.group(4) or "").ljust(3, "0")[:3])
    return (_ms(day) + int(m.group(1)) * 3_600_000 + int(m.group(2)) * 60_000
            + int(m.group(3) or 0) * 1000 + frac)


def fetched_ms(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?"
                     r"(Z|([+-])([0-9]{2}):([0-9]{2}))", text)
    if not m:
        return None
    h, mi, s = int(m.group(2)), int(m.group(3)), int(m.group(4))
    frac = m.group(5) or ""
    end_of_day = h == 24 and mi == 0 and s == 0 and set(frac) <= {"0"}
    if not end_of_day and (h > 23 or mi > 59 or s > 59):
        return None
    try:
        day = dt.datetime.strptime(m.group(1), "%Y-%m-%d")
    except ValueError:
        return None
    off = 0
    if m.group(6) != "Z":
        oh, om = int(m.group(8)), int(m.group(9))
        if oh > 18 or om > 59:
            return None
        off = (oh * 60 + om) * 60_000 * (-1 if m.group(7) == "-" else 1)
    return _ms(day) + h * 3_600_000 + mi * 60_000 + s * 1000 + int(frac.ljust(3, "0")[:3]) - off


def ts_ms(ts):
    """Epoch ms of a timezone-aware or UTC-naive datetime, truncated."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return _ms(ts)


def event_time(q, record_ts):
    qm = quote_ms(q["date"], q["time"])
    parsed = qm if qm is not None else fetched_ms(q["fetched_at"])
    parsed = 0 if parsed is None else parsed
    if parsed == 0:
        return ts_ms(record_ts), "clock"
    return parsed, ("quote" if qm is not None else "fetched_at")


def normalized(records):
    """records: iterable of dicts with seq, src_partition, value, record_ts."""
    out = []
    for r in records:
        why, q = reason(r["value"])
        if why is not None:
            continue
        et, origin = event_time(q, r["record_ts"])
        n = dict(q)
        n.update(seq=r["seq"], record_ts=r["record_ts"], event_time_ms=et, origin=origin,
                 symbol=q["symbol"].upper(),
                 source="stooq" if blank(q["source"]) else q["source"],
                 record_ms=ts_micros(r["record_ts"]) // 1000)
        n["record_us"] = ts_micros(r["record_ts"])
        out.append(n)
    return out


def ts_micros(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    delta = ts - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def window_us(n, basis="event"):
    if basis == "event" and n["event_time_ms"] > 0:
        return n["event_time_ms"] * 1000
    return n["record_us"]


def bars(rows, size_ms, basis="event"):
    """{(symbol, window_start_us): bar dict}."""
    size_us = size_ms * 1000
    groups = {}
    for n in sorted(rows, key=lambda r: r["seq"]):
        w = window_us(n, basis)
        start = w - (w % size_us)
        groups.setdefault((n["symbol"], start), []).append(n)
    out = {}
    for key, g in groups.items():
        vol = sum(x["volume"] for x in g)
        out[key] = dict(open=g[0]["open"], high=max(x["high"] for x in g), low=min(x["low"] for x in g),
                        close=g[-1]["close"], volume_sum=vol if LONG_MIN <= vol <= LONG_MAX else None,
                        count=len(g), source=g[0]["source"], first_event_time_ms=g[0]["event_time_ms"],
                        last_event_time_ms=g[-1]["event_time_ms"])
    return out


def late_rows(rows, size_ms, basis="event"):
    """[(seq, symbol, window_start_us, stream_time_us)] of rows late under the stream rule."""
    size_us, grace_us = size_ms * 1000, GRACE[size_ms] * 1000
    out = []
    ordered = sorted(rows, key=lambda r: r["seq"])
    best = None          # greatest ts over rows with a smaller seq
    i = 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j]["seq"] == ordered[i]["seq"]:
            j += 1
        for n in ordered[i:j]:
            w = window_us(n, basis)
            start = w - (w % size_us)
            if best is not None and start + size_us + grace_us <= best:
                out.append((n["seq"], n["symbol"], start, best))
        for n in ordered[i:j]:
            w = window_us(n, basis)
            best = w if best is None else max(best, w)
        i = j
    return out
