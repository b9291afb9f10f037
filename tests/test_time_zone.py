"""Results do not depend on the session time zone."""

import datetime as dt

import pytest

from barforge.plans import jobs


def _instants(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime):
                v = v.timestamp()  # naive values are in the session zone; compare the instant
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=str)


@pytest.mark.parametrize("name", ["minute_bars", "daily_bars", "format_bar_rows", "top_movers_by_day",
                                  "dead_letter_summary", "late_quotes_1d", "latest_day"])
def test_same_results_in_another_zone(spark, sf_small, name):
    import os
    import time
    fn = getattr(jobs, name)
    drop = ["ingest_ts"] if name == "format_bar_rows" else []
    utc = _instants(fn(spark, sf_small).drop(*drop).collect())
    old_tz = os.environ.get("TZ")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        other = _instants(fn(spark, sf_small).drop(*drop).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        if old_tz is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = old_tz
        time.tzset()
    assert other == utc
