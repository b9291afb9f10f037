"""Time parsing and formatting, independent of the session time zone.

Quote times arrive as text. They are checked against strict patterns and turned
into epoch milliseconds with integer arithmetic, so a loose cast never accepts a
form the feed does not define, and the result never depends on the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000

# yyyy-MM-dd
_DATE_RE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
# HH:mm, HH:mm:ss or HH:mm:ss.fraction (1 to 9 digits), hour 00-23
_TIME_RE = r"\A([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\.([0-9]{1,9}))?)?\z"
# yyyy-MM-ddTHH:mm:ss[.fraction] then Z or +HH:mm / -HH:mm
_INSTANT_RE = (r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
               r"(\.([0-9]{1,9}))?(Z|([+-])([0-9]{2}):([0-9]{2}))\z")
# ISO instant as stored in bar tables, fraction of any length
_STORED_INSTANT_RE = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                      r"(Z|[+-][0-9]{2}:[0-9]{2})\z")


def _date_ms(date_text: Column) -> Column:
    """Epoch ms of midnight UTC of a strict yyyy-MM-dd calendar date, else null."""
    d = F.when(date_text.rlike(_DATE_RE), date_text.try_cast("date"))
    return F.unix_date(d).cast("long") * F.lit(_MS_PER_DAY)


def _digits(text: Column, pos: int, n: int) -> Column:
    return F.substring(text, pos, n).try_cast("long")


def _fraction_ms(frac: Column) -> Column:
    """Milliseconds of a fraction-of-second digit string, truncated ('' gives 0)."""
    return F.rpad(F.substring(frac, 1, 3), 3, "0").try_cast("long")


def quote_time_ms(date_text: Column, time_text: Column) -> Column:
    """UTC epoch ms of a quote's date and time, or null when either is malformed.

    The pattern is checked once; the fields then sit at fixed positions
    (HH:mm[:ss[.f...]]), so they are read with substrings, not more regexes.
    """
    n = F.length(time_text)
    secs = F.when(n >= 8, _digits(time_text, 7, 2)).otherwise(F.lit(0).cast("long"))
    frac = F.when(n >= 10, _fraction_ms(F.substring(time_text, 10, 9))).otherwise(F.lit(0).cast("long"))
    tod = (_digits(time_text, 1, 2) * 3_600_000 + _digits(time_text, 4, 2) * 60_000
           + secs * 1000 + frac)
    return F.when(time_text.rlike(_TIME_RE), _date_ms(date_text) + tod)


def instant_ms(text: Column) -> Column:
    """Epoch ms of an ISO-8601 instant with Z or a +HH:mm offset, or null when malformed.

    An hour of 24 is accepted only as 24:00:00, the end of the day.
    """
    n = F.length(text)
    zulu = text.endswith("Z")
    zone_len = F.when(zulu, F.lit(1)).otherwise(F.lit(6))
    zone = F.substring(text, n - zone_len + 1, 6)
    frac = F.when(F.substring(text, 20, 1) == ".", F.substring(text, 21, n - 20 - zone_len)) \
        .otherwise(F.lit(""))
    h, mi, s = _digits(text, 12, 2), _digits(text, 15, 2), _digits(text, 18, 2)
    oh, om = _digits(zone, 2, 2), _digits(zone, 5, 2)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_ms = F.when(zulu, F.lit(0).cast("long")).otherwise(sign * (oh * 3_600_000 + om * 60_000))
    valid_clock = (((h <= 23) & (mi <= 59) & (s <= 59))
                   | ((h == 24) & (mi == 0) & (s == 0) & frac.rlike(r"\A0*\z")))
    valid_offset = zulu | ((oh <= 18) & (om <= 59))
    local = (_date_ms(F.substring(text, 1, 10)) + h * 3_600_000 + mi * 60_000 + s * 1000
             + F.when(frac == "", F.lit(0).cast("long")).otherwise(_fraction_ms(frac)))
    return F.when(text.rlike(_INSTANT_RE) & valid_clock & valid_offset, local - offset_ms)


def epoch_ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def ts_to_epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def window_start_of(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of size_ms containing ts (half-open)."""
    us = F.unix_micros(ts)
    size_us = F.lit(size_ms * 1000)
    return F.timestamp_micros(us - F.pmod(us, size_us))


def day_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant, as TIMESTAMP_NTZ (session zone to UTC)."""
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def format_iso_instant(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ssZ in UTC, whatever the session time zone."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def format_iso_micros(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.SSSSSSZ in UTC, for ingest times."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def parse_iso_instant(text: Column) -> Column:
    """Read a stored ISO-8601 instant (Z or offset, optional fraction) as a timestamp, else null."""
    return F.when(text.rlike(_STORED_INSTANT_RE), F.try_to_timestamp(text))
