"""Column functions shared by the operators. All are built-in Spark expressions."""

from barforge.functions.text import is_blank, upper_symbol
from barforge.functions.times import (
    day_of, epoch_ms_to_ts, format_iso_instant, format_iso_micros, instant_ms,
    parse_iso_instant, quote_time_ms, ts_to_epoch_ms, window_start_of,
)
from barforge.functions.numbers import pct_change, round_half_even

__all__ = [
    "is_blank", "upper_symbol", "day_of", "epoch_ms_to_ts", "format_iso_instant",
    "format_iso_micros", "instant_ms", "parse_iso_instant", "quote_time_ms",
    "ts_to_epoch_ms", "window_start_of", "pct_change", "round_half_even",
]
