"""barforge: a PySpark engine for market quotes.

It decodes and validates raw quote records, routes bad ones to dead letters,
aggregates the rest into one-minute and daily OHLCV bars with an exact
lateness rule, loads bar and dead-letter tables, and answers the dashboard
queries (price and volume series, top volumes, top movers, symbols).
The same DataFrame functions serve batch jobs and Structured Streaming jobs.
"""

__version__ = "0.1.0"
