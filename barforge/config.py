"""Fixed settings of the quote pipeline: window sizes, grace periods, labels, topics."""

MINUTE_MS = 60_000
DAY_MS = 86_400_000

# Window size, grace period after the window end, and label for each bar series.
MINUTE = {"size_ms": MINUTE_MS, "grace_ms": MINUTE_MS, "label": "1m"}
DAY = {"size_ms": DAY_MS, "grace_ms": 5 * MINUTE_MS, "label": "1d"}

# Source written into a quote whose source is blank, and by the CSV feed.
DEFAULT_SOURCE = "stooq"

# Topic names of the pipeline.
MINUTE_TOPIC = "eod-agg-1m"
DAILY_TOPIC = "eod-agg-daily"
DEAD_LETTER_TOPIC = "eod-dlt"

# Table each output topic is loaded into.
TOPIC_TABLES = {
    MINUTE_TOPIC: "eod_agg_1m",
    DAILY_TOPIC: "eod_agg_daily",
    DEAD_LETTER_TOPIC: "eod_dlt",
}

# Poller defaults: request URL template, poll interval and target topic.
DEFAULT_URL_TEMPLATE = "https://stooq.com/q/l/?s=%s&f=sd2t2ohlcv&h&e=csv"
FETCH_TIMEOUT_S = 10
