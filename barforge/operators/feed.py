"""The CSV quote feed: poller symbol lists, request URLs, fetching, and parsing
each response's header and first data row into the quote the producer publishes.

Parsing is column expressions over the `body` string: split into lines, split
each of the first two lines into cells, look cells up by header name. Nothing
leaves the JVM except the HTTP fetch itself, which runs in `mapInPandas` over
a partitioned table of URLs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.config import DEFAULT_SOURCE, DEFAULT_URL_TEMPLATE, FETCH_TIMEOUT_S
from barforge.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT
from barforge.operators.decode import materialize

# One CSV cell after a comma: quoted (with "" escapes) or bare.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
# Special float spellings the feed's parser accepts, in any case.
_SPECIAL_FLOAT = r"\A(?i)([+-]?(inf|infinity)|nan)\z"
PRICE_CELLS = ("Open", "High", "Low", "Close")
NUMBER_REASONS = ("open", "high", "low", "close", "volume")


def poller_symbols(pollers: DataFrame) -> DataFrame:
    """One row per symbol a poller polls: items split on commas, trimmed, empty ones dropped."""
    items = F.split(F.coalesce(F.col("symbols"), F.lit("")), ",", -1)
    trimmed = F.transform(items, lambda s: F.regexp_replace(
        s, r"^[\p{IsWhite_Space}\p{javaWhitespace}]+|[\p{IsWhite_Space}\p{javaWhitespace}]+$", ""))
    kept = F.filter(trimmed, lambda s: s != "")
    return (pollers.select("poller_id", F.posexplode(kept).alias("pos", "symbol"))
            .select("poller_id", (F.col("pos") + 1).cast("int").alias("position"), "symbol"))


def feed_urls(pollers: DataFrame, default_template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """The request URL of each polled symbol: the template's '%s' replaced, no escaping."""
    template = F.coalesce(F.col("url_template"), F.lit(default_template))
    url = F.replace(template, F.lit("%s"), F.col("symbol"))
    per = poller_symbols(pollers).join(pollers.select("poller_id", "url_template"), "poller_id")
    return per.select("poller_id", "position", "symbol", url.alias("url"))


FETCH_SCHEMA = T.StructType([
    T.StructField("poller_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("error", T.StringType()),
])


def fetch_feed(urls: DataFrame, timeout_s: float = FETCH_TIMEOUT_S, partitions: int | None = None,
               at_once: int = 16, get=None) -> DataFrame:
    """GET each URL with a timeout; one response row per URL (status null when the fetch failed).

    The URL table is spread over `partitions` tasks, and each task has up to `at_once` fetches
    under way, so a slow host delays only its own symbols. `get(url, timeout_s)` gives (status,
    text) in place of the default HTTP request. The default is defined here and uses only the
    standard library, so it ships to the Python workers by value.
    """
    def http_get(url, timeout):
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return getattr(resp, "status", None) or 200, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, None

    def fetch(batches):
        import datetime
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd

        def one(url):
            """(status, body, fetched_at, error) of one URL; a failed fetch skips its symbol only."""
            try:
                status, body = (get or http_get)(url, timeout_s)
                error = None if body is not None else f"status {status}"
            except Exception as e:
                status, body, error = None, None, f"{type(e).__name__}: {e}"
            return status, body, datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), error

        with ThreadPoolExecutor(at_once) as pool:
            for pdf in batches:
                found = pd.DataFrame(list(pool.map(one, pdf["url"])), columns=["status", "body", "fetched_at", "error"])
                found["status"] = found["status"].astype("Int32")
                yield pd.concat([pdf.reset_index(drop=True), found], axis=1)

    df = urls.select("poller_id", "position", "symbol", "url")
    if partitions:
        df = df.repartition(partitions, "poller_id", "position")
    return df.mapInPandas(fetch, FETCH_SCHEMA)


def _lines(body: Column) -> Column:
    """Non-empty lines of the body, with a CR before each LF removed."""
    lines = F.split(body, "\n", -1)
    return F.filter(F.transform(lines, lambda s: F.regexp_replace(s, "\r$", "")), lambda s: s != "")


def parse_feed(responses: DataFrame) -> DataFrame:
    """Add header, row (arrays of cells) and the parse outcome to each response.

    `stage` is 'fetch_failed', 'no_data', 'bad_row' or 'ok'.
    """
    ok_fetch = F.coalesce(F.col("status").between(200, 299) & F.col("body").isNotNull(), F.lit(False))
    with_lines = materialize(responses, {"_lines": F.when(ok_fetch, _lines(F.col("body"))),
                                         "_fetch_ok": ok_fetch})
    lines = F.col("_lines")
    cells = materialize(with_lines, {"header": _split_cells(F.get(lines, 0)),
                                     "row": _split_cells(F.get(lines, 1))})
    stage = (F.when(~F.col("_fetch_ok"), F.lit("fetch_failed"))
             .when(F.size(lines) < 2, F.lit("no_data"))
             .when(F.size(F.col("header")) != F.size(F.col("row")), F.lit("bad_row"))
             .otherwise(F.lit("ok")))
    return cells.withColumn("stage", stage).drop("_lines", "_fetch_ok")


def _split_cells(line: Column) -> Column:
    """CSV cells of one line; quoted cells lose their quotes and doubled quotes collapse."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1)), _unquote_cell)


def _unquote_cell(c: Column) -> Column:
    n = F.length(c)
    quoted = c.startswith('"') & c.endswith('"') & (n >= 2)
    inner = F.replace(F.substring(c, F.lit(2), n - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(c)


def cell_map(header: Column, row: Column) -> Column:
    """Header name to cell; for a repeated name the last one wins."""
    pairs = F.arrays_zip(header.alias("k"), row.alias("v"))
    last_only = F.filter(pairs, lambda p, i: ~F.array_contains(F.slice(header, i + 2, F.size(header)), p["k"]))
    return F.map_from_entries(last_only)


def feed_cells(responses: DataFrame) -> DataFrame:
    """response_id and the header-to-cell map of each response with a well-formed data row."""
    parsed = parse_feed(responses)
    return parsed.where(F.col("stage") == "ok").select(
        "response_id", cell_map(F.col("header"), F.col("row")).alias("cells"))


def _price(cell: Column):
    """(value, parse_ok) of a price cell."""
    text_ok = cell.rlike(DECIMAL_TEXT) | cell.rlike(_SPECIAL_FLOAT)
    norm = F.regexp_replace(F.regexp_replace(cell, "(?i)^([+-]?)inf(inity)?$", "$1Infinity"), "(?i)^nan$", "NaN")
    value = F.when(text_ok, norm.try_cast("double"))
    # a decimal that overflows to infinity does not parse
    overflow = cell.rlike(DECIMAL_TEXT) & F.coalesce(F.abs(value) == F.lit(float("inf")), F.lit(False))
    ok = F.coalesce(text_ok & ~overflow & value.isNotNull(), F.lit(False))
    missing = cell.isNull() | (cell == "") | (cell == "N/A")
    return value, ok & ~missing


def _volume(cell: Column):
    value = F.when(cell.rlike(INTEGER_TEXT), cell.try_cast("long"))
    missing = cell.isNull() | (cell == "") | (cell == "N/A")
    return value, F.coalesce(value.isNotNull() & ~missing, F.lit(False))


def with_feed_quote(responses: DataFrame) -> DataFrame:
    """Parse every response; add `reason` (null when a quote is produced) and the quote fields."""
    parsed = parse_feed(responses)
    mapped = materialize(parsed, {"cells": F.when(F.col("stage") == "ok",
                                                  cell_map(F.col("header"), F.col("row")))})
    cells = F.col("cells")
    typed, checks = {}, []
    for name in PRICE_CELLS:
        v, ok = _price(F.try_element_at(cells, F.lit(name)))
        typed[f"_{name.lower()}"] = v
        typed[f"_ok_{name.lower()}"] = ok
    vol, vol_ok = _volume(F.try_element_at(cells, F.lit("Volume")))
    typed["_volume"], typed["_ok_volume"] = vol, vol_ok
    out = materialize(mapped, typed)
    reason = F.when(F.col("stage") != "ok", F.col("stage"))
    for name in NUMBER_REASONS:
        reason = reason.when(~F.col(f"_ok_{name}"), F.lit(name))
    finite = None
    for name in ("open", "high", "low", "close"):
        v = F.col(f"_{name}")
        f = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        finite = f if finite is None else finite & f
    reason = reason.when(~finite, F.lit("not_finite"))
    return out.withColumn("reason", reason)


def feed_quotes(responses: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The quote published for each usable response: the requested symbol, the CSV's
    date, time and five numbers, source 'stooq' and the fetch time."""
    q = with_feed_quote(responses).where(F.col("reason").isNull())
    cells = F.col("cells")
    return q.select(
        "response_id", "symbol",
        F.coalesce(F.try_element_at(cells, F.lit("Date")), F.lit("")).alias("date"),
        F.coalesce(F.try_element_at(cells, F.lit("Time")), F.lit("")).alias("time"),
        F.col("_open").alias("open"), F.col("_high").alias("high"), F.col("_low").alias("low"),
        F.col("_close").alias("close"), F.col("_volume").alias("volume"),
        F.lit(source).alias("source"), "fetched_at")


def feed_skipped(responses: DataFrame) -> DataFrame:
    """Every response that yields no quote, with the first reason that applies."""
    return with_feed_quote(responses).where(F.col("reason").isNotNull()).select("response_id", "reason")
