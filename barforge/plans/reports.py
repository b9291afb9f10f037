"""Reports on the feed and the stream: outages, the causes and cost of late quotes, series for charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from barforge import session
from barforge.config import DAY, MINUTE, MINUTE_MS
from barforge.functions.times import day_of, instant_ms, parse_iso_instant, window_start_of
from barforge.operators import feed, lateness, serving
from barforge.operators.decode import object_types
from barforge.plans import catalog
from barforge.plans.quotes import landed_normalized, load_normalized

GRACE_MINUTES = (0, 1, 5, 15, 60, 360, 1440)


def served_bars_by_day(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the stored bars apart by UTC day and return them; panels over it read one day's data."""
    target = target or session.work_dir(spark, "served_bars_by_day")
    stored = catalog.served_bars_1m(spark, tables_dir)
    serving.partition_by_day(stored, target)
    schema = StructType([*stored.schema, StructField(serving.PARTITION_COLUMN, DateType())])
    return spark.read.schema(schema).parquet(target)


def top_volumes_of_stream(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The heaviest symbols by volume over the whole stream.

    Each task sums its own symbols first, so the sums are exact and max_error is 0.
    """
    sums = load_normalized(spark, tables_dir)[1].groupBy("symbol").agg(
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("v"))
    return (sums.where("v is not null").orderBy(F.desc("v"), "symbol").limit(k)
            .select("symbol", F.col("v").cast("double").alias("est_volume"), F.lit(0.0).alias("max_error")))


def gapless_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row a minute per symbol and day, from its first bar to its last; gaps repeat the last close."""
    bars = (serving.dedup_served_bars(catalog.served_bars_1m(spark, tables_dir)).where("window_label = '1m'")
            .withColumn("minute", parse_iso_instant(F.col("window_start")))
            .where(F.pmod(F.unix_micros("minute"), F.lit(60_000_000)) == 0))
    latest = Window.partitionBy("symbol", "minute").orderBy(serving.load_rank().desc())
    following = F.lead("minute").over(Window.partitionBy("symbol", day_of(F.col("minute"))).orderBy("minute"))
    one = F.expr("INTERVAL 1 MINUTE")
    rows = (bars.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
            .withColumn("_last", F.coalesce(following - one, F.col("minute")))
            .withColumn("_at", F.explode(F.sequence("minute", "_last", one))))
    filled = F.col("_at") > F.col("minute")
    prices = [F.when(filled, F.col("close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")]
    counts = [F.when(filled, F.lit(0)).otherwise(F.col(c)).cast("long").alias(c) for c in ("volume_sum", "count")]
    return rows.select("symbol", F.col("_at").alias("minute"), *prices, *counts, filled.alias("filled"))


def outages(fetches: DataFrame) -> DataFrame:
    """Every unbroken run of failures in (poller_id, response_id, t, reason) rows; a null reason is a usable fetch.

    Usable fetches are counted hour by hour, and each hour starts from the count of those before
    it, so no task orders the whole history of a poller.
    """
    usable, hour = F.col("reason").isNull(), F.floor(F.unix_micros("t") / 3_600_000_000)
    placed = fetches.withColumn("hour", hour)
    hours = placed.groupBy("poller_id", "hour").agg(F.count_if(usable).alias("n"))
    before = hours.select("poller_id", "hour", (F.sum("n").over(
        Window.partitionBy("poller_id").orderBy("hour")) - F.col("n")).alias("before"))
    in_hour = Window.partitionBy("poller_id", "hour").orderBy("t", "response_id")
    # failures share the number of usable fetches before them, and the next usable one ends their run
    number = F.col("before") + F.sum(usable.cast("int")).over(in_hour) - usable.cast("int")
    failed_at = F.when(~usable, F.col("t"))
    return (placed.join(before, ["poller_id", "hour"]).withColumn("run", number).groupBy("poller_id", "run")
            .agg(F.min_by("response_id", F.when(~usable, F.struct("t", "response_id"))).alias("first_response_id"),
                 F.min(failed_at).alias("failed_from"), F.max(failed_at).alias("failed_until"),
                 F.min(F.when(usable, F.col("t"))).alias("recovered_at"),
                 F.count("reason").alias("failures"), F.array_sort(F.collect_set("reason")).alias("reasons"))
            .where("failures > 0").drop("run"))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of fetches without a usable quote, per poller."""
    responses = catalog.feed_responses(spark, tables_dir)
    digits = F.rpad(F.regexp_extract("fetched_at", r"\.([0-9]+)", 1), 6, "0")
    micros = instant_ms(F.col("fetched_at")) * 1000 + F.substring(digits, 4, 3).try_cast("long")
    return outages(feed.with_feed_quote(responses).select(
        "poller_id", "response_id", "reason", F.timestamp_micros(micros).alias("t")).where("t is not null"))


def late_quote_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes that pushed the stream's clock ahead, with how many later quotes each made late."""
    _, quotes = landed_normalized(spark, tables_dir)
    marked = lateness.mark_late(quotes, (MINUTE,))
    late = marked.where("late_1m").groupBy(F.col("stream_time").alias("window_ts")).agg(F.count("*").alias("late_quotes"))
    first = marked.join(late, "window_ts").groupBy("window_ts", "late_quotes").agg(
        F.min(F.struct("seq", "symbol", "record_ts")).alias("q"))
    return first.select("q.seq", "q.symbol", "window_ts", "q.record_ts", "late_quotes")


def grace_tradeoff(spark: SparkSession, tables_dir: str, graces=GRACE_MINUTES) -> DataFrame:
    """Quotes and bars that the stream would lose at each grace period."""
    _, quotes = landed_normalized(spark, tables_dir)
    marked = lateness.mark_late(quotes, ())
    out = None
    for spec in (MINUTE, DAY):
        start = window_start_of(F.col("window_ts"), spec["size_ms"])
        behind = F.unix_micros("stream_time") - F.unix_micros(start) - spec["size_ms"] * 1000
        late = [F.coalesce(F.col("behind") >= g * 60_000_000, F.lit(False)) for g in graces]
        bars = marked.select("symbol", start.alias("start"), behind.alias("behind")).groupBy("symbol", "start").agg(
            F.count("*").alias("n"), *[F.count_if(x).alias(f"late_{g}") for g, x in zip(graces, late)])
        rows = F.array(*[F.struct(
            F.lit(g).cast("int").alias("grace_minutes"), F.coalesce(F.sum("n"), F.lit(0)).alias("quotes"),
            F.coalesce(F.sum(f"late_{g}"), F.lit(0)).alias("late_quotes"), F.count_if(F.col(f"late_{g}") > 0).alias("hit_bars"),
            F.count_if(F.col(f"late_{g}") == F.col("n")).alias("lost_bars")) for g in graces])
        table = bars.agg(rows.alias("rows")).select(F.lit(spec["label"]).alias("window_label"), F.inline("rows"))
        out = table if out is None else out.union(table)
    return out


def payload_format_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and JSON types that the payloads carry each day, as counts and shares of the day's objects."""
    once = catalog.quote_records(spark, tables_dir).dropDuplicates(["seq"])
    fields = object_types(once).select(day_of(F.col("record_ts")).alias("day"), F.posexplode_outer("fields").alias("at", "f"))
    counts = fields.groupBy("day", "f.field", "f.type").agg(
        F.count("*").alias("records"), F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("objects"))
    share = F.col("records") / F.sum("objects").over(Window.partitionBy("day"))
    return counts.withColumn("share", share).where("field is not null").select("day", "field", "type", "records", "share")


def symbol_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: daily volatility, beta against the mean of all symbols, and the deepest fall from a high."""
    days = serving.served_daily_rollup(catalog.served_bars_1m(spark, tables_dir)).where((F.col("close") > 0) & (F.col("close") < float("inf")))
    order = Window.partitionBy("symbol").orderBy("day")
    daily = days.select("symbol", "day", (F.col("close") / F.lag("close").over(order) - 1).alias("r"),
                        (1 - F.col("close") / F.max("close").over(order)).alias("fall"))
    market = daily.groupBy("day").agg(F.avg("r").alias("m"))
    many = F.count("r") > 1
    spread = F.var_samp(F.when(F.col("r").isNotNull(), F.col("m")))
    return daily.join(market, "day").groupBy("symbol").agg(
        F.count("r").alias("returns"), F.when(many, F.stddev_samp("r")).alias("volatility"),
        F.when(many & (spread > 0), F.covar_samp("r", "m") / spread).alias("beta"), F.max("fall").alias("max_drawdown"))


def price_gaps(quotes: DataFrame, within_ms: int = 15 * MINUTE_MS) -> DataFrame:
    """How far each source's closes lie from every other source's latest one, per symbol.

    A quote's partner is at most `within_ms` older, so time is cut into ranges of that width, and a
    quote can be a partner in its own range and the next. No task orders more than one range of a symbol.
    """
    span, t = F.floor(F.col("t") / within_ms), F.col("t")
    priced = (quotes.dropDuplicates(["seq"]).where((F.col("close") > 0) & (F.col("close") < float("inf")))
              .select("symbol", "source", "seq", F.col("event_time_ms").alias("t"), "close").withColumn("span", span))
    partners = priced.select("symbol", F.col("source").alias("other_source"), F.explode(F.array("span", F.col("span") + 1)).alias("span"),
                             "t", "seq", F.struct("t", "close").alias("partner"))
    asking = priced.join(partners.select("symbol", "other_source", "span").distinct(), ["symbol", "span"]).where("other_source <> source")
    # partners of the same moment come first, so that they count whenever they arrived
    order = Window.partitionBy("symbol", "other_source", "span").orderBy("t", F.col("partner").isNull(), "seq")
    found = (asking.unionByName(partners, allowMissingColumns=True)
             .withColumn("found", F.last("partner", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.col("partner").isNull() & (t - F.col("found.t") <= within_ms)))
    gap = (F.col("close") - F.col("found.close")) / F.col("found.close") * 100
    return found.groupBy("symbol", "source", "other_source").agg(
        F.count("*").alias("comparisons"), F.avg(gap).alias("mean_gap_pct"), F.max(F.abs(gap)).alias("max_gap_pct"))


def source_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`price_gaps` of the quote topic."""
    return price_gaps(load_normalized(spark, tables_dir)[1])
