"""Jobs over records whose producers stamp their poller: feed health, and the replay of dead letters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge import session
from barforge.functions.text import is_blank, upper_symbol
from barforge.functions.times import format_iso_instant, instant_ms
from barforge.operators.decode import materialize, with_decoded_payload
from barforge.operators.encode import quote_json
from barforge.operators.feed import poller_symbols
from barforge.operators.validate import judge, with_validation
from barforge.plans import catalog
from barforge.schemas import QUOTE_FIELDS
from barforge.sources import sinks

HOUR_US = 3_600_000_000


def longest_silences(records: DataFrame) -> DataFrame:
    """(poller_id, longest_silence_ms): the longest time between two records that follow each other.

    Records are ordered within an hour, and hours by their first and last record, so a busy
    poller spreads over many tasks.
    """
    us = F.unix_micros("record_ts")
    inside = F.col("us") - F.lag("us").over(Window.partitionBy("poller_id", "hour").orderBy("us"))
    hours = (records.select("poller_id", us.alias("us"), F.floor(us / HOUR_US).alias("hour")).withColumn("gap", inside)
             .groupBy("poller_id", "hour").agg(F.min("us").alias("first"), F.max("us").alias("last"), F.max("gap").alias("gap")))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("poller_id").orderBy("hour"))
    return (hours.withColumn("gap", F.greatest("gap", between)).groupBy("poller_id")
            .agg(F.call_function("div", F.max("gap"), F.lit(1000)).alias("longest_silence_ms")))


def poller_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poller: what it sent, how much was rejected, its longest silence, and its symbols that never came through.

    Pollers of either table are listed; a record counts once however often it was delivered.
    """
    once = catalog.poller_records(spark, tables_dir).where("poller_id is not null").dropDuplicates(["seq"])
    accepted = F.col("reason").isNull()
    records = session.land(spark, with_validation(once).select(
        "poller_id", "record_ts", accepted.alias("accepted"), F.when(accepted, upper_symbol(F.col("symbol"))).alias("symbol")),
        "judged_poller_records")
    pollers = catalog.feed_pollers(spark, tables_dir)
    counts = records.groupBy("poller_id").agg(
        F.count("*").alias("records"), F.count_if(~F.col("accepted")).alias("rejected"),
        F.max(F.when(F.col("accepted"), F.col("record_ts"))).alias("last_accepted"))
    polled = poller_symbols(pollers).select("poller_id", upper_symbol(F.col("symbol")).alias("symbol"))
    silent = (polled.join(records.where("accepted"), ["poller_id", "symbol"], "left_anti")
              .groupBy("poller_id").agg(F.array_sort(F.collect_set("symbol")).alias("silent_symbols")))
    return (pollers.select("poller_id").union(counts.select("poller_id")).distinct()
            .join(counts, "poller_id", "left").join(longest_silences(records), "poller_id", "left").join(silent, "poller_id", "left")
            .select("poller_id", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
                    "last_accepted", "longest_silence_ms",
                    F.coalesce("silent_symbols", F.array().cast("array<string>")).alias("silent_symbols")))


def repaired_records(records: DataFrame) -> DataFrame:
    """Every rejected record, repaired and judged again: its key, value, reason and reason_left, and the repaired quote.

    Field names may differ in ASCII case, and a missing quote time is taken from fetched_at. The
    quote is null where a reason is left. A record counts once however often it was delivered.
    """
    rejected = (with_validation(records.dropDuplicates(["seq"])).where("reason is not null")
                .select("seq", "key", "value", F.col("reason").alias("_first")))
    fetched = format_iso_instant(F.timestamp_millis(instant_ms(F.col("fetched_at"))))
    absent = (is_blank(F.col("date")) | is_blank(F.col("time"))) & instant_ms(F.col("fetched_at")).isNotNull()

    def filled(name: str, at: int, length: int) -> Column:
        return F.when(absent, F.substring(fetched, at, length)).otherwise(F.col(name))

    again = judge(materialize(with_decoded_payload(rejected, any_case=True),
                              {"date": filled("date", 1, 10), "time": filled("time", 12, 8)}))
    passes = F.col("reason").isNull()
    return again.select("seq", "key", "value", F.col("_first").alias("reason"), F.col("reason").alias("reason_left"),
                        *[F.when(passes, F.col(f)).alias(f) for f in QUOTE_FIELDS])


def replay(records: DataFrame, outcomes: str, topic: dict, quarantine: str) -> DataFrame:
    """Republish repaired records on the input topic and put the others in quarantine; returns all outcomes.

    `topic` holds the arguments of `sinks.write_records`. Each run first writes down the records it
    is about to handle under `outcomes`, so a repeated job sends nothing twice; one that was
    stopped midway sends its run again under the same batch id.
    """
    spark = records.sparkSession

    def complete(step: str) -> list[int]:
        fs, done = session.hadoop_fs(spark, f"{outcomes}/{step}/run=*/_SUCCESS")
        return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(done) or [])

    runs, new = complete("found"), repaired_records(records)
    if runs:
        new = new.join(spark.read.parquet(f"{outcomes}/found").select("seq"), "seq", "left_anti")
    new.write.mode("overwrite").parquet(f"{outcomes}/found/run={len(runs) + 1}")
    for run in set(complete("found")) - set(complete("sent")):
        found = spark.read.parquet(f"{outcomes}/found/run={run}")
        passed = found.where("reason_left is null")
        sinks.write_records(passed.select("key", quote_json().alias("value")), **topic, batch_id=run)
        (found.where("reason_left is not null").select("seq", "key", F.col("value").alias("raw"), "reason", "reason_left")
         .write.mode("overwrite").parquet(f"{quarantine}/run={run}"))
        found.groupBy("reason").count().write.mode("overwrite").parquet(f"{outcomes}/sent/run={run}")
    return spark.read.parquet(f"{outcomes}/found").drop("run")


def replay_dead_letters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replay the rejected records of pollers; topic, quarantine and outcomes are folders under `root`."""
    root = root or session.work_dir(spark, "replay")
    return replay(catalog.poller_records(spark, tables_dir), f"{root}/outcomes", {"target": f"{root}/topic"},
                  f"{root}/quarantine").select("seq", "reason", "reason_left", *QUOTE_FIELDS)
