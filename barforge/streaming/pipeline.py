"""The aggregator as one call: dead letters, 1-minute bars and daily bars from one quote source.

One streaming query decodes each record once and feeds all outputs. Every output keeps its own
progress under its own checkpoint folder, so after a stop the batch that was under way is
finished where it was not, and left alone where it was.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import DAILY_TOPIC, DAY, DEAD_LETTER_TOPIC, MINUTE, MINUTE_TOPIC, TOPIC_TABLES
from barforge.operators.normalize import normalize_quotes
from barforge.operators.validate import split_judged, with_validation
from barforge.sources import sinks, stream_quote_records
from barforge.streaming.bars import ExactBarStream, seq_bounds, timed_quotes


class Aggregator:
    """`foreachBatch` handler: decodes and times a batch once, then gives its dead letters and quotes to the outputs.

    All series place quotes by the same `basis`. `dead_letters` takes (rows, batch_id) and must bear being called again with the same batch.
    """

    def __init__(self, series: list[ExactBarStream], dead_letters, basis: str = "event"):
        self.series, self.dead_letters, self.basis = series, dead_letters, basis

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        judged = with_validation(batch)
        # of valid records only the decoded fields are needed from here on
        judged = judged.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        valid, dead = split_judged(judged)
        try:
            self.dead_letters(dead, batch_id)
            with timed_quotes(normalize_quotes(valid), seq_bounds(judged), self.basis) as timed:
                for series in self.series:
                    series.take(timed, batch_id)
        finally:
            judged.unpersist()


def _start(records: DataFrame, aggregator: Aggregator, outputs, checkpoint_root: str, trigger: dict | None) -> dict:
    query = (records.writeStream.foreachBatch(aggregator)
             .option("checkpointLocation", f"{checkpoint_root}/offsets")
             .trigger(**(trigger or {"availableNow": True})).start())
    return dict.fromkeys(outputs, query)


def start_pipeline(spark: SparkSession, source: str, output_root: str, checkpoint_root: str,
                   fmt: str = "parquet", options: dict | None = None, trigger: dict | None = None,
                   late_root: str | None = None, basis: str = "event") -> dict:
    """Start the three outputs as tables; returns {table name: StreamingQuery}, one query for all.

    Each batch of a table has its own folder, which a retry replaces.
    """
    out, chk = output_root.rstrip("/"), checkpoint_root.rstrip("/")
    minute, daily, dead = (TOPIC_TABLES[t] for t in (MINUTE_TOPIC, DAILY_TOPIC, DEAD_LETTER_TOPIC))
    late = f"{late_root.rstrip('/')}/late_1m" if late_root else None
    aggregator = Aggregator(
        [ExactBarStream(MINUTE, f"{out}/{minute}", f"{chk}/{minute}", late, basis),
         ExactBarStream(DAY, f"{out}/{daily}", f"{chk}/{daily}", None, basis)],
        lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{out}/{dead}/batch_id={batch_id}"), basis)
    return _start(stream_quote_records(spark, source, fmt, options), aggregator, (dead, minute, daily), chk, trigger)


def start_publishing(spark: SparkSession, source: str, topics: dict, checkpoint_root: str, fmt: str = "parquet",
                     options: dict | None = None, trigger: dict | None = None, basis: str = "event") -> dict:
    """Publish closed bars and dead letters as keyed JSON on the three output topics.

    `topics` says how: its `fmt` and `options` go to the writer, and for anything but Kafka its
    `root` is the folder that holds one folder a topic. Returns {topic: StreamingQuery}, one query
    for all. A batch stopped midway is published again: in files it replaces itself, and a
    broker's records name it in their `batch` header.
    """
    chk = checkpoint_root.rstrip("/")

    def to(topic: str) -> dict:
        target = topic if topics["fmt"] == "kafka" else f"{topics['root'].rstrip('/')}/{topic}"
        return {"target": target, "fmt": topics["fmt"], "options": topics.get("options")}

    aggregator = Aggregator(
        [ExactBarStream(spec, None, f"{chk}/{topic}", basis=basis, topic=to(topic))
         for topic, spec in ((MINUTE_TOPIC, MINUTE), (DAILY_TOPIC, DAY))],
        lambda rows, batch_id: sinks.write_dead_letters(rows, **to(DEAD_LETTER_TOPIC), batch_id=batch_id), basis)
    return _start(stream_quote_records(spark, source, fmt, options), aggregator,
                  (MINUTE_TOPIC, DAILY_TOPIC, DEAD_LETTER_TOPIC), chk, trigger)
