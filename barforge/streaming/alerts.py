"""Live price alerts: each jump is written once, and every symbol's last close is carried on."""

from pyspark.sql import DataFrame, SparkSession

from barforge.operators.alerts import JUMP_PERCENT, last_closes, price_alerts, usable_closes
from barforge.plans.quotes import normalized_quotes
from barforge.session import hadoop_fs


class AlertStream:
    """`foreachBatch` handler: alerts of a batch, given the last closes that the batch before left.

    Alerts and closes are keyed by batch id and overwritten on a retry, so a restart neither
    loses nor repeats an alert. The carried table has one row a symbol.
    """

    def __init__(self, output_path: str, state_path: str, percent: float = JUMP_PERCENT):
        self.output_path, self.state_path, self.percent = output_path.rstrip("/"), state_path.rstrip("/"), percent
        self._written = set()  # state versions this handler wrote in this run

    def _closes_path(self, batch_id: int) -> str:
        return f"{self.state_path}/v={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closes = usable_closes(normalized_quotes(batch)).persist()
        try:
            carried = spark.read.schema(closes.schema).parquet(self._closes_path(batch_id - 1)) if batch_id else None
            alerts = price_alerts(closes, carried, self.percent)
            alerts.write.mode("overwrite").parquet(f"{self.output_path}/batch_id={batch_id}")
            last_closes(closes.union(carried) if batch_id else closes).write.mode("overwrite").parquet(
                self._closes_path(batch_id))
        finally:
            closes.unpersist()
        self._written.add(batch_id)
        self._prune(spark, batch_id - 2)

    def _prune(self, spark: SparkSession, old: int) -> None:
        """Drop closes that no retry can need, if this handler wrote them in this run."""
        if old in self._written:
            fs, path = hadoop_fs(spark, self._closes_path(old))
            fs.delete(path, True)
            self._written.discard(old)


def start_alert_stream(records: DataFrame, output_path: str, checkpoint_path: str, percent: float = JUMP_PERCENT,
                       trigger: dict | None = None):
    """Write every quote whose close jumps by `percent` or more from its symbol's previous one, in seq order."""
    checkpoint = checkpoint_path.rstrip("/")
    return (records.writeStream.foreachBatch(AlertStream(output_path, f"{checkpoint}/closes", percent))
            .option("checkpointLocation", f"{checkpoint}/offsets")
            .trigger(**(trigger or {"availableNow": True})).start())
