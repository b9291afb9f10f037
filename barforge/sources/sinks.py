"""Writers for records and tables. Format and options are arguments, so the same
job writes Parquet folders in tests and Kafka topics or JDBC tables in production."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_records(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
                  mode: str = "append", batch_id: int | None = None) -> None:
    """Publish key/value records. For Kafka, `target` is the topic name.

    A stream names its batch: files of a batch go to a folder of their own, which a retry
    replaces, and a broker's records carry the batch in their `batch` header, by which a
    reader knows those that a retry sent again.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        columns = [F.col("key"), F.col("value")]
        if batch_id is not None:
            columns.append(F.array(F.struct(F.lit("batch").alias("key"), F.encode(F.lit(str(batch_id)), "UTF-8").alias("value")))
                           .alias("headers"))
        records.select(*columns).write.format("kafka").options(**opts).option("topic", target).save()
        return
    if batch_id is not None:
        target, mode = f"{target}/batch_id={batch_id}", "overwrite"
    records.write.format(fmt).options(**opts).mode(mode).save(target)


def write_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
                mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Append or overwrite a table; JDBC takes `target` as the table name."""
    opts = dict(options or {})
    if fmt == "jdbc":
        df.write.format("jdbc").options(**opts).option("dbtable", target).mode(mode).save()
        return
    w = df.write.format(fmt).options(**opts).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)


def write_bars(formatted_bars: DataFrame, target: str, fmt: str = "parquet",
               options: dict | None = None, batch_id: int | None = None) -> None:
    """Publish formatted bars as JSON records keyed by symbol (a bar topic, or a folder)."""
    from barforge.operators.encode import encode_bar_json
    write_records(encode_bar_json(formatted_bars), target, fmt, options, batch_id=batch_id)


def write_dead_letters(dead_letters: DataFrame, target: str, fmt: str = "parquet",
                       options: dict | None = None, batch_id: int | None = None) -> None:
    """Publish dead letters as JSON records under each original record's key."""
    from barforge.operators.encode import encode_dead_letter_json
    write_records(encode_dead_letter_json(dead_letters).drop("seq"), target, fmt, options, batch_id=batch_id)
