"""Jobs that write tables: the loader, the date-partitioned backfill, and the merge
of fresh bars into the stored bar table.

Targets are folder arguments; when a caller gives none, the job writes under the
cluster's shared folder (`spark.checkpoint.dir`).
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import session
from barforge.config import MINUTE, TOPIC_TABLES
from barforge.functions.times import day_of, parse_iso_instant
from barforge.operators import bars as B
from barforge.operators import loader, serving
from barforge.plans import catalog
from barforge.plans.quotes import landed_normalized
from barforge.schemas import BAR_COLUMNS, SERVED_BAR_SCHEMA

BAR_KEY = ["symbol", "window_start", "window_label"]


def load_tables(records: DataFrame, tables_root: str) -> dict[str, str]:
    """Route the three output topics into their tables (overwriting them); returns the paths."""
    paths = {}
    for topic, rows in loader.route_topics(records).items():
        path = f"{tables_root.rstrip('/')}/{TOPIC_TABLES[topic]}"
        rows.write.mode("overwrite").parquet(path)
        paths[topic] = path
    return paths


def load_serving_tables(spark: SparkSession, tables_dir: str, tables_root: str | None = None) -> DataFrame:
    """Load the bar and dead-letter tables from topic_records; returns the 1-minute table."""
    root = tables_root or session.work_dir(spark, "serving_tables")
    paths = load_tables(catalog.topic_records(spark, tables_dir), root)
    from barforge.config import MINUTE_TOPIC
    return spark.read.parquet(paths[MINUTE_TOPIC])


def backfill_bars(bar_rows: DataFrame, target: str) -> None:
    """Write bars partitioned by bar_date, replacing only the dates present in `bar_rows`."""
    (bar_rows.withColumn("bar_date", day_of(F.col("window_start"))).hint("rebalance", "bar_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bar_date").parquet(target))


def backfill_minute_bars(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Recompute 1-minute bars from the whole quote history into a date-partitioned table.

    Returns the recomputed dates as read back from the table.
    """
    target = target or session.work_dir(spark, "minute_bar_history", fresh=False)
    _, quotes = landed_normalized(spark, tables_dir)
    backfill_bars(B.minute_bars(quotes), target)
    written = spark.read.parquet(target)
    dates = quotes.select(day_of(F.when(F.col("event_time_ms") > 0,
                                        F.timestamp_millis("event_time_ms"))
                                 .otherwise(F.col("record_ts"))).alias("bar_date")).distinct()
    return written.join(dates, "bar_date", "left_semi").select(*BAR_COLUMNS, "bar_date")


def merge_bars(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert: a key in `source` takes the source row; other target rows stay. One row per key.

    A full outer join on the bar key; both sides hold one row per key.
    """
    cols = [f.name for f in SERVED_BAR_SCHEMA.fields]
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_source"))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    cond = [F.col(f"s_{k}") == F.col(f"t_{k}") for k in BAR_KEY]
    j = s.join(t, cond[0] & cond[1] & cond[2], "full_outer")
    take_source = F.coalesce(F.col("_in_source"), F.lit(False))
    return j.select(*[F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols])


def _pointers(spark: SparkSession, table_root: str) -> list[str]:
    """Names of a table's snapshot pointers, oldest first."""
    fs, pointers = session.hadoop_fs(spark, f"{table_root.rstrip('/')}/_pointers")
    if not fs.exists(pointers):
        return []
    return sorted(name for st in fs.listStatus(pointers) if not (name := st.getPath().getName()).startswith("."))


def _day_folders(spark: SparkSession, table_root: str) -> dict[str, str] | None:
    """{day folder name: its path} of the current snapshot, or None before the first."""
    names = _pointers(spark, table_root)
    if not names:
        return None
    jvm = spark.sparkContext._jvm
    fs, pointer = session.hadoop_fs(spark, f"{table_root.rstrip('/')}/_pointers/{names[-1]}")
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(pointer), "UTF-8"))
    paths = list(iter(reader.readLine, None))
    reader.close()
    return {path.rsplit("/", 1)[1]: path for path in paths}


def publish_snapshot(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Replace the days that `df` holds bars of, and make the result current with one rename.

    A snapshot is a small file that lists one folder a day; folders of other days are taken over
    from the snapshot before. Readers follow the highest number, so they see the old snapshot
    or the new one, never a half-written table, and nothing is rewritten in place. A table has
    one writer at a time. Returns the folder of the written days.
    """
    root = table_root.rstrip("/")
    written = f"{root}/data-{uuid.uuid4().hex}"
    serving.partition_by_day(df, written)
    fs, folder = session.hadoop_fs(spark, written)
    days = [d for st in fs.listStatus(folder) if (d := st.getPath().getName()).startswith(serving.PARTITION_COLUMN)]
    paths = {**(_day_folders(spark, root) or {}), **{d: f"{written}/{d}" for d in days}}
    jvm = spark.sparkContext._jvm
    last = _pointers(spark, root)[-1:]
    name = f"{int(last[0].split('-')[0]) + 1 if last else 1:015d}-{uuid.uuid4().hex}"
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/_pointers/.{name}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray("".join(f"{p}\n" for _, p in sorted(paths.items())).encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{root}/_pointers/{name}")):
        raise RuntimeError(f"could not publish snapshot {name}")
    return written


def read_snapshot(spark: SparkSession, table_root: str, days: set[str] | None = None) -> DataFrame | None:
    """The current snapshot of a table written by `publish_snapshot`, or None.

    `days` names the day folders to read (`bar_date=2025-06-02`); without it all are read.
    """
    folders = _day_folders(spark, table_root)
    if folders is None:
        return None
    paths = [path for day, path in folders.items() if days is None or day in days]
    if not paths:
        return spark.createDataFrame([], SERVED_BAR_SCHEMA)
    return spark.read.schema(SERVED_BAR_SCHEMA).parquet(*paths)


def upsert_bars(spark: SparkSession, table_root: str, fresh: DataFrame) -> None:
    """Merge formatted bars into a snapshot table, reading and rewriting only the days they fall on."""
    day = F.coalesce(day_of(parse_iso_instant(F.col("window_start"))).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    days = {f"{serving.PARTITION_COLUMN}={r.day}" for r in fresh.select(day.alias("day")).distinct().collect()}
    publish_snapshot(spark, merge_bars(read_snapshot(spark, table_root, days), fresh), table_root)


def upsert_minute_bars(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                       now: Column | None = None) -> DataFrame:
    """Merge freshly computed closed 1-minute bars into the stored bar table.

    A new table starts from the stored bars, one per key. Returns the merged table as read back.
    """
    from barforge.plans.jobs import admitted_bars
    root = table_root or session.work_dir(spark, "minute_bar_table")
    records, quotes = landed_normalized(spark, tables_dir)
    fresh = session.land(spark, B.format_bars(admitted_bars(records, quotes, MINUTE), MINUTE["label"], now), "fresh_bars")
    if read_snapshot(spark, root) is None:
        publish_snapshot(spark, serving.dedup_served_bars(catalog.served_bars_1m(spark, tables_dir)), root)
    upsert_bars(spark, root, fresh)
    return read_snapshot(spark, root)
