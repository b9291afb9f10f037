"""Loading the output topics into the tables of a store, each record once.

A record is named by its topic, partition and `seq`, the broker's offset there. Beside the
tables, the store keeps a mark for every topic and partition: how far it is loaded, and how
many records and which checksum of their `seq` that makes. A load looks at stored keys only
where the marks can't vouch for them: after a load that was stopped midway, or where the
input holds earlier records than those that the mark counts.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge import session
from barforge.config import TOPIC_TABLES
from barforge.operators import loader
from barforge.sources import read_table, sinks

RECORD_KEY = ("src_partition", "seq")
MARKS = "loaded_offsets"
KEY_SCHEMA = StructType().add("src_partition", "integer").add("seq", "long")
PROGRESS_SCHEMA = (StructType().add("topic", "string").add("src_partition", "integer").add("high", "long")
                   .add("loaded", "long").add("checksum", "long"))
MARK_SCHEMA = StructType([*StructType().add("version", "long").add("finished", "boolean"), *PROGRESS_SCHEMA])


def read_store(spark: SparkSession, table: str, schema: StructType, fmt: str = "jdbc",
               options: dict | None = None) -> DataFrame:
    """A table that a loader fills."""
    if fmt == "jdbc":
        return read_table(spark, None, schema, fmt, {**(options or {}), "dbtable": table})
    return read_table(spark, table, schema, fmt, options)


class StoreLoader:
    """Loads records into one store, which has one loader at a time.

    For a database the tables are named as they are and `options` hold the connection; for
    files `store` is the folder of the tables.
    """

    def __init__(self, store: str = "", fmt: str = "jdbc", options: dict | None = None):
        self.store, self.fmt, self.options = store.rstrip("/"), fmt, dict(options or {})
        self._written: list[int] = []  # versions of the marks that this loader wrote as files

    def table(self, name: str) -> str:
        return name if self.fmt == "jdbc" else f"{self.store}/{name}"

    def _read_marks(self, spark: SparkSession) -> list[Row]:
        if self.fmt == "jdbc":
            sinks.write_table(spark.createDataFrame([], MARK_SCHEMA), MARKS, self.fmt, self.options)  # creates a missing table
            latest = f"(SELECT * FROM {MARKS} WHERE version = (SELECT max(version) FROM {MARKS})) latest"
            return read_store(spark, latest, MARK_SCHEMA, self.fmt, self.options).collect()
        fs, complete = session.hadoop_fs(spark, f"{self.table(MARKS)}/version-*/_SUCCESS")
        folders = [s.getPath().getParent() for s in fs.globStatus(complete) or []]
        if not folders:
            return []
        latest = max(folders, key=lambda p: int(p.getName().split("-")[1]))
        return spark.read.schema(MARK_SCHEMA).parquet(latest.toString()).collect()

    def _write_marks(self, spark: SparkSession, version: int, finished: bool, marks: list[tuple]) -> None:
        rows = spark.createDataFrame([(version, finished, *m) for m in marks], MARK_SCHEMA).coalesce(1)
        if self.fmt == "jdbc":
            sinks.write_table(rows, MARKS, self.fmt, self.options)
            return
        rows.write.mode("overwrite").parquet(f"{self.table(MARKS)}/version-{version}")
        self._written.append(version)
        while len(self._written) > 2:
            fs, old = session.hadoop_fs(spark, f"{self.table(MARKS)}/version-{self._written.pop(0)}")
            fs.delete(old, True)

    def _stored_keys(self, spark: SparkSession, table: str, ranges: list[tuple]) -> DataFrame:
        """Keys stored in ranges (partition, first, last); a database is asked for each range on its own connection."""
        asked = [f"src_partition = {p} AND seq BETWEEN {first} AND {last}" for p, first, last in ranges]
        if self.fmt == "jdbc":
            more = {k: v for k, v in self.options.items() if k != "url"}
            return spark.read.jdbc(self.options["url"], table, predicates=asked, properties=more).select(*RECORD_KEY)
        return read_store(spark, table, KEY_SCHEMA, self.fmt, self.options).where(" OR ".join(f"({a})" for a in asked))

    def load(self, records: DataFrame) -> dict[str, str]:
        """Append the topics' new records to their tables; returns {topic: table}.

        A load that is repeated, or was stopped midway, adds only what is missing, and records
        may come in any order. Those of other topics are left out.
        """
        spark = records.sparkSession
        marks = self._read_marks(spark)
        version = max((m.version for m in marks), default=0)
        finished = all(m.finished for m in marks)
        known = {(m.topic, m.src_partition): (m.topic, m.src_partition, m.high, m.loaded, m.checksum) for m in marks}
        starts, compare = [], {topic: [] for topic in TOPIC_TABLES}
        after = dict(known)
        for p in _given(records, list(known.values())).collect():
            key = (p.topic, p.src_partition)
            vouched = p.high is not None and (p.earlier == 0 or (p.earlier, p.earlier_checksum) == (p.loaded, p.checksum))
            start = p.high + 1 if vouched else p.first
            starts.append((*key, start))
            if not (vouched and finished) and start <= p.last:
                compare[p.topic].append((p.src_partition, start, p.last))
            if p.high is not None and p.earlier == 0:
                after[key] = (*key, p.last, p.loaded + p.records, p.checksum ^ p.records_checksum)
            elif p.high is None or p.last > p.high:
                after[key] = (*key, p.last, p.records, p.records_checksum)
        self._write_marks(spark, version + 1, False, list(known.values()) or [(None,) * 5])
        begin = F.broadcast(spark.createDataFrame(starts, "topic string, src_partition int, start long"))
        tables = {}
        for topic, rows in loader.route_topics(records, RECORD_KEY).items():
            tables[topic] = table = self.table(TOPIC_TABLES[topic])
            if not known:
                sinks.write_table(rows.limit(0), table, self.fmt, self.options)  # creates a missing table
            new = rows.join(begin.where(F.col("topic") == topic), "src_partition").where("seq >= start").select(*rows.columns)
            if compare[topic]:
                new = new.join(self._stored_keys(spark, table, compare[topic]), list(RECORD_KEY), "left_anti").select(*rows.columns)
            sinks.write_table(new, table, self.fmt, self.options)
        self._write_marks(spark, version + 2, True, list(after.values()) or [(None,) * 5])
        return tables


def _given(records: DataFrame, marks: list[tuple]) -> DataFrame:
    """What the input holds of each topic and partition, in all and up to its mark."""
    marked = F.broadcast(records.sparkSession.createDataFrame(marks, PROGRESS_SCHEMA))  # one row a partition of three topics
    earlier, name = F.col("seq") <= F.col("high"), F.xxhash64("seq")
    return (records.where(F.col("topic").isin(*TOPIC_TABLES)).select("topic", *RECORD_KEY).distinct()
            .join(marked, ["topic", "src_partition"], "left").groupBy("topic", "src_partition", "high", "loaded", "checksum")
            .agg(F.min("seq").alias("first"), F.max("seq").alias("last"), F.count("*").alias("records"),
                 F.bit_xor(name).alias("records_checksum"), F.count_if(earlier).alias("earlier"),
                 F.bit_xor(F.when(earlier, name)).alias("earlier_checksum")))


def load_store(records: DataFrame, store: str = "", fmt: str = "jdbc", options: dict | None = None) -> dict[str, str]:
    """Load the three output topics' records into a store once; see `StoreLoader`."""
    return StoreLoader(store, fmt, options).load(records)
