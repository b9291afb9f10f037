"""Session settings and shared folders.

Jobs that write intermediate tables, checkpoints or outputs put them under the
folder the cluster names in `spark.checkpoint.dir`, so that every executor sees
them and they survive the loss of any one machine. A job never picks a
machine-local folder by itself.
"""

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings for running the jobs at scale. The results do not depend on them.
RECOMMENDED_CONF = {
    # collected timestamps and ad-hoc SQL read in UTC, like the data's days
    "spark.sql.session.timeZone": "UTC",
    # re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions (the stream-time join back on seq), broadcast small build sides
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # scan splits of about one Parquet row group
    "spark.sql.files.maxPartitionBytes": "256m",
    # streaming state (seq dedup of the loader, watermark windows) can outgrow
    # executor memory; RocksDB keeps it on local disk with changelog checkpoints
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

DECODE_TASKS = "spark.barforge.decodeTasks"


def build_session(master: str | None = None, app_name: str = "barforge",
                  conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (`spark.checkpoint.dir`); an error when it is unset."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return d.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job under the shared folder; a new one per run when `fresh`."""
    base = f"{shared_dir(spark)}/barforge/{name}"
    return f"{base}/run-{uuid.uuid4().hex}" if fresh else base


def spread(records):
    """Records dealt evenly over the number of tasks that `spark.barforge.decodeTasks` names; unset, as they are.

    A table of few files is decoded by few tasks. Tables of many files need no setting: it costs
    a shuffle of the raw payloads.
    """
    tasks = records.sparkSession.conf.get(DECODE_TASKS, None)
    return records.repartition(int(tasks)) if tasks else records


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) of a path, through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_landed: ContextVar[list[str] | None] = ContextVar("landed", default=None)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Delete the intermediate tables of the jobs that are called in this block when it ends.

    A returned DataFrame may read such tables, so write or collect it inside the block:

        with temporary_tables(spark):
            jobs.admitted_minute_bars(spark, tables).write.parquet(target)
    """
    paths: list[str] = []
    token = _landed.set(paths)
    try:
        yield
    finally:
        _landed.reset(token)
        for path in paths:
            fs, folder = hadoop_fs(spark, path)
            fs.delete(folder, True)


def land(spark: SparkSession, df, name: str, keep: bool = False):
    """Write `df` once as a Parquet table in the shared folder and return it read back.

    Jobs that read the same derived rows in several branches (decoded quotes read
    by a prefix scan, a window and a scalar subquery) land them first: the JSON is
    parsed once, each branch scans only the columns it needs, and a lost executor
    recomputes from the table instead of from the raw records. The table stays until
    a surrounding `temporary_tables` block ends, or for good with `keep`.
    """
    path = work_dir(spark, name)
    if not keep and (paths := _landed.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
