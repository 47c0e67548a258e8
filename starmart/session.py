"""Session construction and shared scratch storage.

Intermediate tables (cut lineage, streaming checkpoints, incremental state) are written under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting points at shared storage that every
executor can reach; a local temporary folder is only chosen when the session has none configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and partition counts from
# runtime statistics (skew splitting, coalescing, broadcast of measured-small sides).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "starmart",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder. Only a local session may go without one; it gets a temporary folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="starmart-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of one job."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system so any shared store works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    if not exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under a path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a stored schema or a progress marker) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


__all__ = ["build_session", "ensure_checkpoint_dir", "scratch_path", "exists", "list_dir", "stored_bytes",
           "write_text", "read_text", "cut_lineage", "stored", "WorkTables"]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used before a DataFrame is read many times (iterations, several ranks) so that neither a
    re-read nor a lost executor recomputes its whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and continue from the written copy.

    Unlike a checkpoint it gives the planner the true size of the rows, which matters in loops: estimates
    of joins would otherwise multiply from round to round.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Tables stored on the way to a result. Leaving the ``with`` block removes all but those kept.

    Only a table that no later plan reads may be left unkept, since a removed one can't be computed again.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, tuple[str, DataFrame]] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as ``stored`` does and continue from the written copy."""
        path = scratch_path(self._spark, name)
        df.write.parquet(path)
        written = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(written)] = path, written
        return written

    def keep(self, table: DataFrame) -> DataFrame:
        """Leave a stored table in place for the plans that read it."""
        self._paths.pop(id(table))
        return table

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_) -> None:
        for path, _table in self._paths.values():
            hpath = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        self._paths.clear()
