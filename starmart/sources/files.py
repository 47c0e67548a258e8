"""Table sources and sinks on files: incremental CSV ingest, snapshot refresh with table metadata.

``ingest_csv`` is Spark's own CSV file source, for feeds whose files are well-formed enough for it:
the schema is fixed up front (the file source needs it), files are picked by a case-sensitive
name pattern, folders starting with ``_`` or ``.`` are skipped, each file is read once (tracked by
path in the checkpoint), the header must match the schema (so swapped columns fail the run instead of
binding values to the wrong column), and a line with a wrong field count is kept with its raw text
in ``_corrupt_record``. ``sources.landing`` / ``streaming.landing`` implement the stricter line-level
rules (byte-order marks, refused files, quarantine) on top of the text source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.session import exists, read_text, write_text

CORRUPT = "_corrupt_record"


def csv_schema(columns) -> str:
    return ", ".join(f"{c} string" for c in columns) + f", {CORRUPT} string"


def ingest_csv(spark: SparkSession, folder: str, pattern: str, columns, table: str, checkpoint: str) -> StreamingQuery:
    """Append the rows of every new CSV file matching ``pattern`` under ``folder`` to ``table``.

    Adds ``source_file`` and ``loaded_at`` (the file's modification time). Runs until the files
    present are processed (``availableNow``) and returns the finished query.
    """
    stream = (spark.readStream.schema(csv_schema(columns))
              .option("header", True).option("enforceSchema", False)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
              .csv(folder))
    landed = stream.select(*columns, CORRUPT, F.col("_metadata.file_path").alias("source_file"),
                           F.col("_metadata.file_modification_time").alias("loaded_at"))
    query = (landed.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def refresh_table(df: DataFrame, path: str, layer: str, comment: str, properties: dict | None = None) -> None:
    """Replace a table with ``df`` and record its layer, comment and properties beside it."""
    df.write.mode("overwrite").parquet(path)
    meta = {"layer": layer, "comment": comment, "properties": properties or {}}
    write_text(df.sparkSession, f"{path}/_table.json", json.dumps(meta))


def replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` partitioned ``by`` columns; partitions that it holds rows for are replaced, others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A partitioned table with a fixed schema; empty before its first write."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def swap_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace partitions of a table by rows computed from that same table.

    The rows are first written beside the table. Should the replacement be cut short, ``finish_swap`` repeats it from there, so
    no row is lost that only the table held.
    """
    df.write.mode("overwrite").parquet(f"{path}_staged")
    write_text(df.sparkSession, f"{path}_swap.txt", "staged")
    finish_swap(df.sparkSession, path, *by)


def finish_swap(spark: SparkSession, path: str, *by: str) -> None:
    """Carry out a replacement that was staged and not completed; does nothing without one."""
    if exists(spark, f"{path}_swap.txt") and read_text(spark, f"{path}_swap.txt") == "staged":
        staged = spark.read.parquet(f"{path}_staged")
        # splits partitions much larger than others, which one frequent key can cause
        replace_partitions(staged.hint("rebalance", *by), path, *by)
        write_text(spark, f"{path}_swap.txt", "done")


def switch_partitions(df: DataFrame, path: str, by: str, values: list[int]) -> None:
    """Replace the partitions ``values`` of a table by rows computed from that same table, in one write.

    Each partition has two copies. The rows go to the one that isn't in use, and only then is it put to use, so a
    replacement that is cut short changes nothing.
    """
    used = _copies(df.sparkSession, path)
    switched = used | {str(value): 1 - used.get(str(value), 1) for value in values}
    second = [value for value in values if switched[str(value)] == 1]
    replace_partitions(df.withColumn("copy", F.col(by).isin(second).cast("int")), path, "copy", by)
    write_text(df.sparkSession, f"{path}_copies.json", json.dumps(switched))


def read_switched(spark: SparkSession, path: str, schema: str, by: str, values: list[int] | None = None) -> DataFrame:
    """The copies in use of a table kept by ``switch_partitions``: of all partitions, or of those given."""
    used = {int(value): copy for value, copy in _copies(spark, path).items() if values is None or int(value) in values}
    chosen = [F.col(by).isin([value for value in used if used[value] == copy]) & (F.col("copy") == copy) for copy in (0, 1)]
    return read_partitions(spark, path, f"{schema}, copy int, {by} int").filter(chosen[0] | chosen[1]).drop("copy")


def _copies(spark: SparkSession, path: str) -> dict[str, int]:
    return json.loads(read_text(spark, f"{path}_copies.json")) if exists(spark, f"{path}_copies.json") else {}
