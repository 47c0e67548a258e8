"""Structured Streaming jobs over a folder of landed feed files.

Each job reads a feed folder with the file source (Parquet files holding landed rows, whole delivered
files per Parquet file), keeps its progress in a checkpoint folder and writes to a table folder. Runs
use ``availableNow``: everything present is processed in one or more micro-batches, then the query
stops; a later run with the same checkpoint continues where the previous one stopped, so a stop
after any micro-batch loses and repeats nothing.

* ``stream_clean_sales``  appends cleaned lines through the exactly-once file sink and stores the
  quality-rule counts of every micro-batch.
* ``stream_daily_revenue`` keeps revenue per order date in streaming state with no watermark, so a
  line arriving a year late still revises its date; each micro-batch rewrites the result table.
* ``stream_quality_counts`` accumulates rule counts per table in streaming state.
* ``stream_latest_customers`` upserts the best row per customer id into a table bucketed by key; only
  the buckets a micro-batch touches are rewritten, and the merge is idempotent, so a replayed batch
  changes nothing.
* ``stream_late_line_alerts`` appends one alert per landed file with late lines; the file source never
  splits a file across micro-batches, so each file is judged whole.
"""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from starmart.functions.clock import utc_date
from starmart.operators import history as H
from starmart.operators.quality import passes
from starmart.plans import silver
from starmart.session import list_dir, read_text, write_text
from starmart.sources.feeds import routed, stored_schema

CLEANERS = {
    "crm_cust_info": ("clean_customers", silver.clean_customers),
    "crm_sales_details": ("clean_sales", silver.clean_sales),
    "erp_loc_a101": ("clean_locations", silver.clean_locations),
    "erp_cust_az12": ("clean_demographics", silver.clean_demographics),
    "erp_px_cat_g1v2": ("clean_categories", silver.clean_categories),
}


def read_feed_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A feed folder as a stream of landed rows, routed by file name; whole files per micro-batch."""
    stream = (spark.readStream.schema(stored_schema(table)).option("maxFilesPerTrigger", files_per_batch)
              .parquet(folder))
    return routed(stream, table)


class _BatchCounts(StreamingQueryListener):
    """Stores what one observation counted in every micro-batch, as a small file per batch."""

    def __init__(self, spark: SparkSession, observation: str, folder: str):
        self._spark, self._observation, self._folder = spark, observation, folder
        self.counts: list[dict] = []
        self.ended = {}

    def onQueryStarted(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event())

    def onQueryProgress(self, event) -> None:
        found = event.progress.observedMetrics.get(self._observation)
        if found is not None:
            counts = found.asDict()
            write_text(self._spark, f"{self._folder}/{event.progress.batchId:09d}.json", json.dumps(counts))
            self.counts.append(counts)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event()).set()


def stream_clean_sales(spark: SparkSession, folder: str, table: str, checkpoint: str, rule_counts: str,
                       files_per_batch: int = 1) -> list[dict]:
    """Append cleaned sales lines to ``table`` exactly once; returns the rule counts of this run's micro-batches.

    The counts of every micro-batch, however many there are, are kept in the folder ``rule_counts``.
    """
    cleaned = silver.clean_sales(read_feed_stream(spark, folder, "crm_sales_details", files_per_batch))
    rules, name = silver.rules_for("clean_sales"), f"clean_sales_rules_{uuid.uuid4().hex}"
    observed = cleaned.observe(name, F.count(F.lit(1)).alias("rows"), *[F.count_if(passes(p)).alias(r) for r, p in rules.items()])
    listener = _BatchCounts(spark, name, rule_counts)
    spark.streams.addListener(listener)
    try:
        query = (observed.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()
        # reports arrive in order but behind the query; its end is the last of them
        listener.ended.setdefault(str(query.runId), threading.Event()).wait(timeout=60)
    finally:
        spark.streams.removeListener(listener)
    return listener.counts


def read_rule_counts(spark: SparkSession, folder: str) -> list[dict]:
    """The stored rule counts of all micro-batches so far, in order."""
    return [json.loads(read_text(spark, f"{folder}/{name}")) for name in list_dir(spark, folder) if name.endswith(".json")]


def stream_daily_revenue(spark: SparkSession, folder: str, table: str, checkpoint: str,
                         files_per_batch: int = 1) -> None:
    """Revenue, lines and latest load per order date, revised by late lines; ``table`` holds the result."""
    sales = silver.clean_sales(read_feed_stream(spark, folder, "crm_sales_details", files_per_batch))
    daily = (sales.filter(F.col("sls_order_dt").isNotNull()).groupBy(F.col("sls_order_dt").alias("order_date"))
             .agg(F.sum("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                  F.max("dwh_create_date").alias("last_loaded")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # complete mode hands over the whole result: one row per order date
        batch.write.mode("overwrite").parquet(table)

    query = (daily.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_quality_counts(spark: SparkSession, folders: dict, table: str, checkpoint: str,
                          files_per_batch: int = 1) -> None:
    """Cumulative passed and failed counts per streamed table and rule, one result folder per table.

    The streams are independent, so all of them are started before any is waited on.
    """
    queries = []
    for raw_table, folder in folders.items():
        name, cleaner = CLEANERS[raw_table]
        rules = silver.rules_for(name)
        cleaned = cleaner(read_feed_stream(spark, folder, raw_table, files_per_batch))
        counts = cleaned.agg(F.count(F.lit(1)).alias("__rows"),
                             *[F.count_if(passes(p)).alias(f"__p{i}") for i, p in enumerate(rules.values())])
        rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"__p{i}").alias("passed"),
                                  (F.col("__rows") - F.col(f"__p{i}")).alias("failed"))
                         for i, r in enumerate(rules)])
        report = counts.select(F.explode(rows).alias("r")).select(
            F.lit(name).alias("table_name"), "r.rule", F.col("r.passed").cast("bigint").alias("passed"),
            F.col("r.failed").cast("bigint").alias("failed"))

        def publish(batch: DataFrame, batch_id: int, path=f"{table}/{name}") -> None:
            batch.write.mode("overwrite").parquet(path)

        queries.append(report.writeStream.outputMode("complete").foreachBatch(publish)
                       .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
    for query in queries:
        query.awaitTermination()


def read_quality_counts(spark: SparkSession, table: str) -> DataFrame:
    parts = [spark.read.parquet(f"{table}/{name}") for name in list_dir(spark, table) if not name.startswith("_")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_latest_customers(spark: SparkSession, folder: str, table: str, checkpoint: str,
                            buckets: int = 16, files_per_batch: int = 1) -> None:
    """Upsert the latest cleaned row per customer id into a keyed table bucketed by id."""
    customers = silver.clean_customers(read_feed_stream(spark, folder, "crm_cust_info", files_per_batch))
    columns = silver.CUSTOMER_COLUMNS
    bucket_of = F.pmod(F.hash("cst_id"), F.lit(buckets))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        best = silver.latest_customers(batch).withColumn("bucket", bucket_of)
        touched = [r.bucket for r in best.select("bucket").distinct().collect()]  # at most `buckets` values
        if not touched:
            return
        existing = [n for n in list_dir(spark, table) if n.startswith("bucket=")]
        merged = best
        if existing:
            stored = spark.read.parquet(table).filter(F.col("bucket").isin(touched))
            merged = stored.unionByName(best)
        merged = H.latest_per_key(merged, "cst_id", ["cst_create_date", "dwh_create_date"], columns) \
            .withColumn("bucket", bucket_of)
        # stage first: Spark will not overwrite the partitions it is reading from
        staging = f"{checkpoint}/_staging/batch={batch_id}"
        merged.write.mode("overwrite").parquet(staging)
        (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table))

    query = (customers.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest_customers(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*silver.CUSTOMER_COLUMNS)


def stream_late_line_alerts(spark: SparkSession, folder: str, table: str, checkpoint: str,
                            late_days: int = 30, files_per_batch: int = 1) -> None:
    """Append one alert per landed sales file that holds lines ordered more than ``late_days`` before landing."""
    sales = silver.clean_sales(read_feed_stream(spark, folder, "crm_sales_details", files_per_batch),
                               keep=("source_file",))
    # a micro-batch is computed as it is handed over, so columns left in would be read and repaired for nothing
    sales = sales.select("source_file", "dwh_create_date", "sls_order_dt")
    late = F.datediff(utc_date("dwh_create_date"), F.col("sls_order_dt")) > late_days

    def alert(batch: DataFrame, batch_id: int) -> None:
        per_file = (batch.groupBy("source_file")
                    .agg(F.max("dwh_create_date").alias("loaded_at"), F.count_if(late).alias("late_lines"),
                         F.count(F.lit(1)).alias("lines"), F.min(F.when(late, F.col("sls_order_dt"))).alias("oldest_order"))
                    .filter(F.col("late_lines") > 0)
                    .withColumn("batch", F.lit(batch_id)))
        # one partition per micro-batch: a replayed batch replaces its own alerts
        (per_file.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(table))

    query = (sales.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    schema = "source_file string, loaded_at timestamp, late_lines bigint, lines bigint, oldest_order date"
    if not any(n.startswith("batch=") for n in list_dir(spark, table)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select("source_file", "loaded_at", "late_lines", "lines", "oldest_order")
