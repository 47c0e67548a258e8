"""Streaming jobs stopped after part of the input and resumed give the batch result."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starmart.streaming import jobs as S
from starmart.warehouse import Warehouse


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stage_in_two_parts(spark, small, table, folder):
    raw = spark.read.parquet(f"{small}/{table}.parquet")
    cut = raw.select(F.percentile_approx(F.col("loaded_at").cast("long"), 0.5)).first()[0]
    early = raw.filter(F.col("loaded_at").cast("long") < cut)
    late = raw.filter(F.col("loaded_at").cast("long") >= cut)
    # whole delivered files per part file, as landed files would be
    early.repartition(4, "source_file").write.parquet(folder)
    return late


def test_streams_resume_without_loss_or_repeats(spark, small):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)   # fewer than there are micro-batches
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    w = Warehouse(spark, small)

    sales_in = f"{root}/sales"
    rest = _stage_in_two_parts(spark, small, "crm_sales_details", sales_in)
    S.stream_clean_sales(spark, sales_in, f"{root}/clean", f"{root}/ck_clean", f"{root}/rules")
    S.stream_daily_revenue(spark, sales_in, f"{root}/daily", f"{root}/ck_daily")
    rest.repartition(4, "source_file").write.mode("append").parquet(sales_in)
    for _ in range(2):  # resume, then a run with nothing new
        counts = S.stream_clean_sales(spark, sales_in, f"{root}/clean", f"{root}/ck_clean", f"{root}/rules")
        S.stream_daily_revenue(spark, sales_in, f"{root}/daily", f"{root}/ck_daily")
    assert counts == []  # the last run had no micro-batch
    kept = S.read_rule_counts(spark, f"{root}/rules")
    assert len(kept) == 8 and sum(c["rows"] for c in kept) == w.sales.count()
    assert sum(c["positive_quantity"] for c in kept) == w.sales.filter("sls_quantity > 0").count()
    assert _same(spark.read.parquet(f"{root}/clean"), w.sales)
    expected = (w.sales.filter(F.col("sls_order_dt").isNotNull())
                .groupBy(F.col("sls_order_dt").alias("order_date"))
                .agg(F.sum("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                     F.max("dwh_create_date").alias("last_loaded")))
    assert _same(spark.read.parquet(f"{root}/daily"), expected)

    cust_in = f"{root}/customers"
    rest = _stage_in_two_parts(spark, small, "crm_cust_info", cust_in)
    S.stream_latest_customers(spark, cust_in, f"{root}/latest", f"{root}/ck_latest", buckets=4)
    rest.repartition(4, "source_file").write.mode("append").parquet(cust_in)
    S.stream_latest_customers(spark, cust_in, f"{root}/latest", f"{root}/ck_latest", buckets=4)
    S.stream_latest_customers(spark, cust_in, f"{root}/latest", f"{root}/ck_latest", buckets=4)
    assert _same(S.read_latest_customers(spark, f"{root}/latest"), w.latest_customers)


def test_late_line_alerts_read_only_the_columns_they_need(spark):
    root = tempfile.mkdtemp(prefix="late-columns-", dir="/tmp")
    # made-up sales lines for the test; amounts are stored as dates, which can't be read as text
    lines = [("in/sales_details.csv", dt.datetime(2024, 3, 1), "20240101", dt.date(2024, 1, 1)),
             ("in/sales_details.csv", dt.datetime(2024, 3, 1), "20240228", dt.date(2024, 1, 1))]
    spark.createDataFrame(lines, "source_file string, loaded_at timestamp, sls_order_dt string, sls_sales date").write.parquet(f"{root}/in")
    S.stream_late_line_alerts(spark, f"{root}/in", f"{root}/table", f"{root}/checkpoint")
    assert [(r.late_lines, r.oldest_order) for r in S.read_alerts(spark, f"{root}/table").collect()] == [(1, dt.date(2024, 1, 1))]
