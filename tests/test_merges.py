"""Tables maintained load by load, and withdrawn deliveries, against tables built in one go."""

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.clock import utc_date
from starmart.plans import silver
from starmart.plans.refresh import PUBLISHED, WarehouseRefresh
from starmart.sources import files
from starmart.sources.feeds import FEEDS, read_table
from starmart.warehouse import Warehouse


def folder(name):
    return tempfile.mkdtemp(prefix=name, dir="/tmp")


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_daily_merges_equal_the_tables_built_at_once(spark, data_dir):
    for name in ("sf0.001", "odd"):
        base = f"{data_dir}/{name}"
        assert counted(jobs.merge_product_changes(spark, base)) == counted(jobs.product_history(spark, base))
        lines = jobs.merge_sales_lines(spark, base).collect()
        assert sum(r.deliveries for r in lines) == jobs.clean_sales(spark, base).count()
        raw = Warehouse(spark, base).feed("crm_sales_details").drop("source_file")
        assert len(lines) == raw.drop("loaded_at").distinct().count()


def test_a_withdrawn_day_leaves_no_trace(spark, data_dir):
    base, source = f"{data_dir}/sf0.001", folder("landed-")
    day = (read_table(spark, base, "crm_cust_info").groupBy(utc_date("loaded_at").alias("day")).count()
           .orderBy(F.desc("count"), F.desc("day")).first().day)
    for feed in FEEDS:
        read_table(spark, base, feed.table).filter(utc_date("loaded_at") != F.lit(day)).write.parquet(f"{source}/{feed.table}.parquet")
    refresh = WarehouseRefresh(spark, base, folder("warehouse-"))
    refresh.run(dt.date(2025, 12, 30))
    before = {name: counted(refresh.table(name)) for name in PUBLISHED}
    report = {r.table_name: (r.row_count, r.removed, r.added) for r in refresh.withdraw(day).collect()}
    for name in PUBLISHED:
        after = counted(refresh.table(name))
        assert report[name] == (after.total(), (before[name] - after).total(), (after - before[name]).total())
    assert report["customer_history"][1] > 0
    refresh.run(dt.date(2025, 12, 31))      # a later refresh must not bring the rows back
    for name in PUBLISHED:
        assert counted(refresh.table(name)) == counted(getattr(jobs, name)(spark, source)), name
    for again in (day, dt.date(2020, 1, 1)):
        assert all((r.removed, r.added) == (0, 0) for r in refresh.withdraw(again).collect())


def test_rows_that_break_a_rule_are_set_aside(spark, data_dir):
    base = f"{data_dir}/odd"
    aside = jobs.enforce_expectations(spark, base).collect()
    failed = {(r.table_name, r.rule): r.failed for r in jobs.check_expectations(spark, base).collect()}
    assert Counter((r.table_name, rule) for r in aside for rule in r.failed_rules) == Counter({k: n for k, n in failed.items() if n})
    assert {len(r.raw_values) for r in aside if r.table_name == "clean_sales"} <= {9}
    strict, w = Warehouse(spark, base, passing_only=True), Warehouse(spark, base)
    assert strict.sales.count() == w.sales.count() - sum(r.table_name == "clean_sales" for r in aside)
    assert strict.fact_sales_current.filter("order_number IS NULL OR NOT quantity > 0").count() == 0
    assert silver.RULES["clean_sales"]
