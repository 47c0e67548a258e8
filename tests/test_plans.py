"""Physical-plan checks: no Python evaluation in the warehouse plans, pushed filters, pruned columns."""

import pytest

from starmart import jobs
from starmart.operators.similarity import similar_pairs
from starmart.plans import reports
from starmart.session import stored_bytes
from starmart.sources.feeds import dealt_by, read_table

JVM_ONLY = ["clean_customers", "clean_products", "clean_sales", "clean_locations", "clean_demographics",
            "clean_categories", "latest_customers", "customer_history", "product_history", "fact_sales",
            "fact_sales_current", "dim_customers", "dim_products", "sales_by_country", "order_totals"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_routing_filter_reaches_the_scan(spark, small):
    plan = jobs.clean_sales(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(source_file,sales_details.csv)" in plan


def test_narrow_report_reads_only_its_columns(spark, small):
    plan = _plan(jobs.daily_load_volume(spark, small))
    assert "ReadSchema: struct<source_file:string,loaded_at:timestamp>" in plan


def test_lines_are_dealt_over_more_tasks_as_their_table_grows(spark, small):
    rows = read_table(spark, small, "crm_sales_details")
    assert dealt_by(rows, "sls_cust_id", small, "crm_sales_details") is rows
    size = stored_bytes(spark, f"{small}/crm_sales_details.parquet")
    dealt = dealt_by(rows, "sls_cust_id", small, "crm_sales_details", bytes_per_task=size // 50)
    assert dealt.rdd.getNumPartitions() >= 50 and dealt.count() == rows.count()


def test_names_are_not_gathered_on_the_driver(spark):
    items = spark.range(20).selectExpr("id AS k", "id % 2 AS day", "array('abc', 'bcd') AS grams")
    plan = _plan(similar_pairs(items, "k", "day", "grams", 0.8))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_repeated_rows_are_counted_in_one_shuffle(spark, small):
    plan = _plan(reports.duplicate_rows("rows", spark.read.parquet(f"{small}/crm_sales_details.parquet")))
    assert plan.count("Exchange hashpartitioning") == 1
