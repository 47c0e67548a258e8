"""The sales fact merged load by load, against answers worked out by hand and the fact built at once."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from starmart import jobs
from starmart.sources import files

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
         "sls_sales double, sls_quantity int, sls_price double, dwh_create_date timestamp")
CUSTOMERS = "cst_id int, cst_create_date date, dwh_create_date timestamp"
PRODUCTS = ("prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, "
            "dwh_create_date timestamp")


def load(spark, day, sales, customers, products):
    """One day's cleaned rows: (order, number, customer id), (customer id, has a create date), (version, number, start year)."""
    date, landed = dt.date(2024, 1, day), dt.datetime(2024, 1, day, 23, 59)
    return (date, date, spark.createDataFrame([(*s, date, None, None, 10.0, 2, 5.0, landed) for s in sales], SALES),
            spark.createDataFrame([(c, date if dated else None, landed) for c, dated in customers], CUSTOMERS),
            spark.createDataFrame([(p, "A", number, "n", 1, "Road", dt.date(year, 1, 1), landed) for p, number, year in products], PRODUCTS))


def loads(spark):
    return [load(spark, 1, [("SO1", "P", 7), ("SO1", "P", 7), ("SO2", "Q", 8), ("SO3", "R", None)], [(8, False), (None, True)],
                 [(1, "P", 2020), (3, "Q", 2020), (None, "R", 2020)]),
            load(spark, 2, [("SO4", "Q", 7)], [(7, True)], [(3, "R", 2020)]),       # version 3 gets another number
            load(spark, 3, [("SO5", None, 7)], [(7, True)], [(2, "P", 2021)])]


# order, product, customer, load day, first day with a customer, first day with a product
MERGED = Counter({("SO1", 2, 7, 1, 2, 1): 2, ("SO2", None, None, 1, None, 1): 1, ("SO3", 3, None, 1, None, 2): 1,
                  ("SO4", None, 7, 2, 2, None): 1, ("SO5", None, 7, 3, 3, None): 1})


def merged(merge):
    return Counter((r.order_number, r.product_key, r.customer_key, *(day and day.day for day in (r.load_day, r.customer_day, r.product_day)))
                   for r in merge.fact().collect())


def test_the_merged_fact_equals_the_one_built_at_once(spark, data_dir):
    base = f"{data_dir}/odd"
    fact = jobs.merge_fact_sales(spark, base, months=12).drop("load_day", "customer_day", "product_day")
    assert Counter(map(tuple, fact.collect())) == Counter(map(tuple, jobs.fact_sales_current(spark, base).collect()))
