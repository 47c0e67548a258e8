"""Reports on small built tables whose results were worked out by hand."""

import datetime as dt

import pytest

from starmart.plans import gold, reports, silver
from starmart.operators import history as H


def day(month, n=1, year=2024):
    return dt.date(year, month, n)


def at(month, n=1, hour=6):
    return dt.datetime(2024, month, n, hour)


def values(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expect(df, *rows):
    assert values(df) == sorted(rows, key=repr)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [("o1", 1, 7, day(1, 5), 10.0, 2), ("o1", 2, 7, day(1, 5), None, 1), ("o2", 1, 7, day(3, 1), 4.0, 1), ("o3", 1, 8, day(3, 2), 6.0, None),
            ("o4", None, None, day(3, 2), 5.0, 1), ("o5", 2, 8, None, 7.0, 3)]
    return spark.createDataFrame(rows, "order_number string, product_key int, customer_key int, order_date date, sales_amount double, quantity int")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(7, "Germany", day(1, 5, 1999)), (8, None, day(3, 3, 1959))], "customer_key int, country string, birthdate date")


@pytest.fixture(scope="module")
def products(spark):
    rows = [(1, "P", "Bikes", "Road", day(1)), (2, "P", "n/a", "Touring", day(2)), (3, None, "x", "Road", None), (4, None, "x", "Road", None), (5, "Q", "x", "Road", None)]
    return spark.createDataFrame(rows, "product_key int, product_number string, category string, product_line string, start_date date")


def test_monthly_sales_by_category(fact, products):
    expect(reports.monthly_sales_by_category(fact, products), (day(1), "Bikes", 10.0, 2, 1), (day(1), "n/a", None, 1, 1),
           (day(3), "Bikes", 10.0, 1, 2), (day(3), None, 5.0, 1, 1), (None, "n/a", 7.0, 3, 1))


def test_sales_by_product_line(fact, products):
    expect(reports.sales_by_product_line(fact, products), ("Road", 2024, 20.0, 3, 3), ("Touring", 2024, None, 1, 1), (None, 2024, 5.0, 1, 1),
           ("Touring", None, 7.0, 3, 1))


def test_sales_by_age_band(fact, customers):
    # customer 7 turns 25 on the day of its first order; customer 8 is a day short of 65
    expect(reports.sales_by_age_band(fact, customers), ("25-34", 14.0, 3, 1), ("55-64", 6.0, 1, 1), ("unknown", 12.0, 2, 1))


def test_product_line_mix_by_country(fact, customers, products):
    expect(reports.product_line_mix_by_country(fact.filter("customer_key IS NOT NULL"), customers, products), ("Germany", "Road", 14.0, 1.0),
           ("Germany", "Touring", 0.0, 0.0), (None, "Road", 6.0, 6 / 13), (None, "Touring", 7.0, 7 / 13))


def test_cohorts_and_returning_customers(fact):
    expect(reports.cohort_retention(fact), (day(1), 0, 1, 1, 1.0), (day(1), 2, 1, 1, 1.0), (day(3), 0, 1, 1, 1.0))
    expect(reports.new_vs_returning_sales(fact), (day(1), 10.0, 0.0, 1, 0), (day(3), 6.0, 4.0, 1, 1))


def test_running_revenue(fact):
    expect(reports.running_revenue_by_customer(fact), (7, day(1, 5), 10.0, 10.0, 1), (7, day(3, 1), 4.0, 14.0, 2), (8, day(3, 2), 6.0, 6.0, 1))


def test_duplicate_product_numbers(products):
    expect(reports.duplicate_product_numbers(products), ("P", 2, [1, 2], day(2)))


CUSTOMER = ("cst_id int, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, "
            "cst_create_date date, dwh_create_date timestamp")
PRODUCT = ("prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date, "
           "dwh_create_date timestamp")
CATEGORY = "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp"


@pytest.fixture(scope="module")
def versions(spark):
    """Cleaned product rows: version 10 is sent again at a new cost, and one row has no id."""
    rows = [(10, "AA", "P", "one", 5, "Road", day(1), None, at(1)), (10, "AA", "P", "one", 6, "Road", day(1), None, at(2)),
            (11, "BB", "P", "two", 7, "n/a", day(2), None, at(1)), (None, "CC", "R", "three", 1, "Road", None, None, at(1))]
    return spark.createDataFrame(rows, PRODUCT)


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame([("AA", "Bikes", None, "Yes", at(1)), ("AA", "Cycles", "Road", "No", at(3)), (None, "x", "y", "z", at(1))], CATEGORY)


def test_unified_products_and_their_history(versions, categories):
    unified = silver.unify_products(versions, categories)
    shown = [r[:2] + r[5:] for r in values(unified)]
    assert sorted(shown, key=repr) == sorted([
        (10, "P", 5, "Road", "Bikes", "n/a", "Yes", at(1)), (10, "P", 5, "Road", "Cycles", "Road", "No", at(1)),
        (10, "P", 6, "Road", "Bikes", "n/a", "Yes", at(2)), (10, "P", 6, "Road", "Cycles", "Road", "No", at(2)),
        (11, "P", 7, "n/a", "n/a", "n/a", "n/a", at(1)), (None, "R", 1, "Road", "n/a", "n/a", "n/a", at(1))], key=repr)
    history = silver.product_history(versions, categories)
    expect(history.select("product_key", "cost", "category", H.START, H.END), (10, 5, "Cycles", at(1), at(2)), (10, 6, "Cycles", at(2), None),
           (11, 7, "n/a", at(1), None))
    expect(gold.dim_products(history), (10, "P", "one", "AA", "Cycles", "Road", "No", 6, "Road", day(1)),
           (11, "P", "two", "BB", "n/a", "n/a", "n/a", 7, "n/a", day(2)))
    expect(reports.product_dim_as_of(history, at(1, 15)).select("product_key", "cost"), (10, 5), (11, 7))


def test_facts_take_keys_from_all_versions_or_current_ones(spark, versions, categories):
    history = silver.product_history(versions, categories)
    lines = [("o1", "P", 7, day(1), None, None, 1.0, 1, 1.0, at(1)), ("o2", "p", 9, day(1), None, None, 2.0, 1, 2.0, at(1)), (None, None, None, None, None, None, None, None, None, at(1))]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
                                         "sls_sales double, sls_quantity int, sls_price double, dwh_create_date timestamp")
    owners = spark.createDataFrame([(7,), (7,), (8,)], "customer_key int")  # customer 7 has two versions
    unmatched = [("o2", None, None, 2.0), (None, None, None, None)]
    columns = ("order_number", "product_key", "customer_key", "sales_amount")
    expect(gold.fact_sales(sales, owners, history).select(*columns), *[("o1", 10, 7, 1.0)] * 4, *[("o1", 11, 7, 1.0)] * 2, *unmatched)
    expect(gold.fact_sales_current(sales, owners.distinct(), history).select(*columns), ("o1", 11, 7, 1.0), *unmatched)


def test_coverage_and_integrity(spark, versions, categories):
    expect(reports.category_coverage(versions, categories), ("AA", 2, 1, True, "Cycles"), ("BB", 1, 1, False, None), ("CC", 1, 1, False, None))
    latest = spark.createDataFrame([(7, "K1"), (8, None)], "cst_id int, cst_key string")
    sales = spark.createDataFrame([(7, "P"), (7, "p"), (None, None)], "sls_cust_id int, sls_prd_key string")
    born, lives = spark.createDataFrame([("K1",), ("K1",)], "cid string"), spark.createDataFrame([("K2",), (None,)], "cid string")
    expect(reports.referential_integrity(sales, latest, versions, born, lives, categories), ("sales_customer", 3, 1), ("sales_product", 3, 2),
           ("customer_demographics", 2, 1), ("customer_location", 2, 2), ("product_category", 4, 2))


def test_rejections_and_conflicts(spark, versions, categories):
    rows = [(1, "K", "Ann", "A", "n/a", "n/a", day(2), at(2)), (1, "K", "Ann", None, "n/a", "n/a", day(2), at(3)), (1, "K", "Ann", None, "n/a", "n/a", day(2), at(4)),
            (1, "K", "Eve", "A", "n/a", "n/a", day(1), at(1)), (2, "L", "Bo", "B", "n/a", "n/a", day(2), at(1)), (2, "L", "Bo", "B", "n/a", "n/a", day(2), at(2)),
            (None, "M", None, None, "n/a", "n/a", None, at(1)), (3, "M", None, None, "n/a", "n/a", None, at(1))]
    table = spark.createDataFrame(rows, CUSTOMER)
    expect(reports.conflicting_customer_versions(table), (1, day(2), 2, 3))
    expect(reports.merge_rejections(table, silver.unify_products(versions, categories)), ("latest_customers", "null_key", 1),
           ("latest_customers", "null_sequence", 1), ("product_history", "null_key", 1), ("product_history", "null_sequence", 0))


def test_change_log(spark):
    rows = [(1, "Male", "Single", None, None, at(1)), (1, "Male", "Married", "Germany", day(5), at(2)), (1, "Male", "Married", None, day(5), at(3)), (2, "n/a", "n/a", None, None, at(1))]
    table = spark.createDataFrame(rows, f"customer_key int, gender string, marital_status string, country string, birthdate date, {H.START} timestamp")
    expect(reports.customer_change_log(table), (1, at(2), "marital_status", "Single", "Married"), (1, at(2), "country", None, "Germany"),
           (1, at(2), "birthdate", None, "2024-05-01"), (1, at(3), "country", "Germany", None))


def test_raw_audits(spark):
    people = spark.createDataFrame([("S", " f"), ("d", "U"), ("d", " "), (None, "U ")], "cst_marital_status string, cst_gndr string")
    lines = spark.createDataFrame([("Road",), ("r",)], "prd_line string")
    genders = spark.createDataFrame([("female",), ("x",), ("x",)], "gen string")
    expect(reports.unmapped_code_report(people, lines, genders), ("cst_marital_status", "d", 2), ("cst_gndr", "U", 1), ("cst_gndr", "U ", 1),
           ("prd_line", "Road", 1), ("gen", "x", 2))
    raw = spark.createDataFrame([("é日", None, "f", at(1)), ("  ", None, "f", at(1)), ("a", None, "f", at(1)), ("a", None, "f", at(1)), (None, None, "f", at(1))],
                                "a string, b string, source_file string, loaded_at timestamp")
    expect(reports.column_profile("t", raw), ("t", "a", 5, 1, 1, 3, 1, 2), ("t", "b", 5, 5, 0, 0, None, None))


def test_rule_failures(spark):
    cleaned = {"clean_sales": spark.createDataFrame([(None, 1, "f1", at(1)), ("o", 0, "f1", at(1)), ("o", None, "f2", at(2)), ("o", 1, "f3", at(2))],
                                                    "sls_ord_num string, sls_quantity int, source_file string, dwh_create_date timestamp")}
    expect(reports.expectation_failures_by_file(cleaned), ("clean_sales", "valid_sls_ord_num", "f1", 1, 2), ("clean_sales", "positive_quantity", "f1", 1, 2),
           ("clean_sales", "positive_quantity", "f2", 1, 1))
