"""Margin, segment and cube reports on built rows with known answers."""

import datetime as dt
from itertools import combinations

from starmart.plans import reports

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
PRODUCTS = [(1, "Bikes", "Road"), (2, None, "Touring")]


def products(spark):
    return spark.createDataFrame(PRODUCTS, "product_key int, category string, product_line string")


def test_gross_margin(spark):
    lines = [(dt.date(2024, 1, 5), 1, 100.0, 2, 30), (dt.date(2024, 1, 9), 1, 50.0, 1, None), (dt.date(2024, 1, 9), 1, None, 1, 3),
             (dt.date(2024, 2, 1), 2, 0.0, 1, 0), (None, None, 8.0, 1, -2)]
    table = spark.createDataFrame(lines, "order_date date, product_key int, sales_amount double, quantity int, cost int")
    found = {tuple(r) for r in reports.gross_margin_by_category(table, products(spark)).collect()}
    assert found == {(JAN, "Bikes", 100.0, 60.0, 40.0, 40.0, 1, 2), (FEB, None, 0.0, 0.0, 0.0, None, 1, 0),
                     (None, None, 8.0, -2.0, 10.0, 125.0, 1, 0)}


FACT = [("o1", 1, 7, dt.date(2024, 1, 5), 10.0, 1), ("o1", 2, 7, dt.date(2024, 1, 5), None, 2), ("o2", 1, 8, dt.date(2024, 2, 5), 5.0, None),
        (None, None, None, None, 1.0, 1), ("o2", 1, 8, dt.date(2024, 2, 5), 5.0, None)]
FACT_SCHEMA = "order_number string, product_key int, customer_key int, order_date date, sales_amount double, quantity int"


def test_sales_by_segment(spark):
    segments = spark.createDataFrame([(7, 0), (8, 1)], "customer_key int, segment int")
    found = {tuple(r) for r in reports.sales_by_segment(spark.createDataFrame(FACT, FACT_SCHEMA), segments).collect()}
    assert found == {(0, JAN, 10.0, 1, 2, 1), (1, FEB, 10.0, 1, 2, 1), (None, None, 1.0, 0, 1, 0)}


def test_sales_cube(spark):
    customers = spark.createDataFrame([(7, "Germany"), (8, None)], "customer_key int, country string")
    cube = reports.sales_cube(spark.createDataFrame(FACT, FACT_SCHEMA), customers, products(spark))
    attributes = {p: rest for p, *rest in PRODUCTS} | {None: [None, None]}
    expected = {}
    for order, product, customer, day, amount, quantity in FACT:
        row = dict(zip(reports.CUBE, [day and day.replace(day=1), {7: "Germany"}.get(customer), *attributes[product]]))
        for size in range(5):
            for subset in combinations(reports.CUBE, size):
                group = (",".join(subset), *[row[c] if c in subset else None for c in reports.CUBE])
                expected.setdefault(group, []).append((order, customer, amount, quantity))

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    assert {tuple(r) for r in cube.collect()} == {
        (*group, total(r[2] for r in rows), total(r[3] for r in rows), len(rows), len({r[0] for r in rows} - {None}), len({r[1] for r in rows} - {None}))
        for group, rows in expected.items()}
    assert reports.sales_cube(spark.createDataFrame([], FACT_SCHEMA), customers, products(spark)).count() == 0


def test_sales_cube_does_not_copy_orders_per_subset(spark, capsys):
    customers = spark.createDataFrame([(7, "Germany"), (8, None)], "customer_key int, country string")
    reports.sales_cube(spark.createDataFrame(FACT, FACT_SCHEMA), customers, products(spark)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Expand" not in plan


def test_cost_changes_order_ties_by_all_columns(spark):
    day = dt.date(2024, 1, 1)
    rows = [(None, "B", "P", "n", 5, "Road", day), (None, "A", "P", "n", 7, "Road", day), (None, "A", "P", "n", 7, "Road", day), (1, "A", "P", "n", 0, "Road", day)]
    table = spark.createDataFrame(rows, "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date")
    found = [(r.prev_cost, r.cost) for r in reports.product_cost_changes(table).collect()]
    assert sorted(found) == [(5, 0), (7, 5)]
