"""Golden cases for the column rules, one input value at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import cleaning as C
from starmart.functions.codes import COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from starmart.plans import silver
from starmart.sources.feeds import BY_TABLE

AS_OF = dt.date(2025, 1, 1)

CASES = [
    (lambda c: C.strip_separator(c), "AW-000-1", "AW0001"),
    (lambda c: C.strip_prefix(c, "NAS"), "NASAW1", "AW1"),
    (lambda c: C.strip_prefix(c, "NAS"), "nasAW1", "nasAW1"),
    (lambda c: C.strip_prefix(c, "NAS"), "NASAW-1", "AW-1"),
    (lambda c: C.category_of(c), "CO-RF-FR-R92", "CO_RF"),
    (lambda c: C.number_after(c), "CO-RF-FR-R92", "FR-R92"),
    (lambda c: C.number_after(c), "CO-RF", ""),
    (lambda c: C.decode_labels(c, MARITAL_STATUS), " s ", "Single"),
    (lambda c: C.decode_labels(c, MARITAL_STATUS), "Single", "n/a"),
    (lambda c: C.decode_labels(c, CRM_GENDER), "Female", "n/a"),
    (lambda c: C.decode_labels(c, ERP_GENDER), " female", "Female"),
    (lambda c: C.decode_labels(c, ERP_GENDER), None, "n/a"),
    (lambda c: C.decode_labels(c, PRODUCT_LINE), "s ", "Other Sales"),
    (lambda c: C.standardize_values(c, COUNTRY_ALIASES), " USA ", "United States"),
    (lambda c: C.standardize_values(c, COUNTRY_ALIASES), "de", "de"),
    (lambda c: C.standardize_values(c, COUNTRY_ALIASES), "  ", "n/a"),
    (lambda c: C.standardize_values(c, COUNTRY_ALIASES), None, "n/a"),
    (lambda c: C.fill_default(C.truncate_to_int(C.to_number(c)), 0), None, 0),
    (lambda c: C.fill_default(C.truncate_to_int(C.to_number(c)), 0), "-5", -5),
    (lambda c: C.fill_default(C.truncate_to_int(C.to_number(c)), 0), "12.5", 12),
    (lambda c: C.fill_default(C.truncate_to_int(C.to_number(c)), 0), "abc", 0),
    (lambda c: C.to_int(c), " 12 ", 12),
    (lambda c: C.to_int(c), "1e5", None),
    (lambda c: C.to_int(c), "abc", None),
    (lambda c: C.to_int(c), "99999999999", None),
    (lambda c: C.parse_compact_date(c), "20240229", dt.date(2024, 2, 29)),
    (lambda c: C.parse_compact_date(c), "0", None),
    (lambda c: C.parse_compact_date(c), "5489", None),
    (lambda c: C.parse_compact_date(c), "20230230", None),
    (lambda c: C.parse_iso_date(c), " 2024-02-29 ", dt.date(2024, 2, 29)),
    (lambda c: C.parse_iso_date(c), "2024-02-30", None),
    (lambda c: C.parse_iso_date(c), "31/12/2024", None),
    (lambda c: C.null_after(C.parse_iso_date(c), AS_OF), "2025-01-01", dt.date(2025, 1, 1)),
    (lambda c: C.null_after(C.parse_iso_date(c), AS_OF), "2025-01-02", None),
]


def test_single_value_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (_, v, _) in enumerate(CASES)], "i int, v string")
    exprs = [F.when(F.col("i") == i, rule(F.col("v")).cast("string")) for i, (rule, _, _) in enumerate(CASES)]
    got = {r.i: r.out for r in df.select("i", F.coalesce(*exprs).alias("out")).collect()}
    for i, (_, value, expected) in enumerate(CASES):
        want = None if expected is None else str(expected)
        assert got[i] == want, (i, value, got[i], want)


# sales, quantity, price -> repaired sales, repaired price
REPAIRS = [
    (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (-20, 2, 10, 20, 10), (25, 2, 10, 20, 10),
    (20, 2, None, 20, 10), (20, 2, -10, 20, 10), (30, 2, -10, 20, 15), (None, 2, -10, 20, None),
    (20, 2, 0, 0, 10), (20, 0, None, 20, None), (None, 2, None, None, None), (-20, 2, None, None, -10),
    (21, 2, 10.5, 20, 10.5), (20, None, 10, 20, 10), (20, -2, 10, -20, 10),
]


@pytest.mark.parametrize("row", REPAIRS)
def test_amount_and_price_repair(spark, row):
    s, q, p, want_s, want_p = row
    as_float = [None if v is None else float(v) for v in (s, q, p)]
    df = spark.createDataFrame([tuple(as_float)], "s double, q double, p double")
    got = df.select(C.repair_amount(F.col("s"), F.col("q"), F.col("p")).alias("s"),
                    C.repair_price(F.col("s"), F.col("q"), F.col("p")).alias("p")).first()
    assert got.s == want_s and got.p == want_p


def test_sales_text_is_parsed_once_per_column(spark):
    columns = BY_TABLE["crm_sales_details"].columns
    raw = spark.range(1).select(*[F.col("id").cast("string").alias(c) for c in columns], F.current_timestamp().alias("loaded_at"))
    plan = silver.clean_sales(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 7         # three dates, three numbers and the customer id


@pytest.mark.parametrize("text", ["20240101\n", "2024011 ", "2024-1-1", " 20240101", "2024011T"])
def test_only_eight_digits_are_a_compact_date(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(C.parse_compact_date("t")).first()[0] is None
