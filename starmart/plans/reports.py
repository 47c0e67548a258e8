"""Reports over the warehouse: sales analytics, data-quality audits and lineage checks.

Every report is one declarative plan over the silver and gold DataFrames. Aggregations run with
partial (map-side) aggregation, per-key windows first reduce a key to one row per day, and no report
collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import cleaning as C
from starmart.functions.clock import utc_date, utc_instant
from starmart.functions.codes import CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, UNKNOWN
from starmart.operators import history as H
from starmart.operators import quality as Q
from starmart.operators.ranking import rank_by
from starmart.plans import silver
from starmart.session import cut_lineage, stored
from starmart.sources.feeds import FEEDS, LANDING_COLUMNS


def month_of(c: Column | str) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(C.col_(c), "month")


def sum_or_null(c: Column | str) -> Column:
    """SUM ignoring NULLs; NULL when every value is NULL."""
    return F.sum(C.col_(c))


def sum_or_zero(c: Column | str) -> Column:
    return F.coalesce(F.sum(C.col_(c)), F.lit(0.0))


# ---------------------------------------------------------------- sales analytics on the current fact

def with_customer(fact: DataFrame, dim_customers: DataFrame, *cols: str) -> DataFrame:
    d = dim_customers.select(F.col("customer_key").alias("__ck"), *cols)
    return fact.join(d, fact["customer_key"] == d["__ck"], "left").drop("__ck")


def with_product(fact: DataFrame, dim_products: DataFrame, *cols: str) -> DataFrame:
    d = dim_products.select(F.col("product_key").alias("__pk"), *cols)
    return fact.join(d, fact["product_key"] == d["__pk"], "left").drop("__pk")


def sales_by_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, lines, orders and customers per current customer country (NULL country grouped)."""
    return (with_customer(fact, dim_customers, "country").groupBy("country")
            .agg(sum_or_null("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_number").alias("orders"),
                 F.countDistinct("customer_key").alias("customers")))


def monthly_sales_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    return (with_product(fact, dim_products, "category")
            .groupBy(month_of("order_date").alias("month"), "category")
            .agg(sum_or_null("sales_amount").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("lines")))


def sales_by_product_line(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    return (with_product(fact, dim_products, "product_line")
            .groupBy("product_line", F.year("order_date").alias("year"))
            .agg(sum_or_null("sales_amount").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("lines")))


def gross_margin_by_category(priced: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, cost and margin per order month and category, from sales lines with the cost on their order date.

    A line counts as costed when its amount, quantity and cost are known; the others are only counted.
    """
    amount, spent = F.col("sales_amount"), F.col("quantity") * F.col("cost").cast("double")
    costed = amount.isNotNull() & spent.isNotNull()
    totals = (with_product(priced, dim_products, "category").groupBy(month_of("order_date").alias("month"), "category")
              .agg(sum_or_zero(F.when(costed, amount)).alias("revenue"), sum_or_zero(F.when(costed, spent)).alias("cost"),
                   F.count_if(costed).alias("lines"), F.count_if(~costed).alias("uncosted_lines")))
    margin = F.col("revenue") - F.col("cost")
    return totals.select("month", "category", "revenue", "cost", margin.alias("margin"),
                         F.when(F.col("revenue") != 0, 100 * margin / F.col("revenue")).alias("margin_pct"), "lines", "uncosted_lines")


def sales_by_segment(fact: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, orders, lines and buyers per customer segment and order month; sales without a segment form a group."""
    return (with_customer(fact, segments, "segment").groupBy("segment", month_of("order_date").alias("month"))
            .agg(sum_or_null("sales_amount").alias("revenue"), F.countDistinct("order_number").alias("orders"),
                 F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_key").alias("customers")))


CUBE = ("month", "country", "category", "product_line")


def sales_cube(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales totals for every subset of month, country, category and product line.

    Sums start from one row per combination of the four. Orders and customers must be counted anew per subset: each gathers the
    combinations it occurs in, and adds one to all groups that hold any of them. So an order or customer is shuffled once, not per subset.
    """
    f = (with_product(with_customer(fact, dim_customers, "country"), dim_products, "category", "product_line")
         .withColumn("month", month_of("order_date")))
    sums = stored(f.groupBy(*CUBE).agg(F.sum("sales_amount").alias("revenue"), F.sum("quantity").alias("quantity"),
                                       F.count(F.lit(1)).alias("lines")), "cube_combinations")
    cells, sizes = _numbered_combinations(sums)
    totals = (cells.withColumn("__group", F.explode(_groups_of(F.array("__cell"), sizes)))
              .withColumn("subset", F.expr(f"__group div {math.prod(sizes)}")))
    inside = {c: F.col("subset").bitwiseAND(F.lit(1 << n)) > 0 for n, c in enumerate(CUBE)}
    totals = totals.groupBy("__group", "subset").agg(
        *[F.max(F.when(inside[c], F.col(c))).alias(c) for c in CUBE], F.sum("revenue").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"), F.sum("lines").alias("lines"))
    place = cells.select(F.struct(*CUBE).alias("__combination"), "__cell")
    for name, column in (("orders", "order_number"), ("customers", "customer_key")):
        seen = (f.filter(F.col(column).isNotNull()).join(place, F.struct(*CUBE).eqNullSafe(F.col("__combination")))
                .groupBy(column).agg(F.collect_set("__cell").alias("__cells")))
        counted = seen.select(F.explode(_groups_of(F.col("__cells"), sizes)).alias("__group")).groupBy("__group").agg(F.count(F.lit(1)).alias(name))
        totals = totals.join(counted, "__group", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    grouped_by = F.array_join(F.array(*[F.when(inside[c], F.lit(c)) for c in CUBE]), ",").alias("grouped_by")
    return totals.select(grouped_by, *CUBE, "revenue", "quantity", "lines", "orders", "customers")


def _numbered_combinations(sums: DataFrame) -> tuple[DataFrame, list[int]]:
    """``sums`` with a number per combination, ``__cell``, and how many values each column has.

    The number's digits are the places of the four values among those of their column.
    """
    sizes = []
    cells = sums.withColumn("__cell", F.lit(0).cast("bigint"))
    for c in CUBE:
        values = sums.select(F.col(c).alias("__value")).distinct()
        places = values.withColumn("__place", F.row_number().over(Window.orderBy("__value")) - 1)
        cells = (cells.join(places, F.col(c).eqNullSafe(F.col("__value")))
                 .withColumn("__cell", F.col("__cell") + F.col("__place") * F.lit(math.prod(sizes)).cast("bigint")).drop("__value", "__place"))
        sizes.append(max(1, values.count()))
    return cells, sizes


def _groups_of(cells: Column, sizes: list[int]) -> Column:
    """Numbers of all groups, each once, that hold any of the combinations ``cells``: the subset, then the digits inside it."""
    weights = [math.prod(sizes[:n]) for n in range(len(sizes))]
    digits = F.transform(cells, lambda cell: F.array(*[cell % (w * size) - cell % w for w, size in zip(weights, sizes)]))

    def groups(digit: Column) -> Column:
        return F.array(*[sum((digit[n] for n in range(len(sizes)) if subset >> n & 1), F.lit(subset * math.prod(sizes)).cast("bigint"))
                         for subset in range(1 << len(sizes))])

    return F.array_distinct(F.flatten(F.transform(digits, groups)))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    per = (fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(F.countDistinct("order_number").alias("orders"), F.count(F.lit(1)).alias("lines"),
                sum_or_null("sales_amount").alias("revenue"),
                F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))
    return per.withColumn("avg_order_value",
                          F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")))


def completed_years(born: Column, at: Column) -> Column:
    """Whole years completed between two dates (a birthday counts once its month and day are reached)."""
    before_birthday = ((F.month(at) < F.month(born))
                       | ((F.month(at) == F.month(born)) & (F.dayofmonth(at) < F.dayofmonth(born))))
    return F.year(at) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


# Age bands, lower bound inclusive.
AGE_BANDS = (("under 25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55), ("65+", 65))


def sales_by_age_band(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    f = with_customer(fact, dim_customers, "birthdate")
    age = completed_years(F.col("birthdate"), F.col("order_date"))
    band = F.when(age.isNull() | (age < 0), "unknown")
    for label, low in reversed(AGE_BANDS):
        band = band.when(age >= low, label)
    return (f.withColumn("band", band).groupBy("band")
            .agg(sum_or_null("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("customer_key").alias("customers")))


def product_line_mix_by_country(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    f = with_product(with_customer(fact, dim_customers, "country"), dim_products, "product_line")
    mix = f.groupBy("country", "product_line").agg(sum_or_zero("sales_amount").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("country"))
    return mix.withColumn("share", F.when(total != 0, F.col("revenue") / total))


def months_between_months(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def _known_buyers(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def cohort_retention(fact: DataFrame) -> DataFrame:
    f = _known_buyers(fact)
    # one row per customer and order month first: a busy customer costs one row per month
    active_months = f.select("customer_key", month_of("order_date").alias("month")).distinct()
    joined = active_months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
    active = (joined.groupBy("cohort", months_between_months(F.col("month"), F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    # all customers of a cohort are active in its first month; what is left is one row per cohort and month
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("cohort_size", size)
            .select("cohort", F.col("months_since").cast("int"), "active", "cohort_size",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def new_vs_returning_sales(fact: DataFrame) -> DataFrame:
    f = _known_buyers(fact).withColumn("month", month_of("order_date"))
    per_month = (f.groupBy("customer_key", "month").agg(F.sum("sales_amount").alias("amount"))
                 .withColumn("first_month", F.min("month").over(Window.partitionBy("customer_key"))))
    is_new = F.col("first_month") == F.col("month")
    return (per_month.groupBy("month")
            .agg(F.coalesce(F.sum(F.when(is_new, F.col("amount"))), F.lit(0.0)).alias("new_revenue"),
                 F.coalesce(F.sum(F.when(~is_new, F.col("amount"))), F.lit(0.0)).alias("returning_revenue"),
                 F.count_if(is_new).alias("new_customers"), F.count_if(~is_new).alias("returning_customers")))


def running_revenue_by_customer(fact: DataFrame) -> DataFrame:
    daily = (_known_buyers(fact).groupBy("customer_key", "order_date")
             .agg(sum_or_zero("sales_amount").alias("day_revenue")))
    w = Window.partitionBy("customer_key").orderBy("order_date")
    return (daily.withColumn("running_revenue", F.sum("day_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("order_index", F.row_number().over(w)))


def rfm_scores(clv: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores from 1 (worst) to 5 (best), by global rank."""
    base = (clv.filter(F.col("last_order").isNotNull())
            .select("customer_key",
                    F.datediff(F.lit(as_of), F.col("last_order")).alias("recency_days"),
                    F.col("orders").alias("frequency"),
                    F.coalesce(F.col("revenue"), F.lit(0.0)).alias("monetary")))
    # three ranks read the per-customer table several times: store it once in the checkpoint folder
    base = cut_lineage(base)
    ranked = rank_by(rank_by(rank_by(base, "recency_days", ascending=False, out="__rr"),
                             "frequency", out="__fr"), "monetary", out="__mr")
    sized = ranked.withColumn("__n", base.agg(F.count(F.lit(1))).scalar())

    def score(r: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(r) - 1) / F.col("__n"))).cast("int")

    out = sized.select("customer_key", "recency_days", "frequency", "monetary",
                       score("__rr").alias("r_score"), score("__fr").alias("f_score"), score("__mr").alias("m_score"))
    return out.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


# ---------------------------------------------------------------- sales analytics on cleaned lines

def top_products_by_revenue(sales: DataFrame, top: int = 20) -> DataFrame:
    per = (sales.filter(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key")
           .agg(sum_or_null("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    order = [F.col("revenue").desc_nulls_last(), F.col("sls_prd_key").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "sls_prd_key", "revenue", "lines")


def order_totals(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("sls_ord_num").isNotNull()).groupBy(F.col("sls_ord_num").alias("order_number"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").cast("bigint").alias("quantity"),
                 sum_or_null("sls_sales").alias("amount"), F.min("sls_order_dt").alias("order_date"),
                 F.min("sls_cust_id").alias("customer_id"), F.countDistinct("sls_prd_key").alias("products")))


def shipping_delays(sales: DataFrame) -> DataFrame:
    s = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    ship_days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (s.groupBy(month_of("sls_order_dt").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(ship_days).alias("avg_ship_days"),
                 F.min(ship_days).alias("min_ship_days"), F.max(ship_days).alias("max_ship_days"),
                 F.avg(F.datediff("sls_due_dt", "sls_ship_dt")).alias("avg_due_slack")))


def price_variance_by_product(sales: DataFrame) -> DataFrame:
    s = sales.filter(F.col("sls_prd_key").isNotNull() & F.col("sls_price").isNotNull())
    return (s.groupBy("sls_prd_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("sls_price").alias("min_price"),
                 F.max("sls_price").alias("max_price"), F.avg("sls_price").alias("avg_price"),
                 F.countDistinct("sls_price").alias("distinct_prices"),
                 F.count_if(F.col("sls_price") < 0).alias("negative_prices")))


# Lag bands in days between order date and landing day, inclusive bounds.
LAG_BANDS = (("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def late_arriving_sales(sales: DataFrame) -> DataFrame:
    lag = F.datediff(utc_date("dwh_create_date"), F.col("sls_order_dt"))
    band = F.when(F.col("sls_order_dt").isNull(), "unknown").when(lag < 0, "future")
    for label, low, high in LAG_BANDS:
        band = band.when((lag >= low) & (lag <= high) if high is not None else (lag >= low), label)
    return (sales.withColumn("band", band).groupBy("band")
            .agg(F.count(F.lit(1)).alias("lines"), sum_or_null("sls_sales").alias("revenue")))


# Date checks on cleaned sales lines, as (issue, condition).
DATE_ISSUES = (
    ("order_date_missing", "sls_order_dt IS NULL"),
    ("ship_date_missing", "sls_ship_dt IS NULL"),
    ("due_date_missing", "sls_due_dt IS NULL"),
    ("ship_before_order", "sls_ship_dt < sls_order_dt"),
    ("due_before_ship", "sls_due_dt < sls_ship_dt"),
)


def sales_date_anomalies(sales: DataFrame) -> DataFrame:
    counts = sales.agg(*[F.count_if(Q.passes(cond)).alias(name) for name, cond in DATE_ISSUES])
    rows = F.array(*[F.struct(F.lit(name).alias("issue"), F.col(name).alias("lines")) for name, _ in DATE_ISSUES])
    return counts.select(F.explode(rows).alias("r")).select("r.issue", "r.lines").filter(F.col("lines") > 0)


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """Per load day: lines whose amount or price was repaired or whose order date was lost."""
    s, _, p = silver.parsed_sales_numbers(raw_sales)
    staged = raw_sales.withColumn("__s", s).withColumn("__p", p).withColumn("__raw_order", F.col("sls_order_dt"))
    c = silver.clean_sales(staged, keep=("__s", "__p", "__raw_order"))
    return (c.groupBy(utc_date("dwh_create_date").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(~F.col("sls_sales").eqNullSafe(F.col("__s"))).alias("amount_changed"),
                 F.count_if(~F.col("sls_price").eqNullSafe(F.col("__p"))).alias("price_changed"),
                 F.count_if(F.col("__raw_order").isNotNull() & F.col("sls_order_dt").isNull())
                 .alias("order_date_lost")))


# ---------------------------------------------------------------- basket analysis

def basket_pairs(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and lift.

    Products in fewer than ``min_orders`` baskets cannot be part of a qualifying pair, so they are
    removed before the self-join on the order (the a-priori property).
    """
    baskets = (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
               .select("sls_ord_num", "sls_prd_key").distinct())
    n_orders = baskets.select(F.countDistinct("sls_ord_num").alias("__n"))
    item_orders = baskets.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("__c"))
    frequent = item_orders.filter(F.col("__c") >= min_orders)
    kept = baskets.join(frequent.select("sls_prd_key"), "sls_prd_key", "left_semi")
    a = kept.select(F.col("sls_ord_num"), F.col("sls_prd_key").alias("product_a"))
    b = kept.select(F.col("sls_ord_num").alias("__o"), F.col("sls_prd_key").alias("product_b"))
    pairs = (a.join(b, (F.col("sls_ord_num") == F.col("__o")) & (F.col("product_a") < F.col("product_b")))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .filter(F.col("orders") >= min_orders))
    ca = frequent.select(F.col("sls_prd_key").alias("__a"), F.col("__c").alias("__ca"))
    cb = frequent.select(F.col("sls_prd_key").alias("__b"), F.col("__c").alias("__cb"))
    return (pairs.join(ca, F.col("product_a") == F.col("__a")).join(cb, F.col("product_b") == F.col("__b"))
            .withColumn("__n", n_orders.scalar())
            .select("product_a", "product_b", "orders", (F.col("orders") / F.col("__n")).alias("support"),
                    (F.col("orders") * F.col("__n") / (F.col("__ca") * F.col("__cb"))).alias("lift")))


# ---------------------------------------------------------------- dimension and lineage audits

def orphan_sales(resolved: DataFrame) -> DataFrame:
    """Unresolved customer and product values of the current fact, with lines and amount."""
    cust = (resolved.filter(F.col("customer_key").isNull())
            .groupBy(F.lit("customer").alias("reason"), F.col("sls_cust_id").cast("string").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("lines"), sum_or_null("sls_sales").alias("amount")))
    prod = (resolved.filter(F.col("product_key").isNull())
            .groupBy(F.lit("product").alias("reason"), F.col("sls_prd_key").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("lines"), sum_or_null("sls_sales").alias("amount")))
    return cust.unionByName(prod)


def fact_fanout(sales: DataFrame, customer_versions: DataFrame, product_versions: DataFrame) -> DataFrame:
    """How many fact rows each sales line yields when joined with every dimension version."""
    cv = customer_versions.groupBy(F.col("customer_key").alias("__ck")).agg(F.count(F.lit(1)).alias("__cn"))
    pv = (product_versions.filter(F.col("product_number").isNotNull())
          .groupBy(F.col("product_number").alias("__pn")).agg(F.count(F.lit(1)).alias("__pc")))
    s = (sales.join(cv, sales["sls_cust_id"] == cv["__ck"], "left")
         .join(pv, sales["sls_prd_key"] == pv["__pn"], "left"))
    fanout = (F.coalesce(F.col("__cn"), F.lit(1)) * F.coalesce(F.col("__pc"), F.lit(1))).cast("bigint")
    return (s.groupBy(fanout.alias("fanout"))
            .agg(F.count(F.lit(1)).alias("lines"), sum_or_null("sls_sales").alias("amount"),
                 F.sum(F.col("sls_sales") * fanout).alias("fact_amount")))


def duplicate_product_numbers(dim_products: DataFrame) -> DataFrame:
    return (dim_products.filter(F.col("product_number").isNotNull()).groupBy("product_number")
            .agg(F.count(F.lit(1)).alias("open_rows"), F.sort_array(F.collect_list("product_key")).alias("product_keys"),
                 F.max("start_date").alias("latest_start"))
            .filter(F.col("open_rows") >= 2))


def _unmatched(child: DataFrame, value: str, parent: DataFrame, parent_value: str, relation: str) -> DataFrame:
    keys = parent.select(F.col(parent_value).alias("__pv")).filter(F.col("__pv").isNotNull()).distinct() \
        .withColumn("__hit", F.lit(True))
    j = child.select(F.col(value).alias("__cv")).join(keys, F.col("__cv") == F.col("__pv"), "left")
    return j.agg(F.count(F.lit(1)).alias("child_rows"), F.count_if(F.col("__hit").isNull()).alias("unmatched")) \
        .select(F.lit(relation).alias("relation"), "child_rows", "unmatched")


def referential_integrity(sales, latest, products, demographics, locations, categories) -> DataFrame:
    parts = [
        _unmatched(sales, "sls_cust_id", latest, "cst_id", "sales_customer"),
        _unmatched(sales, "sls_prd_key", products, "prd_key", "sales_product"),
        _unmatched(latest, "cst_key", demographics, "cid", "customer_demographics"),
        _unmatched(latest, "cst_key", locations, "cid", "customer_location"),
        _unmatched(products, "cat_id", categories, "id", "product_category"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_dim_as_of(customer_versions: DataFrame, at=dt.datetime(2025, 1, 1)) -> DataFrame:
    return H.as_of(customer_versions, utc_instant(at)).drop("change_timestamp")


def product_dim_as_of(product_versions: DataFrame, at=dt.datetime(2025, 1, 1)) -> DataFrame:
    """The product versions valid at moment ``at`` (started at or before it, not yet ended)."""
    return H.as_of(product_versions, utc_instant(at)).drop("change_timestamp")


def daily_quality_trend(cleaned: dict, as_of=silver.DEFAULT_AS_OF) -> DataFrame:
    """Per cleaned table, rule and load day: rows, failures and failure rate, in one pass per table."""
    out = None
    for table, df in cleaned.items():
        part = Q.failures_by(df.withColumn("load_date", utc_date("dwh_create_date")), table,
                             silver.rules_for(table, as_of), "load_date", keep_passing=True)
        part = part.withColumn("failure_rate", F.col("failed") / F.col("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def customer_change_log(customer_versions: DataFrame, tracked=silver.CUSTOMER_TRACKED) -> DataFrame:
    """One row per tracked column that differs between a customer's consecutive versions."""
    w = Window.partitionBy("customer_key").orderBy(H.START)
    prev = customer_versions.select(
        "customer_key", F.col(H.START).alias("changed_at"), F.lag(H.START).over(w).alias("__prev_start"),
        *[F.col(c).cast("string").alias(f"__new_{c}") for c in tracked],
        *[F.lag(F.col(c).cast("string")).over(w).alias(f"__old_{c}") for c in tracked])
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__old_{c}").alias("old_value"),
                                 F.col(f"__new_{c}").alias("new_value")) for c in tracked])
    return (prev.filter(F.col("__prev_start").isNotNull())
            .select("customer_key", "changed_at", F.explode(changes).alias("ch"))
            .filter(~F.col("ch.old_value").eqNullSafe(F.col("ch.new_value")))
            .select("customer_key", "changed_at", "ch.column_name", "ch.old_value", "ch.new_value"))


def product_cost_changes(products: DataFrame) -> DataFrame:
    content = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"]
    rows = products.filter(F.col("prd_start_dt").isNotNull()).select(*content).distinct()
    w = Window.partitionBy("prd_key").orderBy("prd_start_dt", "prd_id", "cat_id", "prd_nm", "prd_cost", "prd_line")
    withprev = rows.withColumn("prev_cost", F.lag("prd_cost").over(w)) \
        .withColumn("__has_prev", F.row_number().over(w) > 1)
    return (withprev.filter("__has_prev")
            .select(F.col("prd_key").alias("product_number"), "prd_start_dt", "prev_cost",
                    F.col("prd_cost").alias("cost"),
                    F.when(F.col("prev_cost") != 0,
                           100.0 * (F.col("prd_cost") - F.col("prev_cost")) / F.col("prev_cost")).alias("change_pct")))


def latest_locations(locations: DataFrame) -> DataFrame:
    return (locations.filter(F.col("cid").isNotNull()).groupBy("cid")
            .agg(F.max(F.struct("dwh_create_date", "cntry")).alias("__l"),
                 (F.countDistinct("cntry") - 1).alias("changes"))
            .select("cid", "__l.cntry", "__l.dwh_create_date", F.col("changes").cast("bigint")))


def conflicting_customer_versions(customers: DataFrame) -> DataFrame:
    usable = H.reject_nulls(customers, "cst_id", "cst_create_date")
    content = F.struct("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    per_date = (usable.groupBy("cst_id", "cst_create_date")
                .agg(F.countDistinct(content).alias("variants"), F.count(F.lit(1)).alias("rows")))
    newest = (per_date.groupBy("cst_id").agg(F.max(F.struct("cst_create_date", "variants", "rows")).alias("__n"))
              .select("cst_id", "__n.cst_create_date", "__n.variants", "__n.rows"))
    return newest.filter(F.col("variants") >= 2)


def customer_key_reconciliation(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    crm = customers.select(F.col("cst_key").alias("cid")).filter(F.col("cid").isNotNull()).distinct()

    def unmatched(df: DataFrame, source: str) -> DataFrame:
        return (df.filter(F.col("cid").isNotNull()).join(crm, "cid", "left_anti").groupBy("cid")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), "cid", "rows", F.col("cid").contains("-").alias("hyphenated")))

    return unmatched(demographics, "erp_cust_az12").unionByName(unmatched(locations, "erp_loc_a101"))


def merge_rejections(customers: DataFrame, unified_products: DataFrame) -> DataFrame:
    c = H.rejection_counts(customers, "cst_id", "cst_create_date").select(
        F.lit("latest_customers").alias("merge"), "reason", "rows")
    p = H.rejection_counts(unified_products, "product_key", "change_timestamp").select(
        F.lit("product_history").alias("merge"), "reason", "rows")
    return c.unionByName(p)


def gender_resolution_summary(latest: DataFrame, demographics: DataFrame) -> DataFrame:
    j = latest.alias("c").join(demographics.alias("d"), F.col("c.cst_key") == F.col("d.cid"), "left")
    return (j.groupBy(F.col("c.cst_gndr").alias("crm_gender"), F.col("d.gen").alias("erp_gen"),
                      C.prefer_source(F.col("c.cst_gndr"), F.col("d.gen")).alias("gender"))
            .agg(F.count(F.lit(1)).alias("rows")))


def category_coverage(products: DataFrame, categories: DataFrame) -> DataFrame:
    per = (products.groupBy("cat_id")
           .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("prd_key").alias("products")))
    known = categories.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("__id")) \
        .agg(F.max("cat").alias("category"))
    return (per.join(known, per["cat_id"] == known["__id"], "left")
            .select("cat_id", "versions", "products", F.col("__id").isNotNull().alias("known"), "category"))


def customer_source_coverage(latest: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    d = demographics.select(F.col("cid").alias("__d")).filter(F.col("__d").isNotNull()).distinct()
    lo = locations.select(F.col("cid").alias("__l")).filter(F.col("__l").isNotNull()).distinct()
    j = (latest.join(d, latest["cst_key"] == d["__d"], "left").join(lo, latest["cst_key"] == lo["__l"], "left"))
    return (j.groupBy(F.col("__d").isNotNull().alias("has_demographics"), F.col("__l").isNotNull().alias("has_location"))
            .agg(F.count(F.lit(1)).alias("customers")))


def unmapped_code_report(customers_raw: DataFrame, products_raw: DataFrame, demographics_raw: DataFrame) -> DataFrame:
    """Raw codes that were sent (non-blank) but decode to the unknown label."""
    def unmapped(raw: DataFrame, column: str, mapping: dict, name: str) -> DataFrame:
        v = F.col(column)
        sent = v.isNotNull() & (F.trim(v) != "")
        return (raw.filter(sent & (C.decode_labels(v, mapping) == UNKNOWN))
                .groupBy(F.lit(name).alias("column_name"), v.alias("raw_value"))
                .agg(F.count(F.lit(1)).alias("rows")))

    parts = [unmapped(customers_raw, "cst_marital_status", MARITAL_STATUS, "cst_marital_status"),
             unmapped(customers_raw, "cst_gndr", CRM_GENDER, "cst_gndr"),
             unmapped(products_raw, "prd_line", PRODUCT_LINE, "prd_line"),
             unmapped(demographics_raw, "gen", ERP_GENDER, "gen")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- raw feed profiling

def column_profile(table_name: str, raw: DataFrame) -> DataFrame:
    """Nulls, blanks, distinct values and lengths of every source column of one raw table.

    The table is unpivoted to (column, value) and reduced per distinct value first, so a column's
    distinct count is a plain count over an already combined table instead of one expanded
    ``count(DISTINCT)`` per column.
    """
    cols = [c for c in raw.columns if c not in LANDING_COLUMNS]
    pairs = raw.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                           for c in cols])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    v = F.col("value")
    return (per_value.groupBy("column_name")
            .agg(F.sum("__n").alias("rows"), F.sum(F.when(v.isNull(), F.col("__n")).otherwise(0)).alias("nulls"),
                 F.sum(F.when(v.isNotNull() & (F.trim(v) == ""), F.col("__n")).otherwise(0)).alias("blanks"),
                 F.count(v).alias("distinct_values"), F.min(F.length(v)).alias("min_length"),
                 F.max(F.length(v)).alias("max_length"))
            .select(F.lit(table_name).alias("table_name"), "column_name", F.col("rows").cast("bigint"),
                    F.col("nulls").cast("bigint"), F.col("blanks").cast("bigint"), "distinct_values",
                    F.col("min_length").cast("int"), F.col("max_length").cast("int")))


def duplicate_rows(table_name: str, raw: DataFrame) -> DataFrame:
    """Rows of a raw table, those that repeat another in every column, and those that repeat its source columns.

    Rows are shuffled once, by their source columns: all copies and re-sent rows of a row meet there.
    """
    src = [c for c in raw.columns if c not in LANDING_COLUMNS]
    copies = raw.repartition(*src).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    content = copies.groupBy(*src).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__variants"))
    counts = content.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"), F.coalesce(F.sum("__variants"), F.lit(0)).alias("distinct_all"),
                         F.count(F.lit(1)).alias("distinct_src"))
    return counts.select(
        F.lit(table_name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct_all")).cast("bigint").alias("exact_repeats"),
        (F.col("rows") - F.col("distinct_src")).cast("bigint").alias("content_repeats"))


def daily_load_volume(table_name: str, raw: DataFrame, suffix: str) -> DataFrame:
    return (raw.groupBy(utc_date("loaded_at").alias("load_date"))
            .agg(F.countDistinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"),
                 F.count_if(~F.col("source_file").endswith(suffix)).alias("ignored_rows"),
                 F.count_if(F.col("source_file").contains("_r2_")).alias("resent_rows"))
            .select(F.lit(table_name).alias("table_name"), "load_date", "files", "rows", "ignored_rows",
                    "resent_rows"))


def expectation_failures_by_file(cleaned: dict, as_of=silver.DEFAULT_AS_OF) -> DataFrame:
    """Quality-rule failures per cleaned table, rule and source file (only groups that fail)."""
    out = None
    for table, df in cleaned.items():
        part = Q.failures_by(df, table, silver.rules_for(table, as_of), "source_file")
        out = part if out is None else out.unionByName(part)
    return out


def all_feed_tables() -> list:
    return [(f.table, f.suffix) for f in FEEDS]
