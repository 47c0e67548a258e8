"""Gold layer: the sales fact in its two lookup modes and the two current dimensions.

The fact joins are left outer equi-joins on a single key. The large side (sales) is never
broadcast; adaptive execution broadcasts a dimension side only after measuring it, and otherwise
splits skewed sales keys (one product holds a tenth of all lines) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.clock import utc_midnight
from starmart.operators import history as H

FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_number", "first_name", "last_name", "marital_status", "gender",
                        "birthdate", "country", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_number", "product_name", "category_id", "category", "subcategory",
                       "maintenance", "cost", "product_line", "start_date"]


def fact_projection(s: str = "s") -> list:
    return [F.col(f"{s}.sls_ord_num").alias("order_number"),
            F.col("product_key"), F.col("customer_key"),
            F.col(f"{s}.sls_order_dt").alias("order_date"),
            F.col(f"{s}.sls_ship_dt").alias("shipping_date"),
            F.col(f"{s}.sls_due_dt").alias("due_date"),
            F.col(f"{s}.sls_sales").alias("sales_amount"),
            F.col(f"{s}.sls_quantity").alias("quantity"),
            F.col(f"{s}.sls_price").alias("price")]


def fact_sales(sales: DataFrame, customer_versions: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Sales lines with keys looked up in every version of both histories.

    A sale repeats once per matching customer version times matching product version, and an
    unmatched sale keeps one row with a NULL key. Use ``fact_sales_current`` for totals.
    """
    versions = customer_versions.groupBy("customer_key").agg(F.count(F.lit(1)).cast("int").alias("__versions"))
    products = (product_versions.groupBy(F.col("product_number").alias("__pn"))
                .agg(F.collect_list(F.struct("product_key")).alias("__products")))
    # Both lookups add one row per key, so that sales are shuffled once each and repeat only at the end.
    joined = (sales.alias("s")
              .join(versions, F.col("s.sls_cust_id") == F.col("customer_key"), "left")
              .join(products, F.col("s.sls_prd_key") == F.col("__pn"), "left"))
    repeated = joined.select("s.*", "customer_key", F.explode_outer("__products").alias("__product"), "__versions").select(
        "*", F.col("__product.product_key").alias("product_key"),
        F.explode(F.array_repeat(F.lit(0), F.coalesce("__versions", F.lit(1)))))
    return repeated.alias("s").select(*fact_projection())


def current_product_by_number(product_versions: DataFrame) -> DataFrame:
    """One product key per product number among open versions: latest start date, then greatest key."""
    return (H.current_rows(product_versions)
            .filter(F.col("product_number").isNotNull())
            .groupBy("product_number")
            .agg(F.max(F.struct("start_date", "product_key")).alias("__pick"))
            .select(F.col("product_number").alias("__pn"), F.col("__pick.product_key").alias("product_key")))


def resolve_current(sales: DataFrame, customers: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Sales lines (all their columns) plus the keys of their current customer and product rows.

    ``customers`` holds each current ``customer_key`` once.
    """
    cust = customers.select("customer_key")
    prod = current_product_by_number(product_versions)
    return (sales.alias("s")
            .join(cust, F.col("s.sls_cust_id") == F.col("customer_key"), "left")
            .join(prod, F.col("s.sls_prd_key") == F.col("__pn"), "left")
            .drop("__pn"))


def fact_sales_current(sales: DataFrame, customers: DataFrame, product_versions: DataFrame) -> DataFrame:
    """One row per sales line; keys come from current dimension rows only."""
    return resolve_current(sales, customers, product_versions).select(*fact_projection())


def dim_customers(current_customers: DataFrame) -> DataFrame:
    """The customer dimension, from the current row of each customer."""
    return current_customers.select(*DIM_CUSTOMER_COLUMNS)


def dim_products(product_versions: DataFrame) -> DataFrame:
    """Open product versions; old versions keep their own key, so a product number can repeat."""
    return H.current_rows(product_versions).select(*DIM_PRODUCT_COLUMNS)


def fact_sales_point_in_time(sales: DataFrame, products: DataFrame, customer_versions: DataFrame,
                             keep: tuple[str, ...] = ()) -> DataFrame:
    """Each sale with the product version in effect on its order date and the customer as known then.

    ``keep`` names further columns of ``sales`` to add.

    Both lookups are resolved on the distinct (lookup key, order date) pairs first, which are far
    fewer than sales lines, and joined back with an equi-join on the pair. That keeps the range
    condition away from the large side and spreads a hot product over its order dates.
    """
    pairs_p = (sales.filter(F.col("sls_prd_key").isNotNull() & F.col("sls_order_dt").isNotNull())
               .select("sls_prd_key", "sls_order_dt").distinct())
    versions = products.filter(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()).select(
        "prd_key", "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost")
    in_effect = (pairs_p.join(versions, F.col("sls_prd_key") == F.col("prd_key"))
                 .filter((F.col("prd_start_dt") <= F.col("sls_order_dt"))
                         & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))))
                 .groupBy("sls_prd_key", "sls_order_dt")
                 .agg(F.max(F.struct("prd_start_dt", "prd_id", "prd_cost")).alias("__v"))
                 .select(F.col("sls_prd_key").alias("__pk"), F.col("sls_order_dt").alias("__pd"),
                         F.col("__v.prd_id").alias("product_key"), F.col("__v.prd_cost").alias("cost")))

    pairs_c = (sales.filter(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
               .select("sls_cust_id", "sls_order_dt").distinct())
    hist = customer_versions.select("customer_key", "marital_status", "country", H.START, H.END)
    at = utc_midnight("sls_order_dt")
    known = (pairs_c.join(hist, F.col("sls_cust_id") == F.col("customer_key"))
             .filter((F.col(H.START) <= at) & (F.col(H.END).isNull() | (at < F.col(H.END))))
             .select(F.col("sls_cust_id").alias("__ck"), F.col("sls_order_dt").alias("__cd"),
                     "customer_key", "marital_status", "country"))

    s = sales.alias("s")
    out = (s.join(in_effect, (F.col("s.sls_prd_key") == F.col("__pk")) & (F.col("s.sls_order_dt") == F.col("__pd")),
                  "left")
           .join(known, (F.col("s.sls_cust_id") == F.col("__ck")) & (F.col("s.sls_order_dt") == F.col("__cd")),
                 "left"))
    return out.select(F.col("s.sls_ord_num").alias("order_number"), F.col("s.sls_prd_key"),
                      F.col("s.sls_order_dt").alias("order_date"), F.col("s.sls_sales").alias("sales_amount"),
                      "product_key", "cost", "customer_key", "marital_status", "country", *[F.col(f"s.{c}") for c in keep])
