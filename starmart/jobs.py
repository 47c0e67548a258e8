"""Every warehouse job as ``job(spark, base_path) -> DataFrame``.

``base_path`` is a folder holding the landed tables as ``<table>.parquet``. Each job returns a lazy
DataFrame; writing or collecting it runs the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.clock import utc_date, utc_instant
from starmart.operators import graph, quality_io, similarity, sketches
from starmart.plans import customers as customer_plans
from starmart.plans import gold, models, reports, retention, silver
from starmart.plans.fact_merge import SalesFactMerge
from starmart.plans.merges import CustomerHistoryMerge, ProductHistoryMerge, SalesLineMerge
from starmart.plans.refresh import WarehouseRefresh, landed_between
from starmart.session import scratch_path
from starmart.sources import landing
from starmart.sources.feeds import FEEDS, read_feed, read_table, routed
from starmart.sources.lander import Lander
from starmart.warehouse import Warehouse


def clean_customers(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned CRM customer rows, one per routed input row."""
    return Warehouse(spark, base_path).customers


def clean_products(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned product versions with derived end dates."""
    return Warehouse(spark, base_path).products


def clean_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned sales lines with parsed dates and repaired amount and price."""
    return Warehouse(spark, base_path).sales


def clean_locations(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned ERP location rows."""
    return Warehouse(spark, base_path).locations


def clean_demographics(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned ERP birth data and gender."""
    return Warehouse(spark, base_path).demographics


def clean_categories(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned ERP product categories."""
    return Warehouse(spark, base_path).categories


def latest_customers(spark: SparkSession, base_path: str) -> DataFrame:
    """Type 1 customer table: latest cleaned row per customer id."""
    return Warehouse(spark, base_path).latest_customers


def unify_customers(spark: SparkSession, base_path: str) -> DataFrame:
    """Latest CRM customers joined with ERP birth data and country."""
    return Warehouse(spark, base_path).unified_customers


def unify_products(spark: SparkSession, base_path: str) -> DataFrame:
    """Product versions with ERP category attributes."""
    return Warehouse(spark, base_path).unified_products


def customer_history(spark: SparkSession, base_path: str) -> DataFrame:
    """Type 2 customer dimension across daily refreshes."""
    return Warehouse(spark, base_path).customer_history


def customer_history_all_sources(spark: SparkSession, base_path: str) -> DataFrame:
    """Type 2 customer dimension that also opens versions for changes sent only by the ERP."""
    w = Warehouse(spark, base_path)
    return customer_plans.history_all_sources(w.customers, w.demographics, w.locations)


def customer_change_feed(spark: SparkSession, base_path: str) -> DataFrame:
    """Customers that are new or changed in the customer dimension, per daily refresh."""
    w = Warehouse(spark, base_path)
    return customer_plans.change_feed(w.customers, w.demographics, w.locations)


def customer_history_as_of_refresh(spark: SparkSession, base_path: str, refresh_day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The customer dimension exactly as the refresh of ``refresh_day`` published it."""
    w = Warehouse(spark, base_path)
    customers, demographics, locations = [
        landed_between(rows, None, refresh_day, "dwh_create_date") for rows in (w.customers, w.demographics, w.locations)]
    return gold.dim_customers(silver.current_customers(silver.latest_customers(customers), demographics, locations))


def golden_customers(spark: SparkSession, base_path: str) -> DataFrame:
    """One surviving record per person from all CRM and ERP rows."""
    w = Warehouse(spark, base_path)
    return customer_plans.golden_customers(w.customers, w.demographics, w.locations, customer_identity_clusters(spark, base_path))


def product_history(spark: SparkSession, base_path: str) -> DataFrame:
    """Type 2 product dimension keyed by product version id."""
    return Warehouse(spark, base_path).product_history


def fact_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales fact with keys looked up in the full dimension histories."""
    return Warehouse(spark, base_path).fact_sales


def fact_sales_current(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales fact with one row per line and keys from current dimension rows."""
    return Warehouse(spark, base_path).fact_sales_current


def dim_customers(spark: SparkSession, base_path: str) -> DataFrame:
    """Current customer dimension."""
    return Warehouse(spark, base_path).dim_customers


def dim_products(spark: SparkSession, base_path: str) -> DataFrame:
    """Current product dimension."""
    return Warehouse(spark, base_path).dim_products


def fact_sales_point_in_time(spark: SparkSession, base_path: str) -> DataFrame:
    """Each sale with the product version and customer attributes in effect on its order date."""
    w = Warehouse(spark, base_path)
    return gold.fact_sales_point_in_time(w.sales, w.products, w.customer_history)


# ------------------------------------------------------------------ quality

def _cleaned_with_source(w: Warehouse) -> dict:
    """The six cleaned tables with each row's source file kept, for per-file breakdowns."""
    keep = ("source_file",)
    return {
        "clean_customers": silver.clean_customers(w.feed("crm_cust_info"), keep=keep),
        "clean_products": silver.clean_products(w.feed("crm_prd_info"), keep=keep),
        "clean_sales": silver.clean_sales(w.feed("crm_sales_details"), keep=keep),
        "clean_locations": silver.clean_locations(w.feed("erp_loc_a101"), keep=keep),
        "clean_demographics": silver.clean_demographics(w.feed("erp_cust_az12"), w.as_of, keep=keep),
        "clean_categories": silver.clean_categories(w.feed("erp_px_cat_g1v2"), keep=keep),
    }


def cleaned_tables(w: Warehouse) -> dict:
    return {"clean_customers": w.customers, "clean_products": w.products, "clean_sales": w.sales,
            "clean_locations": w.locations, "clean_demographics": w.demographics, "clean_categories": w.categories}


def check_expectations(spark: SparkSession, base_path: str) -> DataFrame:
    """Passed and failed counts of the nine quality rules, gathered while the cleaned tables are written.

    Each cleaned table is written once to the shared scratch folder with its rule counters attached
    (``observe``), so the counts cost no extra pass over the data.
    """
    w = Warehouse(spark, base_path)
    out = scratch_path(spark, "silver")
    results = []
    for table, df in cleaned_tables(w).items():
        results += quality_io.write_observed(df, f"{out}/{table}", table, silver.rules_for(table, w.as_of))
    return quality_io.counts_frame(spark, results)


def enforce_expectations(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows left out of a warehouse that is built only from rows passing every quality rule, with the rules they broke."""
    return Warehouse(spark, base_path, passing_only=True).set_aside()


def expectation_failures_by_file(spark: SparkSession, base_path: str) -> DataFrame:
    """Rule failures per cleaned table, rule and source file."""
    w = Warehouse(spark, base_path)
    return reports.expectation_failures_by_file(_cleaned_with_source(w), w.as_of)


def sales_repair_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """Per load day, sales lines whose amount or price was repaired or whose order date was lost."""
    return reports.sales_repair_audit(Warehouse(spark, base_path).feed("crm_sales_details"))


def unmapped_code_report(spark: SparkSession, base_path: str) -> DataFrame:
    """Sent codes that decode to the unknown label."""
    w = Warehouse(spark, base_path)
    return reports.unmapped_code_report(w.feed("crm_cust_info"), w.feed("crm_prd_info"), w.feed("erp_cust_az12"))


def column_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Nulls, blanks, distinct values and lengths for every source column of the six raw feeds."""
    w = Warehouse(spark, base_path)
    return _union([reports.column_profile(t, w.raw(t)) for t, _ in reports.all_feed_tables()])


def duplicate_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """Exact repeats and re-sent rows per raw feed."""
    w = Warehouse(spark, base_path)
    return _union([reports.duplicate_rows(t, w.raw(t)) for t, _ in reports.all_feed_tables()])


def daily_load_volume(spark: SparkSession, base_path: str) -> DataFrame:
    """Files, rows, ignored rows and re-sent rows per feed table and load day."""
    w = Warehouse(spark, base_path)
    return _union([reports.daily_load_volume(t, w.raw(t), suffix) for t, suffix in reports.all_feed_tables()])


def merge_rejections(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows the keyed merges reject for a missing key or sequence."""
    w = Warehouse(spark, base_path)
    return reports.merge_rejections(w.customers, w.unified_products)


def conflicting_customer_versions(spark: SparkSession, base_path: str) -> DataFrame:
    """Customers whose newest rows disagree on the same create date."""
    return reports.conflicting_customer_versions(Warehouse(spark, base_path).customers)


def customer_key_reconciliation(spark: SparkSession, base_path: str) -> DataFrame:
    """ERP customer numbers that match no CRM customer number."""
    w = Warehouse(spark, base_path)
    return reports.customer_key_reconciliation(w.customers, w.demographics, w.locations)


def sales_date_anomalies(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales lines with missing or inconsistent dates after cleaning."""
    return reports.sales_date_anomalies(Warehouse(spark, base_path).sales)


def referential_integrity(spark: SparkSession, base_path: str) -> DataFrame:
    """Child rows without a parent for each relation of the model."""
    w = Warehouse(spark, base_path)
    return reports.referential_integrity(w.sales, w.latest_customers, w.products, w.demographics, w.locations,
                                         w.categories)


def gender_resolution_summary(spark: SparkSession, base_path: str) -> DataFrame:
    """How unified gender was decided between CRM and ERP values."""
    w = Warehouse(spark, base_path)
    return reports.gender_resolution_summary(w.latest_customers, w.demographics)


def category_coverage(spark: SparkSession, base_path: str) -> DataFrame:
    """Products per category code and whether the ERP knows the code."""
    w = Warehouse(spark, base_path)
    return reports.category_coverage(w.products, w.categories)


def customer_source_coverage(spark: SparkSession, base_path: str) -> DataFrame:
    """Latest customers by presence of ERP birth data and location."""
    w = Warehouse(spark, base_path)
    return reports.customer_source_coverage(w.latest_customers, w.demographics, w.locations)


def latest_locations(spark: SparkSession, base_path: str) -> DataFrame:
    """Type 1 view of the location feed with the number of country changes."""
    return reports.latest_locations(Warehouse(spark, base_path).locations)


# ------------------------------------------------------------------ dimension audits

def orphan_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales values that resolve to no current customer or product."""
    w = Warehouse(spark, base_path)
    return reports.orphan_sales(gold.resolve_current(w.sales, silver.customer_keys(w.customers), w.product_history))


def fact_fanout(spark: SparkSession, base_path: str) -> DataFrame:
    """How often the history-wide fact join repeats a sales line."""
    w = Warehouse(spark, base_path)
    return reports.fact_fanout(w.sales, w.customer_history, w.product_history)


def duplicate_product_numbers(spark: SparkSession, base_path: str) -> DataFrame:
    """Product numbers held by more than one current product row."""
    return reports.duplicate_product_numbers(Warehouse(spark, base_path).dim_products)


def customer_dim_as_of(spark: SparkSession, base_path: str) -> DataFrame:
    """The customer dimension as it stood at 2025-01-01 00:00 UTC."""
    return reports.customer_dim_as_of(Warehouse(spark, base_path).customer_history)


def customer_change_log(spark: SparkSession, base_path: str) -> DataFrame:
    """Every tracked attribute change between consecutive customer versions."""
    return reports.customer_change_log(Warehouse(spark, base_path).customer_history)


def product_cost_changes(spark: SparkSession, base_path: str) -> DataFrame:
    """Each product number's cost from version to version."""
    return reports.product_cost_changes(Warehouse(spark, base_path).products)


# ------------------------------------------------------------------ sales analytics

def sales_by_country(spark: SparkSession, base_path: str) -> DataFrame:
    """Repaired sales per current customer country."""
    w = Warehouse(spark, base_path)
    return reports.sales_by_country(w.fact_sales_current, w.dim_customers)


def monthly_sales_by_category(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue, quantity and lines per order month and product category."""
    w = Warehouse(spark, base_path)
    return reports.monthly_sales_by_category(w.fact_sales_current, w.dim_products)


def sales_by_product_line(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue and quantity per product line and order year."""
    w = Warehouse(spark, base_path)
    return reports.sales_by_product_line(w.fact_sales_current, w.dim_products)


def gross_margin_by_category(spark: SparkSession, base_path: str) -> DataFrame:
    """Gross margin per order month and category, at the product cost in effect on each order date."""
    w = Warehouse(spark, base_path)
    priced = gold.fact_sales_point_in_time(w.sales, w.products, w.customer_history, keep=("sls_quantity",))
    return reports.gross_margin_by_category(priced.withColumnRenamed("sls_quantity", "quantity"), w.dim_products)


def sales_by_segment(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue, orders, lines and buyers per customer segment and order month."""
    return reports.sales_by_segment(Warehouse(spark, base_path).fact_sales_by_customer, customer_segments(spark, base_path))


def sales_cube(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales totals for every subset of month, country, category and product line."""
    w = Warehouse(spark, base_path)
    return reports.sales_cube(w.fact_sales_current, w.dim_customers, w.dim_products)


def customer_lifetime_value(spark: SparkSession, base_path: str) -> DataFrame:
    """Orders, lines, revenue and first and last order per customer."""
    return reports.customer_lifetime_value(Warehouse(spark, base_path).fact_sales_by_customer)


def sales_by_age_band(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue and buyers per customer age band at order time."""
    w = Warehouse(spark, base_path)
    return reports.sales_by_age_band(w.fact_sales_current, w.dim_customers)


def product_line_mix_by_country(spark: SparkSession, base_path: str) -> DataFrame:
    """Share of each product line in each country's revenue."""
    w = Warehouse(spark, base_path)
    return reports.product_line_mix_by_country(w.fact_sales_current, w.dim_customers, w.dim_products)


def cohort_retention(spark: SparkSession, base_path: str) -> DataFrame:
    """Monthly retention by first-order cohort."""
    return reports.cohort_retention(Warehouse(spark, base_path).fact_sales_by_customer)


def new_vs_returning_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Monthly revenue split between first-time and returning customers."""
    return reports.new_vs_returning_sales(Warehouse(spark, base_path).fact_sales_by_customer)


def running_revenue_by_customer(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily revenue per customer with its running total."""
    return reports.running_revenue_by_customer(Warehouse(spark, base_path).fact_sales_by_customer)


def rfm_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return reports.rfm_scores(reports.customer_lifetime_value(Warehouse(spark, base_path).fact_sales_by_customer))


def top_products_by_revenue(spark: SparkSession, base_path: str) -> DataFrame:
    """The 20 product numbers with the highest repaired revenue."""
    return reports.top_products_by_revenue(Warehouse(spark, base_path).sales)


def order_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Lines, quantity, amount and dates per sales order."""
    return reports.order_totals(Warehouse(spark, base_path).sales)


def shipping_delays(spark: SparkSession, base_path: str) -> DataFrame:
    """Order-to-ship and ship-to-due days per order month."""
    return reports.shipping_delays(Warehouse(spark, base_path).sales)


def price_variance_by_product(spark: SparkSession, base_path: str) -> DataFrame:
    """Spread of the repaired unit price per product number."""
    return reports.price_variance_by_product(Warehouse(spark, base_path).sales)


def late_arriving_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales lines by days from order date to landing."""
    return reports.late_arriving_sales(Warehouse(spark, base_path).sales)


def basket_pairs(spark: SparkSession, base_path: str) -> DataFrame:
    """Products bought together in at least five orders, with support and lift."""
    return reports.basket_pairs(Warehouse(spark, base_path).sales)


def _union(parts: list) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ landing delivered files

def delivered_lines(spark: SparkSession, base_path: str) -> DataFrame:
    """The delivered CSV text of the shared landing folder, one row per line."""
    return read_table(spark, base_path, "landing_lines")


def route_files(spark: SparkSession, base_path: str) -> DataFrame:
    """Each delivered file with the feed its name routes it to."""
    return landing.route_files(delivered_lines(spark, base_path))


def infer_feed_schema(spark: SparkSession, base_path: str) -> DataFrame:
    """Each feed's column list from its earliest file, kept for later runs, with the count of files that disagree."""
    return Lander(spark, scratch_path(spark, "landing")).infer_schemas(delivered_lines(spark, base_path))


def _landed(spark: SparkSession, base_path: str) -> Lander:
    lander = Lander(spark, scratch_path(spark, "landing"))
    lander.run(delivered_lines(spark, base_path))
    return lander


def land_feeds(spark: SparkSession, base_path: str) -> DataFrame:
    """Land every feed from the landing folder in one run; one report row per routed file."""
    return _landed(spark, base_path).progress().drop("run")


def land_cust_info(spark: SparkSession, base_path: str) -> DataFrame:
    """Raw CRM customer rows landed from the landing folder."""
    return _landed(spark, base_path).raw_table("cust_info")


def land_prd_info(spark: SparkSession, base_path: str) -> DataFrame:
    """Raw CRM product rows landed from the landing folder."""
    return _landed(spark, base_path).raw_table("prd_info")


def land_sales_details(spark: SparkSession, base_path: str) -> DataFrame:
    """Raw CRM sales rows landed from the landing folder."""
    return _landed(spark, base_path).raw_table("sales_details")


def land_loc_a101(spark: SparkSession, base_path: str) -> DataFrame:
    """Raw ERP location rows landed from the landing folder."""
    return _landed(spark, base_path).raw_table("LOC_A101")


def land_cust_az12(spark: SparkSession, base_path: str) -> DataFrame:
    """Raw ERP customer rows landed from the landing folder."""
    return _landed(spark, base_path).raw_table("CUST_AZ12")


def land_px_cat_g1v2(spark: SparkSession, base_path: str) -> DataFrame:
    """Raw ERP category rows landed from the landing folder."""
    return _landed(spark, base_path).raw_table("PX_CAT_G1V2")


def quarantine_malformed_lines(spark: SparkSession, base_path: str) -> DataFrame:
    """Malformed data lines of accepted files, kept with their text."""
    return _landed(spark, base_path).quarantine()


RESUME_CUTOFF = dt.datetime(2025, 1, 1)


def resume_landing(spark: SparkSession, base_path: str) -> DataFrame:
    """Land in two runs split at 2025-01-01, then once more with nothing new; files and rows per feed."""
    lines = delivered_lines(spark, base_path)
    lander = Lander(spark, scratch_path(spark, "landing"))
    lander.run(lines.filter(F.col("arrived_at") < utc_instant(RESUME_CUTOFF)))
    lander.run(lines)
    lander.run(lines)
    files = (lander.progress().filter(F.col("status") == "landed").groupBy("feed")
             .agg(F.count(F.lit(1)).alias("files")))
    rows = _union([lander.raw_table(f.feed).groupBy().agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(f.feed).alias("feed"), "rows") for f in FEEDS])
    return files.join(rows, "feed", "left").select("feed", F.col("files").cast("bigint"),
                                                   F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# ------------------------------------------------------------------ fixed-memory estimates

def approx_distinct_customers_by_month(spark: SparkSession, base_path: str) -> DataFrame:
    """Estimated distinct buying customers per order month, a few kilobytes of sketch per month."""
    sales = Warehouse(spark, base_path).sales
    known = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return (known.groupBy(reports.month_of("sls_order_dt").alias("month"))
            .agg(sketches.approx_distinct("sls_cust_id").alias("customers")))


SALES_QUANTILES = (0.5, 0.9, 0.99)


def approx_sales_quantiles(spark: SparkSession, base_path: str) -> DataFrame:
    """Median, 90th and 99th percentile of the repaired line amount per product line."""
    w = Warehouse(spark, base_path)
    fact = reports.with_product(w.fact_sales_current, w.dim_products, "product_line")
    return sketches.approx_quantiles(fact.filter(F.col("sales_amount").isNotNull()), "product_line",
                                     "sales_amount", SALES_QUANTILES)


def heavy_hitter_products(spark: SparkSession, base_path: str) -> DataFrame:
    """Product numbers holding at least 1% of all sales lines, from one bounded-memory pass."""
    return sketches.heavy_hitters(Warehouse(spark, base_path).sales, "sls_prd_key", support=0.01)


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def sample_sales_by_month(spark: SparkSession, base_path: str) -> DataFrame:
    """A reproducible 1% sample of sales lines; each line is kept independently, so every order month
    (the stratum, NULL dates included) keeps about 1% of its lines."""
    # cleaning maps rows one to one, so the raw rows are sampled first
    raw = read_table(spark, base_path, "crm_sales_details", spread=False)
    sales = silver.clean_sales(routed(sketches.sample_stored_rows(raw, SAMPLE_FRACTION, SAMPLE_SEED), "crm_sales_details"))
    return sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity")


# ------------------------------------------------------------------ identity resolution

def customer_identity_clusters(spark: SparkSession, base_path: str) -> DataFrame:
    """Customer ids and customer numbers linked through shared CRM rows, grouped into clusters."""
    components = graph.connected_components(customer_plans.identity_links(Warehouse(spark, base_path).customers))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", F.col("component").alias("cluster"), "size")


NAME_SIMILARITY = 0.8


def near_duplicate_customers(spark: SparkSession, base_path: str) -> DataFrame:
    """Pairs of current customers with the same birth date and names at least 80% alike (3-gram Jaccard)."""
    dim = Warehouse(spark, base_path).dim_customers.filter(F.col("birthdate").isNotNull())
    name = F.trim(F.lower(F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))))
    items = dim.select("customer_key", "birthdate", similarity.char_ngrams(name, 3).alias("grams"))
    pairs = similarity.similar_pairs(items, "customer_key", "birthdate", "grams", NAME_SIMILARITY)
    return pairs.select(F.col("key_a").alias("customer_key_a"), F.col("key_b").alias("customer_key_b"),
                        "similarity")


# ------------------------------------------------------------------ models

def customer_segments(spark: SparkSession, base_path: str) -> DataFrame:
    """Behavioural customer segments from recency, frequency and monetary value (k-means)."""
    return models.customer_segments(reports.customer_lifetime_value(Warehouse(spark, base_path).fact_sales_by_customer))


def repeat_purchase_model(spark: SparkSession, base_path: str) -> DataFrame:
    """Per customer, the predicted chance of ordering within 90 days after 2025-07-01, and what happened."""
    return models.repeat_purchase_model(Warehouse(spark, base_path).fact_sales_by_customer)


def monthly_revenue_forecast(spark: SparkSession, base_path: str) -> DataFrame:
    """Next three months' revenue per product category from its monthly history."""
    w = Warehouse(spark, base_path)
    return models.monthly_revenue_forecast(models.monthly_category_revenue(w.fact_sales_current, w.dim_products))


def product_recommendations(spark: SparkSession, base_path: str) -> DataFrame:
    """Five products per customer from co-purchase behaviour across all customers (ALS)."""
    w = Warehouse(spark, base_path)
    return models.product_recommendations(w.fact_sales_current, w.dim_products)


# ------------------------------------------------------------------ stateful maintenance

def load_days(spark: SparkSession, base_path: str, tables: list[str]) -> list[dt.date]:
    """The UTC days on which any row of ``tables`` landed, in order (one entry per calendar day)."""
    days = _union([read_table(spark, base_path, t).select(utc_date("loaded_at").alias("d")) for t in tables])
    return [r.d for r in days.distinct().orderBy("d").collect()]


def load_spans(days: list[dt.date], months: int) -> list[tuple[dt.date, dt.date]]:
    """First and last load day of each calendar span of ``months`` months, in order: the steps in which a backlog is merged."""
    spans = {}
    for day in days:
        spans.setdefault((day.year * 12 + day.month - 1) // months, []).append(day)
    return [(loads[0], loads[-1]) for _, loads in sorted(spans.items())]


def refresh_warehouse(spark: SparkSession, base_path: str, months: int = 3) -> DataFrame:
    """Refresh all published tables over all loads in order, then once more with nothing new.

    The backlog is worked off in spans of ``months`` months; the tables end up as after daily runs.
    """
    refresh = WarehouseRefresh(spark, base_path, scratch_path(spark, "warehouse"))
    spans = load_spans(load_days(spark, base_path, [f.table for f in FEEDS]), months)
    for _, last in spans + spans[-1:]:
        refresh.run(last)
    return refresh.row_counts()


def merge_customer_changes(spark: SparkSession, base_path: str, months: int = 3) -> DataFrame:
    """Customer type 2 history merged load by load, with the last load replayed.

    The backlog is merged in order in spans of ``months`` months; the history is the same as after daily merges, since each
    row keeps its load day.
    """
    w = Warehouse(spark, base_path)
    merge = CustomerHistoryMerge(spark, scratch_path(spark, "customer-merge"))
    spans = load_spans(load_days(spark, base_path, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"]), months)
    for span in spans + spans[-1:]:
        merge.run(str(span[0]), *[landed_between(rows, *span, "dwh_create_date") for rows in (w.customers, w.demographics, w.locations)])
    return merge.history()


def merge_product_changes(spark: SparkSession, base_path: str) -> DataFrame:
    """Product type 2 history merged one load day at a time, with the last day replayed."""
    merge = ProductHistoryMerge(spark, scratch_path(spark, "product-merge"))
    products = silver.clean_products(read_feed(spark, base_path, "crm_prd_info", spread=False)).drop("prd_end_dt")
    categories = silver.clean_categories(read_feed(spark, base_path, "erp_px_cat_g1v2", spread=False))
    days = load_days(spark, base_path, ["crm_prd_info", "erp_px_cat_g1v2"])
    for day in days + days[-1:]:
        merge.run(str(day), *[landed_between(rows, day, day, "dwh_create_date") for rows in (products, categories)])
    return merge.history()


def merge_sales_lines(spark: SparkSession, base_path: str, months: int = 3) -> DataFrame:
    """Sales lines merged from daily loads so that repeated lines and re-sent files count once.

    The backlog is merged in order in spans of ``months`` months, the last one twice; each load day keeps its own lines.
    """
    merge = SalesLineMerge(spark, scratch_path(spark, "sales-merge"))
    sales = read_feed(spark, base_path, "crm_sales_details")
    spans = load_spans(load_days(spark, base_path, ["crm_sales_details"]), months)
    for span in spans + spans[-1:]:
        merge.run(landed_between(sales, *span))
    return merge.lines()


def merge_fact_sales(spark: SparkSession, base_path: str, months: int = 3) -> DataFrame:
    """The sales fact merged load by load, with the last load replayed: lines get their keys once customer and product arrive.

    The backlog is merged in order in spans of ``months`` months; each row keeps its load day, so the fact is the same as after
    daily merges.
    """
    merge = SalesFactMerge(spark, scratch_path(spark, "fact-merge"))
    feeds = [(read_feed(spark, base_path, table), clean) for table, clean in (
        ("crm_sales_details", silver.clean_sales), ("crm_cust_info", silver.clean_customers), ("crm_prd_info", silver.clean_products))]
    spans = load_spans(load_days(spark, base_path, ["crm_sales_details", "crm_cust_info", "crm_prd_info"]), months)
    for span in spans + spans[-1:]:
        merge.run(*span, *[clean(landed_between(raw, *span)) for raw, clean in feeds])
    return merge.fact()


def withdraw_delivery(spark: SparkSession, base_path: str, load_day: dt.date = dt.date(2025, 3, 9)) -> DataFrame:
    """Rows removed from and added to each published table when everything landed on ``load_day`` is taken back."""
    refresh = WarehouseRefresh(spark, base_path, scratch_path(spark, "warehouse"))
    refresh.run(max([*load_days(spark, base_path, [f.table for f in FEEDS]), load_day]))
    return refresh.withdraw(load_day)


def purge_inactive_customers(spark: SparkSession, base_path: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """People not heard of since ``cutoff`` (UTC), whose personal data is left out of a new set of landed and published tables."""
    landed = scratch_path(spark, "purged-landed")
    purged = retention.purge_inactive(spark, base_path, landed, cutoff)
    days = load_days(spark, landed, [f.table for f in FEEDS])
    if days:
        WarehouseRefresh(spark, landed, scratch_path(spark, "purged-warehouse")).run(days[-1])
    return purged


def product_dim_as_of(spark: SparkSession, base_path: str) -> DataFrame:
    """The product dimension as it stood at 2025-01-01 00:00 UTC, from the type 2 history."""
    return reports.product_dim_as_of(Warehouse(spark, base_path).product_history)


def daily_quality_trend(spark: SparkSession, base_path: str) -> DataFrame:
    """Failure rate of every quality rule per cleaned table and load day, to spot a bad delivery day."""
    w = Warehouse(spark, base_path)
    return reports.daily_quality_trend(cleaned_tables(w), w.as_of)
