"""Silver layer: cleaned feeds, the type 1 customer table, unified records and type 2 histories.

Each cleaning job is a single projection over the routed raw rows (no shuffle), so it serves batch
and streaming alike. ``dwh_create_date`` is the landing time of the row's file, which makes every
result reproducible from the landed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import cleaning as C
from starmart.functions.clock import utc_date
from starmart.functions.codes import (COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE,
                                      UNKNOWN)
from starmart.operators import history as H

DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Quality rules per cleaned table (rule name -> SQL predicate).
RULES = {
    "clean_customers": {"valid_cst_id": "cst_id IS NOT NULL"},
    "clean_products": {"valid_prd_id": "prd_id IS NOT NULL", "non_negative_cost": "prd_cost >= 0"},
    "clean_sales": {"valid_sls_ord_num": "sls_ord_num IS NOT NULL", "positive_quantity": "sls_quantity > 0"},
    "clean_locations": {"valid_cid": "cid IS NOT NULL"},
    "clean_demographics": {"valid_cid": "cid IS NOT NULL",
                           "valid_bdate_range": "bdate IS NULL OR bdate < DATE'{as_of}'"},
    "clean_categories": {"valid_id": "id IS NOT NULL"},
}


def rules_for(table: str, as_of=DEFAULT_AS_OF) -> dict:
    return {name: pred.format(as_of=as_of.isoformat()) for name, pred in RULES[table].items()}


CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                    "cst_create_date", "dwh_create_date"]
UNIFIED_CUSTOMER_COLUMNS = ["customer_key", "customer_number", "first_name", "last_name", "marital_status",
                            "create_date", "gender", "birthdate", "country", "change_timestamp"]
CUSTOMER_TRACKED = ["gender", "marital_status", "country", "birthdate"]
UNIFIED_PRODUCT_COLUMNS = ["product_key", "product_number", "product_name", "category_id", "start_date", "cost",
                           "product_line", "category", "subcategory", "maintenance", "change_timestamp"]
PRODUCT_TRACKED = ["cost", "category", "subcategory", "maintenance", "product_line"]


def clean_customers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed id and date, bare customer number, trimmed names, decoded status and gender."""
    return raw.select(
        C.to_int("cst_id").alias("cst_id"),
        C.strip_separator("cst_key").alias("cst_key"),
        C.trim_text("cst_firstname").alias("cst_firstname"),
        C.trim_text("cst_lastname").alias("cst_lastname"),
        C.decode_labels("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        C.decode_labels("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        C.parse_iso_date("cst_create_date").alias("cst_create_date"),
        F.col("loaded_at").alias("dwh_create_date"),
        *keep,
    )


def clean_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split key, trimmed name, default cost, decoded line and derived version end dates.

    The end date is the day before the next version of the same raw product key starts; raw end
    dates are ignored because the source often sends them wrong.
    """
    parsed = raw.select(
        C.to_int("prd_id").alias("prd_id"),
        C.category_of("prd_key").alias("cat_id"),
        C.number_after("prd_key").alias("__number"),
        C.trim_text("prd_nm").alias("prd_nm"),
        C.fill_default(C.truncate_to_int(C.to_number("prd_cost")), 0).alias("prd_cost"),
        C.decode_labels("prd_line", PRODUCT_LINE).alias("prd_line"),
        C.parse_iso_date("prd_start_dt").alias("prd_start_dt"),
        F.col("loaded_at").alias("dwh_create_date"),
        F.col("prd_key").alias("__raw_key"),
        *keep,
    )
    ended = H.effective_end_dates(
        parsed, "__raw_key", "prd_start_dt",
        tiebreak=["prd_id", "cat_id", "__number", "prd_nm", "prd_cost", "prd_line", "dwh_create_date"],
        out="prd_end_dt")
    return ended.select("prd_id", "cat_id", F.col("__number").alias("prd_key"), "prd_nm", "prd_cost", "prd_line",
                        "prd_start_dt", "prd_end_dt", "dwh_create_date", *keep)


def parsed_sales_numbers(raw: DataFrame) -> tuple:
    """The raw amount, quantity and price as numbers (S, Q, P); unparseable text is NULL."""
    return C.to_number("sls_sales"), C.to_number("sls_quantity"), C.to_number("sls_price")


def clean_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed compact dates and repaired amount and price; both repairs read the raw values."""
    # each number is parsed once, in a step of its own; the repairs mention them many times
    parsed = raw.withColumns(dict(zip(("__amount", "__quantity", "__price"), parsed_sales_numbers(raw))))
    s, q, p = F.col("__amount"), F.col("__quantity"), F.col("__price")
    return parsed.select(
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        C.to_int("sls_cust_id").alias("sls_cust_id"),
        C.parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_amount(s, q, p).alias("sls_sales"),
        C.truncate_to_int(q).alias("sls_quantity"),
        C.repair_price(s, q, p).alias("sls_price"),
        F.col("loaded_at").alias("dwh_create_date"),
        *keep,
    )


def clean_locations(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bare customer number and standard country names."""
    return raw.select(
        C.strip_separator("cid").alias("cid"),
        C.standardize_values("cntry", COUNTRY_ALIASES).alias("cntry"),
        F.col("loaded_at").alias("dwh_create_date"),
        *keep,
    )


def clean_demographics(raw: DataFrame, as_of=DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Customer number without the ``NAS`` prefix, plausible birth date, decoded gender."""
    return raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_after(C.parse_iso_date("bdate"), as_of).alias("bdate"),
        C.decode_labels("gen", ERP_GENDER).alias("gen"),
        F.col("loaded_at").alias("dwh_create_date"),
        *keep,
    )


def clean_categories(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Category attributes trimmed; the id is left as sent and re-sent ids stay separate rows."""
    return raw.select(
        F.col("id"),
        C.trim_text("cat").alias("cat"),
        C.trim_text("subcat").alias("subcat"),
        C.trim_text("maintenance").alias("maintenance"),
        F.col("loaded_at").alias("dwh_create_date"),
        *keep,
    )


def latest_customers(customers: DataFrame) -> DataFrame:
    """Type 1 customer table: per ``cst_id`` the row with the greatest create date.

    Ties go to the later load, then to the greatest values column by column. Rows without id or
    create date are rejected, so a late row with an older date never replaces a newer one.
    """
    usable = H.reject_nulls(customers, "cst_id", "cst_create_date")
    return H.latest_per_key(usable, "cst_id", ["cst_create_date", "dwh_create_date"], CUSTOMER_COLUMNS)


def unify_customers(latest: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One customer record per CRM customer and matching ERP rows.

    ERP rows are not deduplicated: a customer yields one row per matching demographics row times
    matching location row. Gender comes from the CRM unless it is unknown there.
    """
    crm = latest.alias("crm")
    joined = (crm.join(demographics.alias("az"), F.col("crm.cst_key") == F.col("az.cid"), "left")
              .join(locations.alias("loc"), F.col("crm.cst_key") == F.col("loc.cid"), "left"))
    return joined.select(
        F.col("crm.cst_id").alias("customer_key"),
        F.col("crm.cst_key").alias("customer_number"),
        F.col("crm.cst_firstname").alias("first_name"),
        F.col("crm.cst_lastname").alias("last_name"),
        F.col("crm.cst_marital_status").alias("marital_status"),
        F.col("crm.cst_create_date").alias("create_date"),
        C.prefer_source(F.col("crm.cst_gndr"), F.col("az.gen")).alias("gender"),
        F.col("az.bdate").alias("birthdate"),
        F.col("loc.cntry").alias("country"),
        F.col("crm.dwh_create_date").alias("change_timestamp"),
    )


def unify_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each cleaned product version with its ERP category fields (``n/a`` when missing)."""
    joined = products.alias("p").join(categories.alias("c"), F.col("p.cat_id") == F.col("c.id"), "left")
    return joined.select(
        F.col("p.prd_id").alias("product_key"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("p.prd_start_dt").alias("start_date"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        C.fill_default(F.col("c.cat"), UNKNOWN).alias("category"),
        C.fill_default(F.col("c.subcat"), UNKNOWN).alias("subcategory"),
        C.fill_default(F.col("c.maintenance"), UNKNOWN).alias("maintenance"),
        F.col("p.dwh_create_date").alias("change_timestamp"),
    )


def load_day(ts_col: str = "dwh_create_date"):
    """UTC calendar day of a load stamp (the session time zone is UTC)."""
    return utc_date(ts_col)


def customer_history(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Type 2 customer dimension as produced by one refresh per load day.

    A refresh of day D computes the unified customers from the rows landed up to the end of D.
    Instead of replaying every refresh, the job derives the same result directly:

    1. The succession of type 1 winners per ``cst_id`` across days (``running_winners``). A winner's
       unified row comes from the last refresh before its successor arrived, so it sees exactly the
       ERP rows landed before the successor's day (all ERP rows for the current winner).
    2. Among the ERP matches of that refresh the greatest unified row is kept. Its ERP part is the
       greatest (gender, birth date) over demographics rows and the greatest country over location
       rows, so both are running maxima over per-day summaries, walked together in one pass per
       customer number (``cumulative_before``); no demographics x location product is ever formed.
    3. ``scd2`` over the winners ordered by change time builds the versions.
    """
    usable = H.reject_nulls(customers, "cst_id", "cst_create_date").withColumn("__day", load_day())
    winners = H.running_winners(usable, "cst_id", "__day", ["cst_create_date", "dwh_create_date"],
                                CUSTOMER_COLUMNS)
    demo_daily = (demographics.filter(F.col("cid").isNotNull())
                  .groupBy("cid", load_day().alias("__day"))
                  .agg(F.max("bdate").alias("__bdate"), F.max(F.struct("gen", "bdate")).alias("__gen_bdate")))
    loc_daily = (locations.filter(F.col("cid").isNotNull())
                 .groupBy("cid", load_day().alias("__day"))
                 .agg(F.max("cntry").alias("__cntry")))
    with_loc = H.cumulative_before(winners, "cst_key", "__until", [
        (demo_daily, "cid", "__day", {"__bdate": "__bdate", "__gen_bdate": "__gen_bdate"}),
        (loc_daily, "cid", "__day", {"__cntry": "__cntry"}),
    ])
    unified = with_loc.select(*unified_with_greatest_match())
    # one winner per key and day, and winners of different days never share a load stamp, so a
    # key holds at most one row per load day
    return H.scd2(unified, "customer_key", "change_timestamp", CUSTOMER_TRACKED, UNIFIED_CUSTOMER_COLUMNS,
                  unique=True, split_hot_keys=False)


def unified_with_greatest_match() -> list:
    """Unified customer columns from a CRM row and the summaries of its ERP rows."""
    crm_unknown = F.col("cst_gndr") == UNKNOWN
    return [
        F.col("cst_id").alias("customer_key"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_create_date").alias("create_date"),
        F.when(crm_unknown, F.coalesce(F.col("__gen_bdate.gen"), F.lit(UNKNOWN)))
         .otherwise(F.col("cst_gndr")).alias("gender"),
        F.when(crm_unknown, F.col("__gen_bdate.bdate")).otherwise(F.col("__bdate")).alias("birthdate"),
        F.col("__cntry").alias("country"),
        F.col("dwh_create_date").alias("change_timestamp"),
    ]


def current_customers(latest: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The open row of each customer in ``customer_history``, without building the history.

    The last winner of a customer is its type 1 row, and it sees all ERP rows of its customer number.
    """
    demo = (demographics.filter(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("__demo_cid"))
            .agg(F.max("bdate").alias("__bdate"), F.max(F.struct("gen", "bdate")).alias("__gen_bdate")))
    loc = (locations.filter(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("__loc_cid"))
           .agg(F.max("cntry").alias("__cntry")))
    return (latest.join(demo, F.col("cst_key") == F.col("__demo_cid"), "left")
            .join(loc, F.col("cst_key") == F.col("__loc_cid"), "left").select(*unified_with_greatest_match()))


def customer_keys(customers: DataFrame) -> DataFrame:
    """``customer_key`` of every customer that has a current row."""
    return (H.reject_nulls(customers, "cst_id", "cst_create_date")
            .select(F.col("cst_id").alias("customer_key")).distinct())


def product_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Type 2 product dimension keyed by product version id.

    Every product row stays in every later refresh, so the latest refresh that holds a given key and
    change time is the final one: the history is ``scd2`` over the final unified products.
    """
    unified = unify_products(products, categories)
    # a product version id gets at most one change row per load, so its window stays small
    return H.scd2(unified, "product_key", "change_timestamp", PRODUCT_TRACKED, UNIFIED_PRODUCT_COLUMNS,
                  split_hot_keys=False)
