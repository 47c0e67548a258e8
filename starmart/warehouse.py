"""A lazily built view of the whole warehouse over one folder of landed tables.

``Warehouse(spark, base_path)`` exposes every silver and gold table as a DataFrame property. Nothing
is computed until an action runs; properties are memoised so a job that needs the customer history
twice builds the plan once (Spark then reuses identical shuffle stages within one query).

With ``passing_only`` all tables are built from the cleaned rows that pass every quality rule; ``set_aside`` has the others.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import failed_rules
from starmart.plans import gold, silver
from starmart.sources.feeds import FEEDS, dealt_by, read_feed, read_table


class Warehouse:
    def __init__(self, spark: SparkSession, base_path: str, as_of: dt.date = silver.DEFAULT_AS_OF,
                 passing_only: bool = False):
        self.passing_only = passing_only
        self.spark = spark
        self.base_path = base_path
        self.as_of = as_of

    def raw(self, table: str) -> DataFrame:
        """All landed rows of a feed table, routing not applied."""
        return read_table(self.spark, self.base_path, table)

    def feed(self, table: str) -> DataFrame:
        """Landed rows routed to their feed by case-sensitive file suffix."""
        return read_feed(self.spark, self.base_path, table)

    def _kept(self, table: str, cleaned: DataFrame) -> DataFrame:
        return cleaned.filter(F.size(failed_rules(silver.rules_for(table, self.as_of))) == 0) if self.passing_only else cleaned

    def set_aside(self) -> DataFrame:
        """Cleaned rows that fail a quality rule: the rules, and the raw row as it was delivered."""
        cleaners = {"crm_cust_info": ("clean_customers", silver.clean_customers), "crm_prd_info": ("clean_products", silver.clean_products),
                    "crm_sales_details": ("clean_sales", silver.clean_sales), "erp_loc_a101": ("clean_locations", silver.clean_locations),
                    "erp_cust_az12": ("clean_demographics", partial(silver.clean_demographics, as_of=self.as_of)),
                    "erp_px_cat_g1v2": ("clean_categories", silver.clean_categories)}
        parts = []
        for feed in FEEDS:
            table, clean = cleaners[feed.table]
            raw = self.feed(feed.table).withColumn("raw_values", F.array(*feed.columns))
            broken = clean(raw, keep=("source_file", "loaded_at", "raw_values")).withColumn(
                "failed_rules", failed_rules(silver.rules_for(table, self.as_of)))
            parts.append(broken.filter(F.size("failed_rules") > 0)
                         .select(F.lit(table).alias("table_name"), "failed_rules", "source_file", "loaded_at", "raw_values"))
        return reduce(DataFrame.unionByName, parts)

    # silver: cleaned feeds
    @cached_property
    def customers(self) -> DataFrame:
        return self._kept("clean_customers", silver.clean_customers(self.feed("crm_cust_info")))

    @cached_property
    def products(self) -> DataFrame:
        return self._kept("clean_products", silver.clean_products(self.feed("crm_prd_info")))

    @cached_property
    def sales(self) -> DataFrame:
        return self._kept("clean_sales", silver.clean_sales(self.feed("crm_sales_details")))

    @cached_property
    def locations(self) -> DataFrame:
        return self._kept("clean_locations", silver.clean_locations(self.feed("erp_loc_a101")))

    @cached_property
    def demographics(self) -> DataFrame:
        return self._kept("clean_demographics", silver.clean_demographics(self.feed("erp_cust_az12"), self.as_of))

    @cached_property
    def categories(self) -> DataFrame:
        return self._kept("clean_categories", silver.clean_categories(self.feed("erp_px_cat_g1v2")))

    # silver: keyed tables
    @cached_property
    def latest_customers(self) -> DataFrame:
        return silver.latest_customers(self.customers)

    @cached_property
    def unified_customers(self) -> DataFrame:
        return silver.unify_customers(self.latest_customers, self.demographics, self.locations)

    @cached_property
    def current_customers(self) -> DataFrame:
        return silver.current_customers(self.latest_customers, self.demographics, self.locations)

    @cached_property
    def unified_products(self) -> DataFrame:
        return silver.unify_products(self.products, self.categories)

    @cached_property
    def customer_history(self) -> DataFrame:
        return silver.customer_history(self.customers, self.demographics, self.locations)

    @cached_property
    def product_history(self) -> DataFrame:
        return silver.product_history(self.products, self.categories)

    # gold
    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.customer_history, self.product_history)

    @cached_property
    def fact_sales_current(self) -> DataFrame:
        return gold.fact_sales_current(self.sales, silver.customer_keys(self.customers), self.product_history)

    @cached_property
    def fact_sales_by_customer(self) -> DataFrame:
        """``fact_sales_current`` for work on one customer at a time: a task gets a bounded share of the lines."""
        dealt = dealt_by(self.sales, "sls_cust_id", self.base_path, "crm_sales_details")
        return gold.fact_sales_current(dealt, silver.customer_keys(self.customers), self.product_history)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.current_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.product_history)
