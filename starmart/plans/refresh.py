"""Stateful maintenance of the whole warehouse.

The refresh keeps its state in folders under a target path (on shared storage in a cluster) and is safe
to re-run: every write either replaces a whole rebuilt table or replaces exactly the partitions of
the load being processed (dynamic partition overwrite), and a run commits by writing its progress
row last. A run that dies before that is simply run again.

``WarehouseRefresh.run(through_day)`` processes the feed rows landed since the last committed run up to
the end of ``through_day``. Files may still have landed on the last committed day after its run, so that
day is looked at again; feeds without new rows are skipped:

1. append tables (cleaned customers, sales, locations, demographics, categories) gain the new load
   days as partitions, and a day with more rows than before is written anew; quality rules are counted
   over the days written (``observe``) and recorded per run;
2. the product table is rebuilt whole (its end dates need every version of a product);
3. the type 1 customer table merges the new rows into the key buckets they touch;
4. unified tables, both histories and the gold tables are rebuilt from the stored silver tables.

A run that finds no new rows writes only its progress row, so it changes no table.

``WarehouseRefresh.withdraw(day)`` takes back everything that landed on one day: its raw rows are copied to a folder of
their own, the day enters a list that every read of landed or appended rows leaves out from then on, and all tables
that depend on such rows are built again.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.clock import utc_date, utc_instant
from starmart.operators import history as H
from starmart.operators.quality import observe_rules
from starmart.plans import gold, silver
from starmart.session import exists, list_dir, read_text, stored, write_text
from starmart.sources.feeds import FEEDS, read_feed, read_table
from starmart.sources.files import finish_swap, refresh_table, replace_partitions, swap_partitions

# Tables the refresh publishes: name -> (layer, comment). Order is dependency order.
TABLES = {
    "clean_customers": ("silver", "Cleaned CRM customer rows, appended per load"),
    "clean_sales": ("silver", "Cleaned sales lines with repaired amounts, appended per load"),
    "clean_locations": ("silver", "Cleaned ERP customer countries, appended per load"),
    "clean_demographics": ("silver", "Cleaned ERP birth data and gender, appended per load"),
    "clean_categories": ("silver", "Cleaned ERP product categories, appended per load"),
    "clean_products": ("silver", "Cleaned product versions with derived end dates, rebuilt whole"),
    "latest_customers": ("silver", "Latest CRM row per customer id (type 1)"),
    "unify_customers": ("silver", "CRM customers joined with ERP birth data and country"),
    "unify_products": ("silver", "Product versions with ERP category attributes"),
    "customer_history": ("silver", "Type 2 customer history"),
    "product_history": ("silver", "Type 2 product history"),
    "fact_sales": ("gold", "Sales fact with keys from all dimension versions"),
    "dim_customers": ("gold", "Current customer dimension"),
    "dim_products": ("gold", "Current product dimension"),
}

# Tables whose rows are compared before and after a delivery is withdrawn.
PUBLISHED = ("customer_history", "product_history", "fact_sales", "dim_customers", "dim_products")

APPENDED = {
    "clean_customers": ("crm_cust_info", silver.clean_customers),
    "clean_sales": ("crm_sales_details", silver.clean_sales),
    "clean_locations": ("erp_loc_a101", silver.clean_locations),
    "clean_demographics": ("erp_cust_az12", silver.clean_demographics),
    "clean_categories": ("erp_px_cat_g1v2", silver.clean_categories),
}

BUCKETS = 16


def landed_between(df: DataFrame, first: dt.date | None, last: dt.date, ts: str = "loaded_at") -> DataFrame:
    """Rows landed on the UTC days ``first`` to ``last``; both bounds are literals, so they reach the scan."""
    rows = df.filter(F.col(ts) < _midnight(last + dt.timedelta(days=1)))
    return rows if first is None else rows.filter(F.col(ts) >= _midnight(first))


def _midnight(day: dt.date):
    return utc_instant(dt.datetime.combine(day, dt.time()))


class WarehouseRefresh:
    def __init__(self, spark: SparkSession, source: str, target: str, buckets: int = BUCKETS,
                 as_of: dt.date = silver.DEFAULT_AS_OF):
        """``as_of`` is the day after which a birth date counts as lying in the future."""
        self.spark = spark
        self.source = source
        self.as_of = as_of
        self.target = target.rstrip("/")
        self.buckets = buckets

    def path(self, table: str) -> str:
        return f"{self.target}/{TABLES[table][0]}/{table}"

    # ------------------------------------------------------------------ state
    def _runs(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_dir(self.spark, f"{self.target}/_refresh/progress")
                      if n.startswith("run="))

    def _progress(self) -> dict:
        runs = self._runs()
        if not runs:
            return {}
        return json.loads(read_text(self.spark, f"{self.target}/_refresh/progress/run={runs[-1]}/progress.json"))

    def last_day(self) -> dt.date | None:
        progress = self._progress()
        return dt.date.fromisoformat(progress["through_day"]) if progress else None

    def withdrawn_days(self) -> list[dt.date]:
        """The load days taken back, in order."""
        path = f"{self.target}/_refresh/withdrawn.json"
        return [dt.date.fromisoformat(day) for day in json.loads(read_text(self.spark, path))] if exists(self.spark, path) else []

    def _landed(self, feed: str, first: dt.date | None, last: dt.date) -> DataFrame:
        """A feed's rows landed from ``first`` to ``last``, without days taken back."""
        rows = landed_between(read_feed(self.spark, self.source, feed), first, last)
        for day in self.withdrawn_days():
            rows = rows.filter((F.col("loaded_at") < _midnight(day)) | (F.col("loaded_at") >= _midnight(day + dt.timedelta(days=1))))
        return rows

    def _clean(self, table: str, raw: DataFrame) -> DataFrame:
        return silver.clean_demographics(raw, self.as_of) if table == "clean_demographics" else APPENDED[table][1](raw)

    def _count_landed(self, feed: str, first: dt.date | None, last: dt.date) -> tuple[int, int]:
        """Rows of a feed landed from ``first`` to ``last``, and those of ``last`` alone."""
        rows = self._landed(feed, first, last)
        return tuple(rows.agg(F.count(F.lit(1)), F.count_if(F.col("loaded_at") >= _midnight(last))).first())

    def table(self, name: str) -> DataFrame:
        if name in APPENDED and not self._has(name):
            return self._clean(name, read_feed(self.spark, self.source, APPENDED[name][0]).limit(0))
        if name == "latest_customers" and not self._has(name):
            return silver.latest_customers(self.table("clean_customers").limit(0))
        df = self._appended(name) if name in APPENDED else self.spark.read.parquet(self.path(name))
        return df.drop("load_date", "bucket") if name in APPENDED or name == "latest_customers" else df

    def _appended(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        withdrawn = self.withdrawn_days()
        return df.filter(~F.col("load_date").isin(withdrawn)) if withdrawn else df

    def _has(self, name: str) -> bool:
        return exists(self.spark, self.path(name)) and bool(
            [n for n in list_dir(self.spark, self.path(name)) if not n.startswith("_") and not n.startswith(".")])

    # ------------------------------------------------------------------ one run
    def run(self, through_day: dt.date) -> dict:
        """Refresh every table with the rows landed up to ``through_day``; returns the run's quality counts."""
        finish_swap(self.spark, self.path("latest_customers"), "bucket")
        runs = self._runs()
        run_id = runs[-1] + 1 if runs else 0
        progress, last = self._progress(), self.last_day()
        if last and through_day < last:
            raise ValueError(f"already refreshed through {last}")
        feeds = [feed for feed, _ in APPENDED.values()] + ["crm_prd_info"]
        quality = {}

        def append(table):
            raw = self._landed(APPENDED[table][0], last, through_day)
            cleaned = self._clean(table, raw).withColumn("load_date", utc_date("dwh_create_date"))
            observed, observation = observe_rules(cleaned, table, silver.rules_for(table, self.as_of))
            (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load_date").parquet(self.path(table)))
            return table, {k: int(v) for k, v in observation.get.items()}

        # the feeds are independent: submit their jobs together
        with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
            landed = dict(zip(feeds, pool.map(lambda feed: self._count_landed(feed, last, through_day), feeds)))
            seen = progress.get("rows_of_last_day", {})
            new = {feed for feed, (rows, _) in landed.items() if rows != seen.get(feed, 0)}
            quality.update(pool.map(append, [table for table, (feed, _) in APPENDED.items() if feed in new]))

        if new or run_id == 0:
            if run_id == 0 or "crm_prd_info" in new:
                quality["clean_products"] = self._rebuild_clean_products(through_day)
            if "crm_cust_info" in new:
                self._merge_latest_customers(last)
            self._rebuild(run_id == 0 or bool(new & {"crm_prd_info", "erp_px_cat_g1v2"}))

        self._commit(run_id, through_day, quality, {feed: rows for feed, (_, rows) in landed.items()})
        return quality

    def _rebuild_clean_products(self, through_day: dt.date) -> dict:
        products = silver.clean_products(self._landed("crm_prd_info", None, through_day))
        observed, observation = observe_rules(products, "clean_products", silver.rules_for("clean_products"))
        observed.write.mode("overwrite").parquet(self.path("clean_products"))
        return {k: int(v) for k, v in observation.get.items()}

    def withdraw(self, day: dt.date) -> DataFrame:
        """Take back all rows landed on ``day``; gives ``table_name, row_count, removed, added`` per published table.

        The tables end up as if that day's files had never come, and later runs leave the day out too. Withdrawing a day
        again, or one without rows, changes nothing. A withdrawal that failed half-way is simply run again.
        """
        finish_swap(self.spark, self.path("latest_customers"), "bucket")
        before = {name: stored(self.table(name), f"before_{name}") for name in PUBLISHED}
        for feed in FEEDS:
            rows = landed_between(read_table(self.spark, self.source, feed.table), day, day)
            replace_partitions(rows.withColumn("load_date", F.lit(day)), f"{self.target}/_withdrawn/{feed.table}", "load_date")
        days = sorted({*self.withdrawn_days(), day})
        write_text(self.spark, f"{self.target}/_refresh/withdrawn.json", json.dumps([d.isoformat() for d in days]))
        self._rebuild_clean_products(self.last_day())
        bucket_of = F.pmod(F.hash("cst_id"), F.lit(self.buckets))
        latest = silver.latest_customers(self.table("clean_customers")).withColumn("bucket", bucket_of)
        latest.write.mode("overwrite").partitionBy("bucket").parquet(self.path("latest_customers"))
        self._rebuild()
        changes = [(name, *H.row_changes(before[name], self.table(name)).first()) for name in PUBLISHED]
        return self.spark.createDataFrame(changes, "table_name string, row_count bigint, removed bigint, added bigint")

    def _merge_latest_customers(self, since: dt.date | None) -> None:
        new = self._appended("clean_customers")
        if since:
            new = new.filter(F.col("load_date") >= F.lit(since))
        new = new.drop("load_date")
        bucket_of = F.pmod(F.hash("cst_id"), F.lit(self.buckets))
        best = silver.latest_customers(new).withColumn("bucket", bucket_of)
        merged = best
        if self._has("latest_customers"):
            touched = best.select("bucket").distinct()
            stored = self.spark.read.parquet(self.path("latest_customers")).join(touched, "bucket", "left_semi")
            merged = stored.unionByName(best)
        merged = H.latest_per_key(merged, "cst_id", ["cst_create_date", "dwh_create_date"],
                                  silver.CUSTOMER_COLUMNS).withColumn("bucket", bucket_of)
        swap_partitions(merged, self.path("latest_customers"), "bucket")

    def _write_all(self, tables: dict) -> None:
        """Write independent tables; their jobs are submitted together so small stages overlap."""
        def write(item):
            name, build = item
            layer, comment = TABLES[name]
            refresh_table(build(), self.path(name), layer, comment, {"quality": layer})

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            list(pool.map(write, tables.items()))

    def _rebuild(self, products_changed: bool = True) -> None:
        t = self.table
        silver_tables = {
            "unify_customers": lambda: silver.unify_customers(t("latest_customers"), t("clean_demographics"),
                                                              t("clean_locations")),
            "customer_history": lambda: silver.customer_history(t("clean_customers"), t("clean_demographics"),
                                                                t("clean_locations")),
        }
        if products_changed:
            silver_tables["unify_products"] = lambda: silver.unify_products(t("clean_products"), t("clean_categories"))
            silver_tables["product_history"] = lambda: silver.product_history(t("clean_products"),
                                                                              t("clean_categories"))
        self._write_all(silver_tables)
        gold_tables = {
            "fact_sales": lambda: gold.fact_sales(t("clean_sales"), t("customer_history"), t("product_history")),
            "dim_customers": lambda: gold.dim_customers(H.current_rows(t("customer_history"))),
        }
        if products_changed:
            gold_tables["dim_products"] = lambda: gold.dim_products(t("product_history"))
        self._write_all(gold_tables)

    def _commit(self, run_id: int, through_day: dt.date, quality: dict, rows_of_last_day: dict) -> None:
        catalog = {name: {"layer": layer, "comment": comment} for name, (layer, comment) in TABLES.items()}
        write_text(self.spark, f"{self.target}/_refresh/catalog.json", json.dumps(catalog, indent=1))
        write_text(self.spark, f"{self.target}/_refresh/quality/run={run_id}.json", json.dumps(quality))
        write_text(self.spark, f"{self.target}/_refresh/progress/run={run_id}/progress.json",
                   json.dumps({"run": run_id, "through_day": through_day.isoformat(), "rows_of_last_day": rows_of_last_day}))

    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` for every published table."""
        parts = [self.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count") for name in TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
