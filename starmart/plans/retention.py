"""Removal of the personal data of people that no source has sent anything about for long.

A person is a group of customer ids and customer numbers linked through shared CRM rows. The landed tables are written anew
without the CRM and ERP rows of inactive people. Their sales lines stay, without the customer id, so totals don't change.
Rows count whatever file brought them, since files that routing ignores hold personal data too.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import cleaning as C
from starmart.functions.clock import utc_instant
from starmart.operators import graph
from starmart.plans import silver
from starmart.plans.customers import id_node, identity_links, number_node
from starmart.session import stored
from starmart.sources.feeds import FEEDS, read_table, table_path

# Per landed table: the count its rows enter, and the id or number that tells whose they are. A CRM row with both links them.
PERSONAL = {
    "crm_cust_info": ("crm_rows", lambda: F.coalesce(id_node(C.to_int("cst_id")), number_node(C.strip_separator("cst_key")))),
    "erp_cust_az12": ("erp_rows", lambda: number_node(F.replace(C.strip_prefix("cid", "NAS"), F.lit("-"), F.lit("")))),
    "erp_loc_a101": ("erp_rows", lambda: number_node(C.strip_separator("cid"))),
    "crm_sales_details": ("sales_lines", lambda: id_node(C.to_int("sls_cust_id"))),
}
COUNTS = ("crm_rows", "erp_rows", "sales_lines")


def _whose(table: str) -> Column:
    return PERSONAL[table][1]().alias("node")


def people(landed: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``node, cluster`` of every person's ids and numbers, and per cluster its rows of each kind and when the last one landed."""
    links = identity_links(silver.clean_customers(landed["crm_cust_info"]))
    members = graph.connected_components(links).select("node", F.col("component").alias("cluster"))
    # rows are added up per id or number first, so a frequent buyer costs one row in the join
    per_node = [landed[table].groupBy(_whose(table)).agg(F.count(F.lit(1)).alias(count), F.max("loaded_at").alias("last_landed"))
                for table, (count, _) in PERSONAL.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), per_node)
    activity = (rows.join(members, "node").groupBy("cluster")
                .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], F.max("last_landed").alias("last_landed")))
    return members, activity


def purge_inactive(spark: SparkSession, base_path: str, target: str, cutoff: dt.datetime) -> DataFrame:
    """Write the landed tables to ``target`` without people of whom no row landed at or after ``cutoff``.

    Gives one row per purged person: ``cluster, crm_rows, erp_rows, sales_lines, last_landed``. Tables refreshed from ``target``
    hold none of them, and purging it again finds nobody. The tables under ``base_path`` stay as they are; whoever owns
    them deletes them once ``target`` has taken their place.
    """
    landed = {feed.table: read_table(spark, base_path, feed.table) for feed in FEEDS}
    members, activity = people(landed)
    purged = stored(activity.filter(F.col("last_landed") < utc_instant(cutoff)), "purged_people")
    nodes = stored(members.join(purged, "cluster", "left_semi").select("node"), "purged_nodes")
    for table, rows in landed.items():
        if table == "crm_sales_details":
            marked = rows.withColumn("node", _whose(table)).join(nodes.withColumn("purged", F.lit(True)), "node", "left")
            kept = marked.withColumn("sls_cust_id", F.when(F.col("purged").isNull(), F.col("sls_cust_id"))).select(*rows.columns)
        elif table in PERSONAL:
            kept = rows.withColumn("node", _whose(table)).join(nodes, "node", "left_anti").select(*rows.columns)
        else:
            kept = rows
        kept.write.mode("overwrite").parquet(table_path(target, table))
    return purged
