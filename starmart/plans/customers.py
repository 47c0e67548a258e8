"""Customer tables that follow all three sources through time, and the surviving record per person.

A daily refresh sees the CRM row that leads a customer on that day and the ERP rows sent so far. Only a row that lands can
change what a refresh shows, so instead of replaying refreshes these jobs look at the days on which the leading CRM row
or an ERP row of its customer number changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import cleaning as C
from starmart.functions.codes import UNKNOWN
from starmart.operators import history as H
from starmart.plans import silver
from starmart.plans.gold import DIM_CUSTOMER_COLUMNS


def _leading_rows(customers: DataFrame) -> DataFrame:
    usable = H.reject_nulls(customers, "cst_id", "cst_create_date").withColumn("__day", silver.load_day())
    return H.running_winners(usable, "cst_id", "__day", ["cst_create_date", "dwh_create_date"], silver.CUSTOMER_COLUMNS)


def _daily(rows: DataFrame, **summaries: Column) -> DataFrame:
    """The greatest of each summary per customer number and load day."""
    return (rows.filter(F.col("cid").isNotNull()).groupBy("cid", silver.load_day().alias("__day"))
            .agg(*[F.max(summary).alias(name) for name, summary in summaries.items()]))


def history_all_sources(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Type 2 customer dimension in which a birth date or country changed only in the ERP also opens a version.

    Each refresh joins a customer with the ERP rows sent last for its number; ``change_timestamp`` is the latest landing
    time of the rows so joined.
    """
    demo = _daily(demographics, born=F.struct("dwh_create_date", "bdate", "gen"))
    loc = _daily(locations, lives=F.struct("dwh_create_date", "cntry"))
    states = H.states_over_time(_leading_rows(customers), "cst_id", "cst_key",
                                [(demo, "cid", "__day", {"born": "born"}), (loc, "cid", "__day", {"lives": "lives"})])
    unified = states.select(
        F.col("cst_id").alias("customer_key"), F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"), F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_create_date").alias("create_date"), C.prefer_source(F.col("cst_gndr"), F.col("born.gen")).alias("gender"),
        F.col("born.bdate").alias("birthdate"), F.col("lives.cntry").alias("country"),
        F.greatest("dwh_create_date", "born.dwh_create_date", "lives.dwh_create_date").alias("change_timestamp"))
    # whatever changes a customer landed on that day, so a key holds one row per load day
    return H.scd2(unified, "customer_key", "change_timestamp", silver.CUSTOMER_TRACKED, silver.UNIFIED_CUSTOMER_COLUMNS,
                  unique=True, split_hot_keys=False)


def change_feed(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per daily refresh, the rows of the customer dimension that are new or differ from the refresh before."""
    demo = _daily(demographics, __bdate=F.col("bdate"), __gen_bdate=F.struct("gen", "bdate"))
    loc = _daily(locations, __cntry=F.col("cntry"))
    states = H.states_over_time(_leading_rows(customers), "cst_id", "cst_key",
                                [(demo, "cid", "__day", {"__bdate": "__bdate", "__gen_bdate": "__gen_bdate"}),
                                 (loc, "cid", "__day", {"__cntry": "__cntry"})])
    shown = states.select(F.col("__period").alias("refresh_day"), *silver.unified_with_greatest_match())
    by_day = Window.partitionBy("customer_key").orderBy("refresh_day")
    row = F.struct(*DIM_CUSTOMER_COLUMNS)
    marked = shown.withColumn("__before", F.lag(row).over(by_day))
    return (marked.filter(~F.col("__before").eqNullSafe(row))
            .select("refresh_day", F.when(F.col("__before").isNull(), "insert").otherwise("update").alias("operation"), *DIM_CUSTOMER_COLUMNS))


def id_node(customer_id: Column) -> Column:
    """A customer id as a member of an identity cluster."""
    return F.concat(F.lit("id:"), customer_id.cast("string"))


def number_node(number: Column) -> Column:
    """A customer number as a member of an identity cluster; an empty one names nobody."""
    return F.when(number != "", F.concat(F.lit("key:"), number))


def identity_links(customers: DataFrame) -> DataFrame:
    """``src, dst``: the customer id and number that each cleaned CRM row links, if it has both."""
    return customers.select(id_node(F.col("cst_id")).alias("src"), number_node(F.col("cst_key")).alias("dst")).dropna()


def _known(value: str) -> Column:
    text = F.col(value).cast("string")
    return text.isNotNull() & ~text.isin("", UNKNOWN)


def golden_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame, clusters: DataFrame) -> DataFrame:
    """One surviving record per identity cluster, each attribute with its own last known value.

    ``clusters`` holds ``node, cluster`` for the nodes ``id:<customer id>`` and ``key:<customer number>``. A later create
    date wins among CRM rows, a later landing among ERP rows, and the greater value among ties.
    """
    def last(value: str, *order: str) -> Column:
        return F.max(F.when(_known(value), F.struct(*order, F.col(value).alias("value")))).alias(value)

    of_id = clusters.select(F.col("node").alias("__id"), "cluster")
    of_number = clusters.select(F.col("node").alias("__number"), "cluster")
    linked = customers.filter(F.col("cst_id").isNotNull() & (F.col("cst_key") != ""))
    newest = ("cst_create_date", "dwh_create_date")
    crm = (linked.join(of_id, F.concat(F.lit("id:"), F.col("cst_id").cast("string")) == F.col("__id")).groupBy("cluster")
           .agg(F.array_sort(F.collect_set("cst_id")).alias("customer_ids"), F.array_sort(F.collect_set("cst_key")).alias("customer_numbers"),
                *[last(c, *newest) for c in ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]))

    def erp(rows: DataFrame, *values: str) -> DataFrame:
        return (rows.join(of_number, F.concat(F.lit("key:"), F.col("cid")) == F.col("__number")).groupBy("cluster")
                .agg(*[last(v, "dwh_create_date") for v in values]))

    joined = crm.join(erp(demographics, "bdate", "gen"), "cluster", "left").join(erp(locations, "cntry"), "cluster", "left")
    unknown = F.lit(UNKNOWN)
    return joined.select(
        "cluster", "customer_ids", "customer_numbers", F.col("cst_firstname.value").alias("first_name"),
        F.col("cst_lastname.value").alias("last_name"), F.coalesce("cst_marital_status.value", unknown).alias("marital_status"),
        F.coalesce("cst_gndr.value", "gen.value", unknown).alias("gender"), F.col("bdate.value").alias("birthdate"),
        F.coalesce("cntry.value", unknown).alias("country"))
