"""Purging of inactive people: built rows with known answers, and what stays the same on whole tables."""

import datetime as dt
import tempfile

from starmart.plans.refresh import WarehouseRefresh
from starmart.plans.retention import purge_inactive
from starmart.sources.feeds import BY_TABLE, read_table, stored_schema
from starmart.warehouse import Warehouse

OLD, NEW, CUTOFF = dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 1)


def folder(name):
    return tempfile.mkdtemp(prefix=name, dir="/tmp")


def write(spark, base, table, rows):
    """Landed rows given as (values of the first columns, landing time, file name)."""
    width = len(BY_TABLE[table].columns)
    full = [(*values, *[None] * (width - len(values)), name, landed) for values, landed, name in rows]
    spark.createDataFrame(full, stored_schema(table)).write.parquet(f"{base}/{table}.parquet")


def report(df):
    return {r.cluster: (r.crm_rows, r.erp_rows, r.sales_lines, r.last_landed) for r in df.collect()}


def test_only_people_without_any_recent_row_go(spark):
    base, target = folder("landed-"), folder("purged-")
    crm, ignored = "crm/x/20250101_cust_info.csv", "crm/x/20250101_Cust_Info.csv"
    write(spark, base, "crm_cust_info", [
        (("1", "CR-1"), OLD, crm), (("1", "CR2"), OLD, ignored), (("1", None), OLD, crm), ((None, "CR2"), OLD, crm),   # one person, gone
        (("3", "CR3"), OLD, crm), (("4", "CR4"), OLD, crm), (("5", "CR5"), OLD, crm),     # seen again in sales, location, CRM
        (("5", "CR5"), NEW, ignored), (("6", None), OLD, crm), ((None, ""), OLD, crm)])   # the last two name no person
    write(spark, base, "erp_cust_az12", [(("NASCR-2",), OLD, "a"), (("CR1",), OLD, "a"), ((None,), OLD, "a"), (("CR9",), OLD, "a")])
    write(spark, base, "erp_loc_a101", [(("CR-1",), dt.datetime(2025, 6, 30, 23, 59), "a"), (("CR-4",), NEW, "a")])
    write(spark, base, "crm_sales_details", [((o, "P", c), OLD, "a") for o, c in [("S1", "1"), ("S1", "1"), ("S2", "6"), ("S3", None)]]
          + [(("S4", "P", "3"), NEW, "a")])
    for table in ("crm_prd_info", "erp_px_cat_g1v2"):
        write(spark, base, table, [(("1", "x"), OLD, "a")])

    assert report(purge_inactive(spark, base, target, CUTOFF)) == {"id:1": (4, 3, 2, dt.datetime(2025, 6, 30, 23, 59))}

    def left(table, column):
        return sorted((r[0] for r in read_table(spark, target, table).select(column).collect()), key=str)

    assert left("crm_cust_info", "cst_id") == ["3", "4", "5", "5", "6", None]
    assert left("erp_cust_az12", "cid") == ["CR9", None]
    assert left("erp_loc_a101", "cid") == ["CR-4"]
    sales = read_table(spark, target, "crm_sales_details").select("sls_ord_num", "sls_cust_id").collect()
    assert sorted(map(tuple, sales), key=str) == [("S1", None), ("S1", None), ("S2", "6"), ("S3", None), ("S4", "3")]
    assert report(purge_inactive(spark, target, folder("again-"), CUTOFF)) == {}
    assert set(report(purge_inactive(spark, base, folder("later-"), dt.datetime(2025, 8, 1)))) == {"id:1", "id:3", "id:4", "id:5"}


def test_sales_totals_stay_and_a_refresh_brings_nobody_back(spark, data_dir):
    base, target = f"{data_dir}/odd", folder("purged-")
    purged = purge_inactive(spark, base, target, CUTOFF)
    assert purged.count() > 0
    total = "count(*) AS n", "round(sum(sales_amount), 2) AS amount", "sum(quantity) AS quantity"
    refresh = WarehouseRefresh(spark, target, folder("warehouse-"))
    refresh.run(dt.date(2025, 12, 31))
    before, after = Warehouse(spark, base).fact_sales_current, Warehouse(spark, target).fact_sales_current
    assert before.selectExpr(*total).first() == after.selectExpr(*total).first()
    gone = {r.cluster for r in purged.collect()}
    published = {f"id:{r.customer_key}" for r in refresh.table("dim_customers").collect()}
    assert published and not published & gone
    assert purge_inactive(spark, target, folder("again-"), CUTOFF).count() == 0
