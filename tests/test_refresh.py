"""The stateful workflows: layered refresh and incremental customer history merge."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.clock import utc_date
from starmart.plans.refresh import TABLES, WarehouseRefresh, landed_between
from starmart.sources.feeds import FEEDS, read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_publishes_the_one_shot_tables_and_an_empty_run_changes_nothing(spark, small):
    target = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    refresh = WarehouseRefresh(spark, small, target)
    for day in (dt.date(2024, 9, 30), dt.date(2025, 12, 31)):
        refresh.run(day)
    before = {name: sorted(map(tuple, refresh.table(name).collect()), key=repr) for name in TABLES}
    refresh.run(dt.date(2025, 12, 31))
    for name in TABLES:
        assert sorted(map(tuple, refresh.table(name).collect()), key=repr) == before[name], name
        expected = getattr(jobs, name)(spark, small)
        assert _same(refresh.table(name).select(*expected.columns), expected), name


def test_a_failed_run_can_be_run_again(spark, small):
    target = tempfile.mkdtemp(prefix="refresh-fail-", dir="/tmp")
    refresh = WarehouseRefresh(spark, small, target)
    refresh.run(dt.date(2024, 9, 30))
    original = refresh._rebuild

    def broken(*args, **kwargs):
        raise RuntimeError("executor lost")  # made-up failure for the test

    refresh._rebuild = broken
    try:
        refresh.run(dt.date(2025, 12, 31))
    except RuntimeError:
        pass
    refresh._rebuild = original
    assert refresh.last_day() == dt.date(2024, 9, 30)  # the failed run did not commit
    refresh.run(dt.date(2025, 12, 31))
    for name in ("clean_sales", "latest_customers", "customer_history", "fact_sales"):
        expected = getattr(jobs, name)(spark, small)
        assert _same(refresh.table(name).select(*expected.columns), expected), name


def test_daily_runs_pick_up_files_that_land_after_a_day_was_committed(spark, small):
    """The busiest load day and its neighbours; half of the busiest day's sales land only after its run."""
    source = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    busiest = (read_table(spark, small, "crm_sales_details").groupBy(utc_date("loaded_at").alias("day")).count()
               .orderBy(F.desc("count"), "day").first().day)
    days = [busiest + dt.timedelta(days=n) for n in (-1, 0, 1)]
    tables = {f.table: landed_between(read_table(spark, small, f.table), None, days[-1]) for f in FEEDS}
    for name, rows in tables.items():
        rows.write.parquet(f"{source}/{name}.parquet")
    late = (utc_date("loaded_at") == F.lit(days[1])) & (F.xxhash64("sls_ord_num") % 2 == 0)
    sales = tables["crm_sales_details"]
    assert sales.filter(late).count() > 0
    sales.filter(~late).write.mode("overwrite").parquet(f"{source}/crm_sales_details.parquet")

    refresh = WarehouseRefresh(spark, source, tempfile.mkdtemp(prefix="refresh-daily-", dir="/tmp"))
    refresh.run(days[0])
    refresh.run(days[1])
    sales.filter(late).write.mode("append").parquet(f"{source}/crm_sales_details.parquet")
    assert set(refresh.run(days[1])) == {"clean_sales"}
    refresh.run(days[2])
    assert refresh.run(days[2]) == {}
    for name in TABLES:
        expected = getattr(jobs, name)(spark, source)
        assert _same(refresh.table(name).select(*expected.columns), expected), name
