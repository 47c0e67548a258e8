"""The command line writes a job's result and lists the jobs."""

import tempfile

from starmart import jobs
from starmart.__main__ import job_names, main


def test_run_writes_the_job_result(spark, small):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/order_totals"
    main(["run", "order_totals", small, out])
    assert spark.read.parquet(out).count() == jobs.order_totals(spark, small).count()
    assert "sales_by_country" in job_names() and "refresh_warehouse" in job_names()
