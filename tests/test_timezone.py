"""Results do not depend on the session time zone: load days and midnights are UTC."""

import pytest

from starmart import jobs

DAY_SENSITIVE = ["daily_load_volume", "late_arriving_sales", "sales_repair_audit", "customer_history",
                 "fact_sales_point_in_time", "customer_dim_as_of", "daily_quality_trend"]


@pytest.mark.parametrize("name", DAY_SENSITIVE)
def test_same_result_in_another_session_time_zone(spark, small, name):
    utc = sorted(map(repr, getattr(jobs, name)(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Pago_Pago")
    try:
        other = sorted(map(repr, getattr(jobs, name)(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
