"""Reports without reference SQL, checked against brute force on built rows."""

import datetime as dt
import itertools
import random

from starmart.operators import history as H
from starmart.plans import gold, reports, silver
from starmart.warehouse import Warehouse


def test_basket_pairs_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for o in range(300):
        for p in rng.sample(["A", "B", "C", "D", "E", "F"], rng.randint(1, 4)):
            rows.append((f"SO{o}", p, 1.0))
    rows += [(None, "A", 1.0), ("SO1", None, 1.0), ("SO2", "A", 2.0)]  # NULLs and a repeated line
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_sales double")
    got = {(r.product_a, r.product_b): (r.orders, round(r.support, 9), round(r.lift, 9))
           for r in reports.basket_pairs(df, min_orders=5).collect()}
    baskets = {}
    for o, p, _ in rows:
        if o is not None and p is not None:
            baskets.setdefault(o, set()).add(p)
    n = len(baskets)
    item = {}
    for b in baskets.values():
        for p in b:
            item[p] = item.get(p, 0) + 1
    expected = {}
    for a, b in itertools.combinations(sorted(item), 2):
        c = sum(1 for s in baskets.values() if a in s and b in s)
        if c >= 5:
            expected[(a, b)] = (c, round(c / n, 9), round(c * n / (item[a] * item[b]), 9))
    assert got == expected


def test_rfm_scores_match_brute_force(spark):
    rng = random.Random(8)
    rows = [(k, rng.randint(1, 9), None if k % 17 == 0 else float(rng.randint(0, 3) * 100),
             dt.date(2025, rng.randint(1, 12), 1), None) for k in range(1, 120)]
    rows.append((500, 1, None, None, None))  # no order date: left out
    clv = spark.createDataFrame(rows, "customer_key int, orders bigint, revenue double, last_order date, x int")
    got = {r.customer_key: (r.r_score, r.f_score, r.m_score, r.rfm) for r in reports.rfm_scores(clv).collect()}
    base = [(k, (dt.date(2026, 1, 1) - d).days, o, r or 0.0) for k, o, r, d, _ in rows if d is not None]
    n = len(base)

    def score(values, v, worse_first):
        rank = 1 + sum(1 for w in values if worse_first(w, v))
        return 1 + (5 * (rank - 1)) // n

    for k, rec, freq, mon in base:
        r = score([b[1] for b in base], rec, lambda w, v: w > v)
        f = score([b[2] for b in base], freq, lambda w, v: w < v)
        m = score([b[3] for b in base], mon, lambda w, v: w < v)
        assert got[k] == (r, f, m, f"{r}{f}{m}")
    assert 500 not in got


def test_daily_quality_trend_adds_up_to_rule_totals(spark, small):
    from pyspark.sql import functions as F

    from starmart import jobs
    from starmart.operators.quality import rule_counts
    from starmart.plans import silver
    from starmart.warehouse import Warehouse

    w = Warehouse(spark, small)
    trend = jobs.daily_quality_trend(spark, small).groupBy("table_name", "rule").agg(
        F.sum("failed").alias("failed"), F.sum("rows").alias("rows"))
    got = {(r.table_name, r.rule): (r.failed, r.rows) for r in trend.collect()}
    for table, df in jobs.cleaned_tables(w).items():
        for r in rule_counts(df, table, silver.rules_for(table)).collect():
            assert got[(table, r.rule)] == (r.failed, r.passed + r.failed)


def test_segments_cover_each_buyer_once_ordered_by_value(spark, small):
    from pyspark.sql import functions as F

    from starmart import jobs

    seg = jobs.customer_segments(spark, small)
    clv = jobs.customer_lifetime_value(spark, small).filter(F.col("last_order").isNotNull())
    assert seg.count() == seg.select("customer_key").distinct().count() == clv.count()
    means = [r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()]
    assert means == sorted(means, reverse=True)


def test_point_in_time_fact_matches_brute_force(spark, data_dir):
    from starmart.plans import gold
    from starmart.warehouse import Warehouse

    for folder in ("sf0.001", "odd"):
        w = Warehouse(spark, f"{data_dir}/{folder}")
        sales = w.sales.collect()
        products, history = {}, {}
        for p in w.products.collect():
            if p.prd_key is not None and p.prd_start_dt is not None:
                products.setdefault(p.prd_key, []).append(p)
        for h in w.customer_history.collect():
            history.setdefault(h.customer_key, []).append(h)
        expected = []
        for s in sales:
            pk = cost = ck = ms = country = None
            if s.sls_prd_key is not None and s.sls_order_dt is not None:
                hits = [p for p in products.get(s.sls_prd_key, []) if p.prd_start_dt <= s.sls_order_dt
                        and (p.prd_end_dt is None or s.sls_order_dt <= p.prd_end_dt)]
                if hits:
                    best = max(hits, key=lambda p: (p.prd_start_dt, p.prd_id is not None, p.prd_id or 0))
                    pk, cost = best.prd_id, best.prd_cost
            if s.sls_cust_id is not None and s.sls_order_dt is not None:
                at = dt.datetime.combine(s.sls_order_dt, dt.time())
                valid = [h for h in history.get(s.sls_cust_id, []) if h["__START_AT"] <= at
                         and (h["__END_AT"] is None or at < h["__END_AT"])]
                if valid:
                    ck, ms, country = valid[0].customer_key, valid[0].marital_status, valid[0].country
            expected.append((s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, pk, cost, ck, ms, country))
        got = [tuple(r) for r in gold.fact_sales_point_in_time(w.sales, w.products, w.customer_history).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr), folder


def test_fanout_accounts_for_every_fact_row(spark, data_dir):
    from starmart import jobs

    for folder in ("sf0.001", "odd"):
        base = f"{data_dir}/{folder}"
        rows = jobs.fact_fanout(spark, base).collect()
        assert sum(r.lines * r.fanout for r in rows) == jobs.fact_sales(spark, base).count()
        assert sum(r.lines for r in rows) == jobs.clean_sales(spark, base).count()
        current = jobs.fact_sales_current(spark, base)
        orphans = {(r.reason, r.raw_value): r.lines for r in jobs.orphan_sales(spark, base).collect()}
        assert sum(v for (reason, _), v in orphans.items() if reason == "customer") == \
            current.filter("customer_key IS NULL").count()
        assert sum(v for (reason, _), v in orphans.items() if reason == "product") == \
            current.filter("product_key IS NULL").count()


def test_current_rows_equal_the_open_history(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        w = Warehouse(spark, f"{data_dir}/{folder}")
        columns = gold.DIM_CUSTOMER_COLUMNS + ["change_timestamp"]
        current, opened = w.current_customers.select(columns), H.current_rows(w.customer_history).select(columns)
        assert current.exceptAll(opened).count() == 0 and opened.exceptAll(current).count() == 0
        keys = silver.customer_keys(w.customers)
        assert keys.exceptAll(opened.select("customer_key")).count() == 0 and keys.count() == opened.count()
