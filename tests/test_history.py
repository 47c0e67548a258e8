"""Keyed history operators: type 1, type 2, end dates, and the per-day refresh semantics."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import history as H
from starmart.plans import silver
from starmart.warehouse import Warehouse


def test_scd2_late_rows_ties_and_nulls(spark):
    # load, key, seq, country (tracked), name (untracked)
    feed = [(1, 1, 10, "DE", "a"), (1, 1, 50, "DE", "b"), (2, 1, 30, "US", "c"),
            (1, 2, 10, None, "d"), (2, 2, 20, None, "e"), (2, 2, 30, "FR", "e"),
            (1, 3, 10, "US", "f"), (2, 3, 10, "DE", "f"),
            (1, None, 10, "DE", "g"), (1, 4, None, "DE", "h")]
    df = spark.createDataFrame(feed, "load int, key int, seq int, country string, name string")
    out = H.scd2(df, "key", "seq", track=["country"], columns=["key", "seq", "country", "name"], prefer=["load"])
    got = sorted((r.key, r[H.START], r.country, r.name, r[H.END]) for r in out.collect())
    assert got == [(1, 10, "DE", "a", 30), (1, 30, "US", "c", 50), (1, 50, "DE", "b", None),
                   (2, 10, None, "e", 30), (2, 30, "FR", "e", None), (3, 10, "DE", "f", None)]
    current = sorted((r.key, r.name) for r in H.current_rows(out).collect())
    assert current == [(1, "b"), (2, "e"), (3, "f")]


def test_effective_end_dates(spark):
    df = spark.createDataFrame([("AA-BB-P1", dt.date(2020, 1, 1)), ("AA-BB-P1", dt.date(2021, 1, 1)),
                                ("CC-DD-P1", dt.date(2020, 6, 1))], "k string, start date")
    got = sorted(tuple(r) for r in H.effective_end_dates(df, "k", "start", out="end").collect())
    assert got == [("AA-BB-P1", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
                   ("AA-BB-P1", dt.date(2021, 1, 1), None), ("CC-DD-P1", dt.date(2020, 6, 1), None)]


def test_latest_per_key_prefers_date_then_load_then_values(spark):
    rows = [(1, "b", dt.date(2024, 1, 1), dt.datetime(2024, 1, 5)), (1, "a", dt.date(2024, 1, 2), dt.datetime(2024, 1, 1)),
            (2, "x", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)), (2, "y", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)),
            (2, None, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "k int, v string, d date, t timestamp")
    got = sorted(tuple(r) for r in H.latest_per_key(df, "k", ["d", "t"], ["k", "v", "d", "t"]).collect())
    assert [g[:2] for g in got] == [(1, "a"), (2, "y")]


def _key(value):
    return (value is not None, value if value is not None else 0)


def _row_key(row):
    return tuple(_key(v) if not isinstance(v, str) else (True, v) if v is not None else (False, "") for v in row)


def brute_force_customer_history(customers, demographics, locations):
    """Replay one refresh per load day, exactly as described, in plain Python."""
    days = sorted({r["dwh_create_date"].date() for r in customers + demographics + locations})
    kept = {}
    demo_by_cid, loc_by_cid = {}, {}
    for d in demographics:
        if d["cid"] is not None:
            demo_by_cid.setdefault(d["cid"], []).append(d)
    for x in locations:
        if x["cid"] is not None:
            loc_by_cid.setdefault(x["cid"], []).append(x)
    for rank, day in enumerate(days):
        seen = [r for r in customers if r["dwh_create_date"].date() <= day
                and r["cst_id"] is not None and r["cst_create_date"] is not None]
        latest = {}
        for r in seen:
            order = (r["cst_create_date"], r["dwh_create_date"]) + _row_key([r[c] for c in silver.CUSTOMER_COLUMNS])
            if r["cst_id"] not in latest or order > latest[r["cst_id"]][0]:
                latest[r["cst_id"]] = (order, r)
        for _, c in latest.values():
            ds = [d for d in demo_by_cid.get(c["cst_key"], []) if d["dwh_create_date"].date() <= day] or [None]
            ls = [x for x in loc_by_cid.get(c["cst_key"], []) if x["dwh_create_date"].date() <= day] or [None]
            for d in ds:
                for x in ls:
                    gender = c["cst_gndr"] if c["cst_gndr"] != "n/a" else (d["gen"] if d and d["gen"] else "n/a")
                    row = (c["cst_id"], c["cst_key"], c["cst_firstname"], c["cst_lastname"], c["cst_marital_status"],
                           c["cst_create_date"], gender, d["bdate"] if d else None, x["cntry"] if x else None,
                           c["dwh_create_date"])
                    k = (row[0], row[-1])
                    cand = ((rank,) + _row_key(row), row)
                    if k not in kept or cand[0] > kept[k][0]:
                        kept[k] = cand
    by_key = {}
    for (key, ts), (_, row) in kept.items():
        by_key.setdefault(key, []).append(row)
    versions = []
    tracked = [silver.UNIFIED_CUSTOMER_COLUMNS.index(c) for c in silver.CUSTOMER_TRACKED]
    for key, rows in by_key.items():
        rows.sort(key=lambda r: r[-1])
        current = None
        for r in rows:
            if current is None or any(r[i] != current[1][i] for i in tracked):
                if current is not None:
                    versions.append(current[1] + (current[0], r[-1]))
                current = (r[-1], r)
            else:
                current = (current[0], r)
        versions.append(current[1] + (current[0], None))
    return sorted(versions, key=_row_key)


def test_customer_history_matches_daily_refresh_replay(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        w = Warehouse(spark, f"{data_dir}/{folder}")
        customers = [r.asDict() for r in w.customers.collect()]
        demographics = [r.asDict() for r in w.demographics.collect()]
        locations = [r.asDict() for r in w.locations.collect()]
        expected = brute_force_customer_history(customers, demographics, locations)
        got = sorted((tuple(r) for r in w.customer_history.collect()), key=_row_key)
        assert len(got) == len(expected), folder
        assert got == expected, folder


def test_product_history_keeps_one_open_version_per_key(spark, small):
    hist = Warehouse(spark, small).product_history
    open_per_key = hist.filter(F.col(H.END).isNull()).groupBy("product_key").count()
    assert open_per_key.filter("count <> 1").count() == 0
    keys = hist.select("product_key").distinct().count()
    assert open_per_key.count() == keys


def test_split_versions_match_single_window_on_a_hot_key(spark):
    import random
    rng = random.Random(3)
    rows = []
    # key 0 holds most rows, so it spans several ranges; tracked values repeat to form runs
    for seq in range(600):
        rows.append((0, seq, rng.choice(["a", "b", None]) if seq % 7 else "a", float(seq)))
    for key in range(1, 40):
        for seq in rng.sample(range(50), rng.randint(1, 6)):
            rows.append((key, seq, rng.choice(["a", "b"]), float(seq)))
    rows.append((5, 3, "z", 1.0))  # a second row for one (key, seq): the greater one is kept
    df = spark.createDataFrame(rows, "k int, seq int, t string, v double")
    cols = ["k", "seq", "t", "v"]
    simple = H.scd2(df, "k", "seq", ["t"], cols, split_hot_keys=False)
    split = H.scd2(df, "k", "seq", ["t"], cols, split_hot_keys=True)
    assert sorted(map(tuple, simple.collect()), key=lambda r: (r[0], r[4])) == \
        sorted(map(tuple, split.collect()), key=lambda r: (r[0], r[4]))
    assert split.filter(F.col("k") == 0).count() > 10


def test_generic_type2_on_an_event_feed(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.01/events.parquet")
    cols = ["user_id", "ts", "event_type", "value"]
    for split in (True, False):
        versions = H.scd2(events, "user_id", "ts", ["event_type"], cols, split_hot_keys=split)
        assert versions.count() == 8016
        assert versions.filter(F.col(H.END).isNull()).count() == events.select("user_id").distinct().count()
