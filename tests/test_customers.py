"""Customer tables over time and surviving records, against a replay in plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import history as H
from starmart.plans import silver
from starmart.warehouse import Warehouse


def least_null(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def replay(w, last_only):
    """The customers that each daily refresh shows, with the last ERP row of a number or the greatest values of all."""
    customers, demographics, locations = rows_of(w.customers), rows_of(w.demographics), rows_of(w.locations)
    landed = {}
    for kind, rows in enumerate((customers, demographics, locations)):
        for r in rows:
            landed.setdefault(r["dwh_create_date"].date(), ([], [], []))[kind].append(r)
    best, demo, loc = {}, {}, {}
    for day in sorted(landed):
        new = landed[day]
        for r in new[0]:
            if r["cst_id"] is not None and r["cst_create_date"] is not None:
                order = least_null(r["cst_create_date"], r["dwh_create_date"], *[r[c] for c in silver.CUSTOMER_COLUMNS])
                best[r["cst_id"]] = max(best.get(r["cst_id"], (order, r)), (order, r), key=lambda x: x[0])
        for r in new[1]:
            demo.setdefault(r["cid"], []).append(r)
        for r in new[2]:
            loc.setdefault(r["cid"], []).append(r)
        shown = {}
        for key, (_, c) in best.items():
            ds, ls = (found.get(c["cst_key"], []) if c["cst_key"] is not None else [] for found in (demo, loc))
            if last_only:
                ds = sorted(ds, key=lambda d: least_null(d["dwh_create_date"], d["bdate"], d["gen"]))[-1:]
                ls = sorted(ls, key=lambda x: least_null(x["dwh_create_date"], x["cntry"]))[-1:]
            rows = []
            for d in ds or [{"gen": None, "bdate": None, "dwh_create_date": c["dwh_create_date"]}]:
                for x in ls or [{"cntry": None, "dwh_create_date": c["dwh_create_date"]}]:
                    gender = c["cst_gndr"] if c["cst_gndr"] != "n/a" else d["gen"] or "n/a"
                    stamp = max(c["dwh_create_date"], d["dwh_create_date"], x["dwh_create_date"]) if last_only else c["dwh_create_date"]
                    rows.append((key, c["cst_key"], c["cst_firstname"], c["cst_lastname"], c["cst_marital_status"], c["cst_create_date"],
                                 gender, d["bdate"], x["cntry"], stamp))
            shown[key] = max(rows, key=lambda r: least_null(*r))
        yield day, shown


def test_history_of_all_sources_equals_a_replay(spark, folder):
    w = Warehouse(spark, folder)
    kept = {}
    for _, shown in replay(w, last_only=True):
        for key, row in shown.items():
            kept[key, row[-1]] = row
    tracked = [silver.UNIFIED_CUSTOMER_COLUMNS.index(c) for c in silver.CUSTOMER_TRACKED]
    expected = {}
    for (key, stamp), row in sorted(kept.items()):
        versions = expected.setdefault(key, [])
        if versions and all(versions[-1][0][n] == row[n] for n in tracked):
            versions[-1] = (row, versions[-1][1])
        else:
            versions.append((row, stamp))
    expected = list((*row, start, following[1] if following else None) for versions in expected.values()
                      for (row, start), following in zip(versions, [*versions[1:], None]))
    found = jobs.customer_history_all_sources(spark, folder)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert H.current_rows(found).count() == w.dim_customers.count()


def test_change_feed_equals_a_replay_and_leads_to_every_refresh(spark, folder):
    w = Warehouse(spark, folder)
    places = [silver.UNIFIED_CUSTOMER_COLUMNS.index(c) for c in w.dim_customers.columns]
    before, expected, published = {}, [], {}
    for day, shown in replay(w, last_only=False):
        now = {key: tuple(row[n] for n in places) for key, row in shown.items()}
        expected += [(day, "update" if key in before else "insert", *row) for key, row in now.items() if before.get(key) != row]
        before = published[day] = now
    assert sorted(map(tuple, jobs.customer_change_feed(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
    for day in (min(published), dt.date(2025, 1, 1), max(published)):
        last = max(d for d in published if d <= day)
        found = jobs.customer_history_as_of_refresh(spark, folder, day).collect()
        assert sorted(map(tuple, found), key=repr) == sorted(published[last].values(), key=repr)


def test_golden_customers_keep_each_attributes_last_known_value(spark, folder):
    w = Warehouse(spark, folder)
    customers, demographics, locations = rows_of(w.customers), rows_of(w.demographics), rows_of(w.locations)
    linked = [r for r in customers if r["cst_id"] is not None and r["cst_key"]]
    group = {}
    for _ in linked:        # spread the least node along rows until nothing changes
        moved = False
        for r in linked:
            nodes = f"id:{r['cst_id']}", f"key:{r['cst_key']}"
            least = min(group.get(n, n) for n in nodes)
            for n in nodes:
                moved, group[n] = moved or group.get(n) != least, least
        if not moved:
            break

    def last(rows, value, *order):
        known = [(least_null(*[r[o] for o in order]), r[value]) for r in rows if r[value] not in (None, "", "n/a")]
        return max(known)[1] if known else None

    expected = []
    for cluster in set(group.values()):
        crm = [r for r in linked if group[f"id:{r['cst_id']}"] == cluster]
        numbers = sorted({r["cst_key"] for r in crm})
        demo, loc = ([r for r in rows if r["cid"] in numbers] for rows in (demographics, locations))
        first, family, status, gender = (last(crm, c, "cst_create_date", "dwh_create_date")
                                         for c in ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"))
        expected.append((cluster, sorted({r["cst_id"] for r in crm}), numbers, first, family, status or "n/a",
                         gender or last(demo, "gen", "dwh_create_date") or "n/a", last(demo, "bdate", "dwh_create_date"),
                         last(loc, "cntry", "dwh_create_date") or "n/a"))
    assert sorted(map(tuple, jobs.golden_customers(spark, folder).collect())) == sorted(expected)


def test_row_changes_count_repeats_and_nulls(spark):
    schema = "a int, b string"
    before = spark.createDataFrame([(1, "x"), (1, "x"), (None, None), (2, "y")], schema)
    after = spark.createDataFrame([(1, "x"), (None, None), (None, None), (3, None)], schema)
    assert tuple(H.row_changes(before, after).first()) == (4, 2, 2)
    assert tuple(H.row_changes(before, before).first()) == (4, 0, 0)
    assert tuple(H.row_changes(before.filter(F.lit(False)), after.filter(F.lit(False))).first()) == (0, 0, 0)
