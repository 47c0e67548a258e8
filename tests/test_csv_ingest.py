"""Spark's CSV file source as an incremental feed: the file-arrival rules."""

import os
import tempfile
import time

import pytest

from starmart.sources.files import CORRUPT, ingest_csv, refresh_table
from starmart.session import read_text


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def test_csv_files_land_once_by_case_sensitive_pattern(spark):
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    folder, table, ckpt = f"{root}/in", f"{root}/table", f"{root}/ckpt"
    # made-up location files for the test
    _write(folder, "erp/a_LOC_A101.csv", "cid,cntry\nCR-1,DE\nCR-2,US,extra\n")
    ingest_csv(spark, folder, "*LOC_A101.csv", ["cid", "cntry"], table, ckpt)
    ingest_csv(spark, folder, "*LOC_A101.csv", ["cid", "cntry"], table, ckpt)
    time.sleep(1.1)
    _write(folder, "erp/b_loc_a101.csv", "cid,cntry\nCR-3,DE\n")
    _write(folder, "erp/_checkpoints/c_LOC_A101.csv", "cid,cntry\nCR-4,DE\n")
    _write(folder, "erp/a_LOC_A101.csv", "cid,cntry\nCR-9,DE\n")
    ingest_csv(spark, folder, "*LOC_A101.csv", ["cid", "cntry"], table, ckpt)
    rows = sorted((r.cid, r.cntry, r[CORRUPT]) for r in spark.read.parquet(table).collect())
    assert rows == [("CR-1", "DE", None), ("CR-2", "US", "CR-2,US,extra")]

    _write(folder, "erp/d_LOC_A101.csv", "cntry,cid\nDE,CR-5\n")
    with pytest.raises(Exception):
        ingest_csv(spark, folder, "*LOC_A101.csv", ["cid", "cntry"], table, ckpt)


def test_refresh_table_records_metadata(spark):
    path = tempfile.mkdtemp(prefix="table-", dir="/tmp") + "/dim"
    refresh_table(spark.range(3), path, "gold", "three rows", {"quality": "gold"})
    assert spark.read.parquet(path).count() == 3
    assert '"layer": "gold"' in read_text(spark, f"{path}/_table.json")
