"""The six source feeds: their raw tables, file-name suffixes and CSV headers.

A landed feed table holds every source column as delivered text plus two landing columns,
``source_file`` (the delivered file's path) and ``loaded_at`` (when that file landed).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.cleaning import ends_with_suffix
from starmart.session import stored_bytes


@dataclass(frozen=True)
class Feed:
    table: str          # raw table name
    feed: str           # feed name as used in file names
    suffix: str         # case-sensitive file-name suffix that routes a file to this feed
    columns: tuple      # CSV header, in order


# The feeds delivered to the shared landing folder, with the header each file must carry.
FEEDS = (
    Feed("crm_cust_info", "cust_info", "cust_info.csv",
         ("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
          "cst_create_date")),
    Feed("crm_prd_info", "prd_info", "prd_info.csv",
         ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")),
    Feed("crm_sales_details", "sales_details", "sales_details.csv",
         ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
          "sls_sales", "sls_quantity", "sls_price")),
    Feed("erp_loc_a101", "LOC_A101", "LOC_A101.csv", ("cid", "cntry")),
    Feed("erp_cust_az12", "CUST_AZ12", "CUST_AZ12.csv", ("cid", "bdate", "gen")),
    Feed("erp_px_cat_g1v2", "PX_CAT_G1V2", "PX_CAT_G1V2.csv", ("id", "cat", "subcat", "maintenance")),
)

BY_TABLE = {f.table: f for f in FEEDS}
BY_FEED = {f.feed: f for f in FEEDS}

LANDING_COLUMNS = ("source_file", "loaded_at")


# A scan with fewer splits than this is spread before per-row work; SPREAD_PARTITIONS caps the spread.
FEW_SPLITS = 8
SPREAD_PARTITIONS = 64

# Stored bytes of a table whose rows one task takes when they are dealt by a key.
DEALT_BYTES = 8 * 1024 * 1024

LANDING_LINES_SCHEMA = "file_name string, line_no int, line string, arrived_at timestamp"


def stored_schema(table: str) -> str | None:
    """The fixed layout of a landed table (every source column as text plus the landing columns).

    Reading with it skips schema inference from the Parquet footers; other tables are inferred.
    """
    if table in BY_TABLE:
        return ", ".join(f"{c} string" for c in BY_TABLE[table].columns) + ", source_file string, loaded_at timestamp"
    if table == "landing_lines":
        return LANDING_LINES_SCHEMA
    return None


def table_path(base_path: str, table: str) -> str:
    return f"{base_path.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_path: str, table: str, spread: bool = True) -> DataFrame:
    """Read one stored table (Parquet) by name from a folder of tables.

    A table stored as a few large row groups scans in fewer tasks than the session has cores, which
    would leave the per-row cleaning work on one or two cores. A scan with fewer than
    ``FEW_SPLITS`` splits is spread over up to ``SPREAD_PARTITIONS`` partitions by its delivered file
    (``source_file`` or ``file_name``, which routing reads anyway, so column pruning still reaches the
    scan and a retried task sees the same rows); tables without one are spread round-robin. Any table
    large enough to matter has more splits than that and is left alone, so a big scan is never
    reshuffled just to match the cluster's core count.
    """
    schema = stored_schema(table)
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(table_path(base_path, table))
    target = min(spark.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    splits = df.rdd.getNumPartitions()
    if spread and splits < FEW_SPLITS and splits < target:
        by_file = [c for c in ("source_file", "file_name") if c in df.columns]
        df = df.repartition(target, *by_file[:1]) if by_file else df.repartition(target)
    return df


def dealt_by(rows: DataFrame, key: str, base_path: str, table: str, bytes_per_task: int = DEALT_BYTES) -> DataFrame:
    """``rows`` of a stored table dealt by ``key`` over a number of tasks that grows with the table.

    Landed rows compress to a few bytes each. Partitions sized by their shuffled bytes would therefore hold ever more rows, and
    one task would sort and group them all in memory. Tables too small for that are left alone.
    """
    spark = rows.sparkSession
    tasks = stored_bytes(spark, table_path(base_path, table)) // bytes_per_task
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


def routed(raw: DataFrame, table: str) -> DataFrame:
    """Keep the rows whose file belongs to the feed: its name ends with the feed's suffix, case-sensitively."""
    return raw.filter(ends_with_suffix("source_file", BY_TABLE[table].suffix))


def read_feed(spark: SparkSession, base_path: str, table: str, spread: bool = True) -> DataFrame:
    """A feed's landed rows, routed to the feed by file name."""
    return routed(read_table(spark, base_path, table, spread), table)
