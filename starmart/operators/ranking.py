"""Global ranking without funnelling every row through one task.

``rank()`` over an unpartitioned window sorts the whole table in a single task. ``rank_by``
instead counts rows per distinct value, range-partitions the distinct values, and derives each
value's rank from the row counts of the preceding partitions (a table with one row per partition)
plus a running count inside its own partition. Ties share the lowest rank, as ``rank()`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored


def rank_by(df: DataFrame, column: str, ascending: bool = True, out: str = "rank",
            partitions: int | None = None) -> DataFrame:
    """``df`` plus a 1-based rank of ``column`` (NULL ranks first when ascending); ties share the lowest rank."""
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col("__v")
    sort_key = key.asc_nulls_first() if ascending else key.desc_nulls_last()

    counts = df.groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    # read twice below: stored, so that both reads see the same ranges
    ranged = stored(counts.repartitionByRange(partitions, sort_key).withColumn("__pid", F.spark_partition_id()), "ranges")
    per_part = ranged.groupBy("__pid").agg(F.sum("__n").alias("__pn"))
    # one row per partition: rows held by all earlier partitions
    offsets = per_part.select(
        "__pid",
        F.coalesce(F.sum("__pn").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    inside = Window.partitionBy("__pid").orderBy(sort_key).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (ranged.withColumn("__before", F.coalesce(F.sum("__n").over(inside), F.lit(0)))
              .join(F.broadcast(offsets), "__pid")
              .select(F.col("__v").alias("__rv"), (F.col("__off") + F.col("__before") + 1).alias(out)))
    return df.join(ranked, F.col(column).eqNullSafe(F.col("__rv")), "inner").drop("__rv")
