"""Connected components of a large undirected graph with DataFrame joins.

Each round hooks every node to its least neighbour when that one is smaller, lets it follow one more such
step, and then contracts the graph: edges are rewritten to the nodes their ends now belong to, and edges
inside one group drop out. A dense group thus costs its edges once, not once per round. At least half of the
connected nodes disappear in each round, so few rounds are needed, and the least node of a component is never
hooked away. Each round is stored in the shared checkpoint folder, which cuts the lineage and lets a
lost executor recompute only the current round; only the last members stay there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import WorkTables


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its least node."""
    with WorkTables(edges.sparkSession) as work:
        left = work.store(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                          .filter("a IS NOT NULL AND b IS NOT NULL").distinct(), "edges")
        members = None
        while members is None or not left.isEmpty():
            hooked = (left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
                      .groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")))
            onward = hooked.select(F.col("node").alias("root"), F.col("root").alias("next"))
            hooked = work.store(hooked.join(onward, "root").select("node", F.col("next").alias("root")), "hooked")
            if members is None:
                members = hooked
            else:
                moved = hooked.select(F.col("node").alias("root"), F.col("root").alias("next"))
                members = work.store(members.join(moved, "root", "left")
                                     .select("node", F.coalesce("next", "root").alias("root")), "members")
            left = work.store(
                left.join(hooked.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
                .join(hooked.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
                .filter("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
        return work.keep(members).select("node", F.col("root").alias("component"))
