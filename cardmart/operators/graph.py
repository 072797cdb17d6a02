"""Connected components of an edge list, as iterated joins.

Each vertex starts labelled with itself. Every round (1) each vertex takes
the least label among itself and its neighbours, and (2) each vertex jumps to
the label of its label, which shortens chains of labels so the number of
rounds grows with the logarithm of the component diameter rather than with
the diameter. Labels only ever decrease and are always vertices of the same
component, so when a round changes nothing every vertex carries the least
vertex of its component. Each round's labels are checkpointed to keep the
plan from growing with the number of rounds.

The edge list is de-duplicated first (a partial aggregate), so repeated
contacts between the same two vertices cost one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.sources.tables import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` for every vertex of ``edges``; component = least vertex in it."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir"))
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint(eager=True)
    labels = both.select(F.col("a").alias("v")).distinct().withColumn("label", F.col("v")).checkpoint(eager=True)
    while True:
        # (1) least label over the vertex and its neighbours
        offered = both.join(labels.withColumnRenamed("v", "a"), "a").select(F.col("b").alias("v"), "label")
        least = offered.unionByName(labels).groupBy("v").agg(F.min("label").alias("label"))
        # (2) jump to the label's own label
        hop = least.select(F.col("v").alias("label"), F.col("label").alias("_hop"))
        jumped = least.join(hop, "label", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "v").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
