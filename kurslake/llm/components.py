"""Connected components of a link table, without ever holding the graph in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurslake.session import save_once


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk held by finished shuffles.

    Executors delete shuffle files once the driver's JVM has collected the plans that
    wrote them. A driver with memory to spare may not collect for long, so loops ask for it.
    """
    spark.sparkContext._jvm.System.gc()


def unsettled(stars: DataFrame) -> DataFrame:
    """Nodes that hang on two centres, or on one although they are centres themselves."""
    roles = stars.select(F.stack(F.lit(2), F.col("hi"), F.lit(1), F.col("lo"), F.lit(0)).alias("node", "hangs"))
    roles = roles.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("least"))
    return roles.where("hangs > least")


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a``, ``b``): ``node`` and its ``component``.

    The component is the smallest node reachable, itself included. Two steps alternate:
    a node hands its larger neighbours over to the smallest node it knows, then its
    smaller ones. Links shrink to stars around the components' smallest nodes, in a
    number of rounds that grows with the logarithm of the longest path. Hot nodes are
    spread by the joins' skew handling; every round is saved, which cuts lineage.
    """
    hi, lo = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    stars = save_once(links.where("a <> b").select(hi, lo).distinct())
    while not unsettled(stars).isEmpty():
        both = stars.select(F.stack(F.lit(2), F.col("hi"), F.col("lo"), F.col("lo"), F.col("hi")).alias("hi", "lo"))
        smallest = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("low"))
        larger = both.where("lo > hi").join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("low"))
        smaller = larger.join(smallest, "hi").where("lo <> low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        stars = save_once(smaller.unionAll(smallest.select("hi", F.col("low").alias("lo"))).distinct())
        release_shuffles(stars.sparkSession)
    roots = stars.select("lo").distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        roots.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    )
