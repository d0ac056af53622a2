"""Connected components of a graph that is too large for one machine.

Each round joins every node to the smallest node it knows, first through its
larger neighbours and then through its smaller ones.  Paths shorten by about
half a round, so even long chains end after a few rounds.  Both steps are
aggregations that combine before the shuffle, so a node with very many
neighbours is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playrec.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node but the smallest.

    ``links`` has columns ``a`` and ``b`` of type long, in any order and with
    repeats; rows with a null and links of a node to itself are ignored.  Each
    round is written to the shared checkpoint folder, which cuts its lineage.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    now = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    seen = None
    for k in range(1000):
        now.write.parquet(f"{folder}/{k}")
        now = spark.read.parquet(f"{folder}/{k}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now
        seen = state
        now = _to_smaller(_to_larger(now))
    raise RuntimeError("the components did not settle")


def _to_larger(links: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select(F.col("node").alias("u"), F.col("component").alias("v")).union(links.select("component", "node"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = links.select(F.col("component").alias("u"), F.col("node").alias("v"))
    return larger.join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("component")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("component").alias("m"))
    others = links.join(least, "node").where("component <> m").select(F.col("component").alias("node"), F.col("m").alias("component"))
    return others.union(least.select("node", F.col("m").alias("component"))).distinct()
