"""All pairs of similar sets, without comparing all pairs.

Two sets with a Jaccard similarity of ``t`` have most pieces in common.  So if each
set's pieces are sorted in one order and all but the first few of each set are
put aside, similar sets still share one of those first ones.  The order puts rare
pieces first.  Only sets that share a rare piece are then compared, and common
pieces, which would bring together almost everything, hardly take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playrec.operators.skew import salted_join, tasks_for
from playrec.session import work_dir

#: Sets with one piece that a task compares with as many others.
PART = 2000
#: Pairs of sets that a task compares at once, about.
PAIRS_PER_TASK = 5_000_000


def marks(pieces: str) -> list[str]:
    """SQL for 128 bits, as longs ``m0`` and ``m1``, of which each piece turns one.

    Where two sets' marks differ, the sets do: the bits that differ are never more than the pieces in only one set.
    """
    turned = "bits ^ shiftleft(1L, CAST(pmod(shiftright(xxhash64(p), 1), 64) AS INT))"
    return [f"aggregate({pieces}, 0L, (bits, p) -> if(pmod(xxhash64(p), 2) = {k}, {turned}, bits)) AS m{k}" for k in range(2)]


def similar_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """``a``, ``b`` and ``similarity`` for each two sets that are at least this similar.

    ``sets`` has a unique ``id`` and ``pieces``, an array without repeats or
    nulls.  ``a`` is the smaller id.  Empty sets are similar to none.  If there
    is a column ``group``, sets of one group are not compared with each other.
    """
    pairs = likely_pairs(sets, similarity)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("pieces").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("pieces").alias("y")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("total"))
    # A quotient is rounded like the number it is compared with, a product is not.
    return shared.select("a", "b", (F.col("shared") / (F.col("total") - F.col("shared"))).alias("similarity")).where(F.col("similarity") >= similarity)


def likely_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """``a`` and ``b`` of all pairs that :func:`similar_sets` finds, and of a few others."""
    spark = sets.sparkSession
    if "group" not in sets.columns:
        sets = sets.withColumn("group", F.col("id"))
    folder = work_dir(spark, "similar-sets")
    each = sets.select("id", F.explode("pieces").alias("piece"))
    # A piece of one set alone comes first in the order and meets no other, so only its number counts.
    counts = each.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1")
    ordered = salted_join(each, counts, ["piece"], spread_by=["id"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("common"))
    about = sets.selectExpr("id", "group", "size(pieces) AS size", *marks("pieces"))
    ordered = ordered.join(about, "id").withColumn("alone", F.expr("size - size(common)"))
    share = f"{float(similarity)}D"  # a double, not a decimal
    least = f"CAST(ceil({share} * size - 1e-9) AS INT)"
    first = ordered.select("id", "group", "size", "m0", "m1", "alone", F.posexplode(F.expr(f"slice(common, 1, greatest(size - {least} + 1 - alone, 0))")).alias("at", "p"))
    first.selectExpr("id", "group", "size", "m0", "m1", "alone + at AS at", "p.piece").write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")

    pairs = _sharing(first).where(f"least(x.size, y.size) >= {share} * greatest(x.size, y.size) - 1e-9")
    # From the first shared piece on, the rest of both sets must hold enough for the similarity.
    pairs = pairs.where(f"least(x.size - x.at, y.size - y.at) >= {share} / (1 + {share}) * (x.size + y.size) - 1e-9")
    # Pieces in only one of the two sets are limited, and so are the marks that differ.
    pairs = pairs.where(f"bit_count(x.m0 ^ y.m0) + bit_count(x.m1 ^ y.m1) <= (1 - {share}) / (1 + {share}) * (x.size + y.size) + 1e-9")
    pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct().write.parquet(f"{folder}/pairs")
    return spark.read.parquet(f"{folder}/pairs")


def _sharing(first: DataFrame) -> DataFrame:
    """Pairs ``x``, ``y`` of rows with one ``piece``, ``x`` with the smaller id.

    The rows of a piece are cut into parts, and each two parts meet under a key
    of their own, so no piece is left to one task.  There are as many tasks as
    the number of pairs asks for, which few rows can make many.
    """
    counts = first.groupBy("piece").count().where("count > 1")
    tasks = tasks_for(first.sparkSession, counts.agg(F.sum(F.expr("CAST(count AS DOUBLE) * count / 2"))).first()[0], PAIRS_PER_TASK)
    crowded = counts.select("piece", F.ceil(F.col("count") / PART).alias("parts"))
    cut = salted_join(first, crowded, ["piece"], spread_by=["id"]).select(
        "piece", "parts", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), F.struct("id", "group", "size", "at", "m0", "m1").alias("row")
    )
    x = cut.select("piece", F.col("part").alias("i"), F.explode(F.expr("sequence(part, parts - 1)")).alias("j"), F.col("row").alias("x"))
    y = cut.select("piece", F.explode(F.expr("sequence(0L, part)")).alias("i"), F.col("part").alias("j"), F.col("row").alias("y"))
    met = x.repartition(tasks, "piece", "i", "j").join(y, ["piece", "i", "j"]).where("x.group <> y.group AND (i < j OR x.id < y.id)")
    ordered = F.col("x.id") < F.col("y.id")
    return met.select(F.when(ordered, F.col("x")).otherwise(F.col("y")).alias("x"), F.when(ordered, F.col("y")).otherwise(F.col("x")).alias("y"))
