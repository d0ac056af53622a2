"""Joins that stay balanced when one key holds a large share of the rows.

Friend links concentrate on a few popular users and library rows on a few
popular games.  A plain shuffle join sends every row of such a key to one
task.  :func:`salted_join` counts the keys of the large side once, map-side
combined, deals the rows of each crowded key to as many sub-keys as they need
and copies the matching rows of the other side once per sub-key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from playrec.session import work_dir

SALT, PARTS = "_salt", "_parts"


def tasks_for(spark: SparkSession, rows: float | None, rows_per_task: int) -> int:
    """How many tasks to deal ``rows`` to, for steps whose rows become many more than Spark can see beforehand."""
    return max(spark.sparkContext.defaultParallelism, math.ceil((rows or 0) / rows_per_task))


def deal_rows(df: DataFrame) -> DataFrame:
    """``df`` with its rows dealt to tasks by their content, for costly steps over tables stored in one piece.

    Spark reads a row group of a Parquet file in one task, so a table with a
    single one would go through all steps up to the next shuffle in that task.
    """
    return df.repartition(F.xxhash64(*df.columns))


def stored_evenly(df: DataFrame, name: str) -> DataFrame:
    """A copy of ``df`` in the shared checkpoint folder, its rows dealt to several files, for tables that many steps read."""
    folder = work_dir(df.sparkSession, name)
    deal_rows(df).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def heavy_keys(df: DataFrame, keys: Sequence[str], part_rows: int = 100_000) -> DataFrame:
    """Keys with more than ``part_rows`` rows, and the ``parts`` that hold so many each.

    There are at most (rows of ``df``) / ``part_rows`` of them.
    """
    counts = df.groupBy(*keys).count().where(F.col("count") > part_rows)
    return counts.select(*keys, F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))


def salted_join(
    big: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    part_rows: int = 100_000,
    heavy: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """``big.join(other, keys, how)`` with the heavy keys of ``big`` spread out.

    ``spread_by`` names columns of ``big`` whose hash picks a row's sub-key,
    so re-running a task after a lost executor gives the same assignment.
    ``heavy`` gives the heavy keys and their ``parts`` when a cheaper input
    than ``big`` can find them; otherwise they are counted on ``big``.  They
    are written to the shared checkpoint folder, and their size there decides
    whether Spark broadcasts them.  ``tasks`` deals the rows to so many tasks, for
    joins whose result is much larger than what goes in.  Only inner and left joins are supported,
    the ones where copying the other side is harmless.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    keys = list(keys)
    heavy = heavy_keys(big, keys, part_rows) if heavy is None else heavy
    folder = work_dir(big.sparkSession, "heavy-keys")
    heavy.select(*keys, F.col("parts").alias(PARTS)).write.parquet(folder)
    heavy = big.sparkSession.read.parquet(folder)
    if heavy.isEmpty():
        return (big if tasks is None else big.repartition(tasks, *keys)).join(other, keys, how)
    parts = F.coalesce(PARTS, F.lit(1))
    spread = [F.col(c) for c in (spread_by or [c for c in big.columns if c not in keys])]
    dealt = big.join(heavy, keys, "left").withColumn(SALT, F.pmod(F.xxhash64(*spread), parts).cast("int")).drop(PARTS)
    copied = other.join(heavy, keys, "left").withColumn(SALT, F.explode(F.sequence(F.lit(0), parts - 1))).drop(PARTS)
    if tasks is not None:
        dealt = dealt.repartition(tasks, *keys, SALT)
    return dealt.join(copied, [*keys, SALT], how).drop(SALT)
