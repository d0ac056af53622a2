"""Dense row numbers in a sort order, without moving all rows to one task.

``row_number()`` over a window with no partition key plans a single
partition.  Instead the rows are range-partitioned on the sort key and
sorted inside each partition; ``monotonically_increasing_id`` then gives
each row its position inside its partition (the upper bits hold the
partition id).  The result is written to the shared checkpoint folder
before numbering, because range bounds come from a sample and could differ
between two evaluations.  One small aggregate gives the size of every
partition; its running sum is the offset added to each position.  Only one
row per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from playrec.session import checkpoint_root

_PID = "_pid"
_POS = "_pos"


def dense_index(
    df: DataFrame,
    order: Sequence[Column | str],
    index_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``index_col`` = 0, 1, 2, ... in ``order``, without gaps.

    ``order`` must be a total order over the rows for the numbering to be
    unique; ties get consecutive numbers in an unspecified order.  The
    returned DataFrame is materialised in the checkpoint folder, so every
    later use sees the same numbers.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    tagged = ranged.checkpoint(eager=True)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    numbered = tagged.join(F.broadcast(offsets), _PID, "inner").withColumn(
        index_col, (F.col("_off") + F.col(_POS)).cast("long")
    )
    return numbered.drop(_PID, _POS, "_off")


def preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``out_col`` = the largest ``value`` of earlier rows of the same ``keys``.

    Earlier means a smaller ``order``; the first row of a group gets NULL.
    A group may be as large as the whole table, so no group goes to one
    task: rows are range-partitioned on ``(*keys, order)`` and materialised,
    each (group, range partition) block computes its own running maximum,
    and the maxima of earlier blocks of the same group, from a table with
    one row per block, are added through a broadcast join.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sort_keys = [F.col(k) for k in keys] + [F.col(order)]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *sort_keys).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    block = Window.partitionBy(*keys, _PID).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max(value).over(block))
    blocks = tagged.groupBy(*keys, _PID).agg(F.max(value).alias("_bmax"))
    earlier = blocks.select(
        *keys,
        _PID,
        F.max("_bmax").over(Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
    )
    joined = local.join(F.broadcast(earlier), [*keys, _PID], "left")
    return joined.withColumn(out_col, F.greatest("_local", "_earlier")).drop(_PID, "_local", "_earlier")
