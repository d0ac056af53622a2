"""Running sums in groups of any size, none of which has to fit into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from playrec.session import work_dir

PART = "_part"


def with_sums_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """``rows`` with new columns ``sums``: each the sum of a column over the earlier rows with the same ``keys``.

    ``keys`` may be empty; they and the summed columns must not be null.  Rows
    are sorted into ranges of keys and order, which are written to the shared
    checkpoint folder, so that every later use finds the same ones.  Each range
    is summed by itself.  Only a range's first key can go on from earlier
    ranges, so the table of what came before has at most one row for each range
    and is broadcast.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "ranges")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(ranges, *keys, *order).withColumn(PART, F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    inside = Window.partitionBy(*keys, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, PART).agg(*[F.sum(value).alias(f"_{out}") for out, value in sums.items()])
    before = parts.select(*keys, PART, *[F.sum(f"_{out}").over(earlier).alias(f"_{out}") for out in sums]).where(F.col(f"_{next(iter(sums))}").isNotNull())
    summed = rows.select("*", *[F.sum(value).over(inside).alias(out) for out, value in sums.items()]).join(F.broadcast(before), [*keys, PART], "left")
    totals = {out: F.coalesce(out, F.lit(0)) + F.coalesce(f"_{out}", F.lit(0)) for out in sums}
    return summed.withColumns(totals).drop(PART, *[f"_{out}" for out in sums])
