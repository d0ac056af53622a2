"""Starting streaming queries and the tables they replace batch by batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run(writer: DataStreamWriter, until_caught_up: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Start ``writer``; with ``until_caught_up`` process what is there now and stop.

    A continuous run triggers every ``every`` and returns the running query.
    A failed query raises here, so errors are never swallowed.
    """
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
        return query
    return writer.trigger(processingTime=every).start()


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` can be read as a Parquet dataset."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


class SnapshotTable:
    """A table that each micro-batch replaces whole, safe to replay.

    Rows live in two slots, ``slot=0`` and ``slot=1``.  Batch ``n`` writes
    slot ``n % 2`` from the state committed before it, then records ``n`` in
    commit slot ``n % 2``.  The other slot keeps batch ``n - 1`` and its
    commit untouched meanwhile, so a stop at any point leaves the previous
    batch readable, and a replayed batch rewrites the same slot from the
    same earlier state: nothing is lost and nothing counted twice.  Space
    stays at two copies of the table and two one-row commit files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _slot(self, batch: int) -> str:
        return f"{self.path}/slot={batch % 2}"

    def committed(self, before: int | None = None) -> int | None:
        """The newest committed batch, or the newest one below ``before``."""
        slots = [f"{self.path}/_commits/slot={s}" for s in (0, 1)]
        present = [p for p in slots if exists(self.spark, p)]
        if not present:
            return None
        df = self.spark.read.schema("batch long").parquet(*present)
        if before is not None:
            df = df.where(F.col("batch") < before)
        return df.agg(F.max("batch")).first()[0]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The committed table (as of before batch ``before``), or None before the first."""
        batch = self.committed(before)
        if batch is None:
            return None
        return self.spark.read.parquet(self._slot(batch)).where(F.col("_batch") == batch).drop("_batch")

    def replace(self, df: DataFrame, batch: int) -> None:
        """Make ``df`` the table as of ``batch``."""
        df.withColumn("_batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(self._slot(batch))
        commit = self.spark.createDataFrame([(batch,)], "batch long").coalesce(1)
        commit.write.mode("overwrite").parquet(f"{self.path}/_commits/slot={batch % 2}")
