"""Owners of every game by month, refreshed from new library snapshots only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playrec.plans.history import utc_date
from playrec.schemas import ALL_TABLES
from playrec.session import work_dir
from playrec.streaming.runner import SnapshotTable, run


def owner_sketches(snapshots: DataFrame, log2_registers: int = 14) -> DataFrame:
    """``appid, month, owners``: a sketch of the users who list the game in a snapshot of that UTC month."""
    listed = snapshots.select("steamid", F.trunc(utc_date("fetched_at"), "month").alias("month"), F.explode("games.appid").alias("appid"))
    return listed.where("appid IS NOT NULL AND month IS NOT NULL").groupBy("appid", "month").agg(F.hll_sketch_agg("steamid", log2_registers).alias("owners"))


def owner_history(sketches: DataFrame) -> DataFrame:
    """``appid, month, owners_in_month, owners_so_far`` from stored sketches."""
    so_far = F.hll_union_agg("owners").over(Window.partitionBy("appid").orderBy("month"))
    merged = sketches.select("appid", "month", "owners", so_far.alias("so_far"))
    return merged.select(
        "appid", "month",
        F.hll_sketch_estimate("owners").cast("double").alias("owners_in_month"),
        F.hll_sketch_estimate("so_far").cast("double").alias("owners_so_far"),
    )


def game_owner_history_of(spark: SparkSession, snapshots: str, out_dir: str, until_caught_up: bool = True) -> DataFrame:
    """Add the snapshot files that are new since the last run, and return the history; or the query of a run that keeps going.

    ``snapshots`` is a path or pattern of Parquet files.  ``out_dir`` keeps which files were read and, per game
    and month, a sketch of its owners of at most 16 KB.  Old snapshots are never needed again: a later run merges new
    sketches into the stored ones.  Merging ignores order and repeats, so late or repeated
    snapshots do no harm.  Estimates err by about 0.8%.
    """
    table = SnapshotTable(spark, f"{out_dir}/owners")

    def merge(batch: DataFrame, number: int) -> None:
        new, stored = owner_sketches(batch), table.read(before=number)
        if stored is not None:
            new = stored.unionByName(new).groupBy("appid", "month").agg(F.hll_union_agg("owners").alias("owners"))
        table.replace(new, number)

    stream = spark.readStream.schema(ALL_TABLES["library_history"]).parquet(snapshots)
    query = run(stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(merge), until_caught_up)
    if not until_caught_up:
        return query
    stored = table.read()
    return owner_history(spark.createDataFrame([], "appid bigint, month date, owners binary") if stored is None else stored)


def game_owner_history(spark: SparkSession, root: str) -> DataFrame:
    """About how many users owned each game in each month, and up to then."""
    return game_owner_history_of(spark, f"{root.rstrip('/')}/library_history*.parquet", work_dir(spark, "owner-history"))
