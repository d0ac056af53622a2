"""As-of joins: the latest state before each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DAY = 86_400_000_000


def latest_before(events: DataFrame, states: DataFrame, key: str, at: str, value: Column) -> DataFrame:
    """``events`` with ``state``: ``value`` of the key's latest row of ``states`` strictly before the event.

    Both have ``key`` and the timestamp ``at``.  Events without an earlier
    state drop out; among states of one moment the largest value counts.

    A key's rows are sorted within one day each, and only each day's last state is
    carried on to later days.  So a task holds a day of one key, or one row for each of its
    days, but never its whole history.
    """
    micros = F.unix_micros(at)
    day = F.floor(micros / DAY).alias("_day")
    asked = events.select(key, at).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct()
    known = states.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, day, micros.alias("_at"), F.struct(micros.alias("at"), value.alias("value")).alias("_state"))
    nothing = F.lit(None).cast(known.schema["_state"].dataType)
    rows = known.unionByName(asked.select(key, day, micros.alias("_at"), nothing.alias("_state"), F.col(at)), allowMissingColumns=True)

    same_day = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_near", F.max("_state").over(same_day)).where(F.col(at).isNotNull())
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(F.max("_state").alias("_state"), F.max(at).alias("_asked"))
    carried = days.withColumn("_far", F.max("_state").over(earlier_days)).where("_asked IS NOT NULL").select(key, "_day", "_far")
    found = within.join(carried, [key, "_day"]).select(key, at, F.coalesce("_near", "_far").alias("_found")).where("_found IS NOT NULL")
    return events.join(found.select(key, at, F.col("_found.value").alias("state")), [key, at])
