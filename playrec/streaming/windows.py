"""Event-time message counts per topic and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from playrec.session import work_dir
from playrec.sources.topics import KafkaTransport, message_stream, message_table
from playrec.streaming.runner import run

HOUR_US = 3_600_000_000
HOURLY = "topic string, window_start timestamp, n_messages bigint, n_bytes bigint"


def per_hour(messages: DataFrame) -> DataFrame:
    """``topic, window_start, n_messages, n_bytes`` per topic and UTC hour."""
    return (
        messages.groupBy("topic", F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("n_bytes"),
        )
        .select("topic", F.col("w.start").alias("window_start"), "n_messages", "n_bytes")
    )


def hourly_counts(messages: DataFrame, late_by: str = "4 days") -> DataFrame:
    """``topic, window_start, n_messages, n_bytes`` per UTC hour, late data up to ``late_by``."""
    return per_hour(messages.withWatermark("timestamp", late_by))


def hourly_message_counts_of(
    spark: SparkSession,
    source: KafkaTransport | str,
    out_dir: str,
    late_by: str = "4 days",
    until_caught_up: bool = True,
) -> DataFrame | StreamingQuery:
    """Final hourly counts under ``out_dir/final``, plus the hours still open.

    The stream appends each window once the watermark has passed its end,
    exactly once, to ``out_dir/final``.  Hours the watermark has not closed
    yet are still held in state; for them the returned table counts the
    messages of those hours directly, a scan limited to the newest
    ``late_by`` by the filter on the timestamp.  A run that keeps going
    returns its query instead.
    """
    writer = (
        hourly_counts(message_stream(spark, source), late_by)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out_dir}/final")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    query = run(writer, until_caught_up)
    if not until_caught_up:
        return query
    final = spark.read.schema(HOURLY).parquet(f"{out_dir}/final")
    recent = message_table(spark, source)
    closed = final.agg(F.max(F.unix_micros("window_start"))).first()[0]
    if closed is not None:
        # A constant bound, so the filter reaches the Parquet scan.
        recent = recent.where(F.col("timestamp") >= F.timestamp_micros(F.lit(closed + HOUR_US)))
    return final.unionByName(per_hour(recent))


def hourly_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and bytes per topic and event-time hour."""
    return hourly_message_counts_of(spark, root, work_dir(spark, "hourly-counts"))


HOURLY_MESSAGE_COUNTS_SQL = """
SELECT topic, date_trunc('hour', timestamp) AS window_start, COUNT(*) AS n_messages,
       COALESCE(SUM(octet_length(value)), 0) AS n_bytes
FROM messages GROUP BY ALL
"""
