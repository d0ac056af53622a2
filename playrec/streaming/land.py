"""Landing topics: every message as a line in its topic's folder.

One file-sink query per topic writes ``<root>/<topic>/partition=<p>/``
Parquet rows of ``offset, timestamp, line``; the line is the message value
as UTF-8 text, unchanged.  The file sink's commit log makes landing
exactly-once across stops and restarts, and batch reads of a topic folder
see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playrec.schemas import TOPICS
from playrec.session import work_dir
from playrec.sources.topics import KafkaTransport, landed_rows, message_stream, read_landed, topic_path
from playrec.streaming.runner import exists, run


def land_topic(stream: DataFrame, root: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """The file-sink writer that lands ``topic``'s messages from ``stream`` below ``root``."""
    rows = landed_rows(stream.where(F.col("topic") == topic)).drop("topic")
    return (
        rows.writeStream.format("parquet")
        .partitionBy("partition")
        .option("path", topic_path(root, topic))
        .option("checkpointLocation", checkpoint)
        .queryName(f"land_{topic}")
        .outputMode("append")
    )


def land_topics_of(
    spark: SparkSession,
    source: KafkaTransport | str,
    root: str,
    checkpoints: str,
    topics: list[str] | None = None,
    until_caught_up: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Land each topic below ``root`` with its progress under ``checkpoints/<topic>``; return the queries."""
    writers = [
        land_topic(
            message_stream(spark, source, [topic], max_files_per_trigger=max_files_per_trigger),
            root,
            topic,
            f"{checkpoints.rstrip('/')}/{topic}",
        )
        for topic in topics or list(TOPICS)
    ]
    return [run(writer, until_caught_up) for writer in writers]


def landed(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """``topic, partition, offset, line`` of everything landed below ``root``.

    A topic that has received nothing yet has no folder and adds no rows.
    """
    frames = [
        read_landed(spark, root, t).select(F.lit(t).alias("topic"), "partition", "offset", "line")
        for t in topics or list(TOPICS)
        if exists(spark, topic_path(root, t))
    ]
    if not frames:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, line string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def land_topics(spark: SparkSession, root: str) -> DataFrame:
    """Land every topic of the message log and return what landed."""
    out = work_dir(spark, "landed")
    land_topics_of(spark, root, f"{out}/topics", f"{out}/_checkpoints")
    return landed(spark, f"{out}/topics")


LAND_TOPICS_SQL = """
SELECT topic, partition, "offset", decode(value) AS line FROM messages WHERE value IS NOT NULL
"""
