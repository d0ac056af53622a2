"""Topics: publishing records as JSON messages and reading landed topics.

A topic is a stream of keyless UTF-8 JSON messages.  Two transports carry
it: Kafka, and a folder of Parquet files with Kafka's ``key`` and ``value``
columns, which needs no broker and serves tests and offline runs.  Landed
topics are folders of JSON lines (or of Parquet rows holding the line), one
folder per topic, partitioned by the topic partition the message came from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from playrec.functions.json import is_json_object
from playrec.operators.json_types import distinctly_named, resolved_types, schema_of, summarise_types
from playrec.schemas import TOPICS

JSON_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class KafkaTransport:
    """A Kafka cluster; ``options`` go to the connector (security settings and so on)."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FileTransport:
    """A folder per topic of Parquet files with Kafka's ``key`` and ``value`` columns."""

    root: str

    def topic_path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"


Transport = KafkaTransport | FileTransport


def record_json(df: DataFrame) -> Column:
    """The JSON text of each row as a topic record.

    NULL fields are written as JSON ``null``.  A row that carries the whole
    original object in ``payload`` is written as that object, unchanged.
    """
    fields = [c for c in df.columns if c != "payload"]
    built = F.to_json(F.struct(*[F.col(c) for c in fields]), JSON_OPTIONS)
    if "payload" in df.columns:
        return F.coalesce(F.col("payload"), built)
    return built


def messages_of(df: DataFrame, topic: str) -> DataFrame:
    """``topic, key, value``: one keyless UTF-8 JSON message per row."""
    return lines_as_messages(df.select(record_json(df).alias("value")), topic)


def lines_as_messages(lines: DataFrame, topic: str) -> DataFrame:
    """``topic, key, value``: one keyless message per JSON text in ``value``."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def send(msgs: DataFrame, topic: str, transport: Transport) -> None:
    """Write ``topic, key, value`` messages of one topic to the transport.

    Messages leave in batches: each task opens one producer (Kafka) or
    writes one file (folder transport), never one connection per message.
    """
    if isinstance(transport, KafkaTransport):
        (
            msgs.write.format("kafka")
            .option("kafka.bootstrap.servers", transport.bootstrap_servers)
            .options(**transport.options)
            .save()
        )
    else:
        msgs.select("key", "value").write.mode("append").parquet(transport.topic_path(topic))


def publish_topic(df: DataFrame, topic: str, transport: Transport) -> None:
    """Send each row of ``df`` as one message on ``topic``."""
    send(messages_of(df, topic), topic, transport)


def publish_lines(lines: DataFrame, topic: str, transport: Transport) -> None:
    """Send each stored JSON line (a ``value`` text column) as one message on ``topic``."""
    send(lines_as_messages(lines, topic), topic, transport)


def read_published(spark: SparkSession, transport: FileTransport, topic: str) -> DataFrame:
    """``topic, value`` (text) of every message published to a folder transport."""
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
    return spark.read.schema(schema).parquet(transport.topic_path(topic)).select(
        F.lit(topic).alias("topic"), F.col("value").cast("string").alias("value")
    )


def write_records(df: DataFrame, path: str) -> None:
    """Replace the JSON-lines dataset at ``path`` with one record per row."""
    df.select(record_json(df).alias("value")).write.mode("overwrite").text(path)


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}"


def read_topic_lines(spark: SparkSession, root: str, topic: str, landed_format: str = "text") -> DataFrame:
    """``partition, line``: every landed line of ``topic``, unparsed, from all partitions.

    ``landed_format`` is ``text`` for plain JSON-lines folders and
    ``parquet`` for folders landed with offsets kept beside each line.
    """
    where = topic_path(root, topic)
    if landed_format == "text":
        return spark.read.text(where).select("partition", F.col("value").alias("line"))
    return spark.read.parquet(where).select("partition", "line")


def read_topic(
    spark: SparkSession,
    root: str,
    topic: str,
    schema: T.StructType | None = None,
    glob: str | None = None,
    infer: bool = False,
) -> DataFrame:
    """A landed topic parsed from its JSON lines.

    ``schema`` applies if it is given, else the topic's declared one.  With
    ``infer``, or for an unknown topic, the schema comes from all records
    instead.  Every partition folder is read and the discovered ``partition``
    column is dropped, so only the records' own fields remain.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    path = topic_path(root, topic)
    declared = schema or (None if infer else TOPICS.get(topic))
    if declared is None:
        lines = reader.text(path).select(F.lit(topic).alias("topic"), "value")
        return parsed_records(lines, inferred_schemas(lines).get(topic, T.StructType()))
    df = reader.schema(declared).json(path)
    return df.drop("partition") if "partition" in df.columns else df


def inferred_schemas(records: DataFrame) -> dict[str, T.StructType]:
    """The schema of each topic in ``records`` (``topic`` and JSON text in ``value``), from all their fields."""
    return schemas_by_topic(resolved_types(summarise_types(records)))


def schemas_by_topic(types: DataFrame) -> dict[str, T.StructType]:
    """The schemas that :func:`resolved_types` found; like any schema, they are held by the driver."""
    found: dict[str, list] = {}
    for row in types.select("topic", "steps", "type").toLocalIterator():
        found.setdefault(row["topic"], []).append((row["steps"], row["type"]))
    return {topic: schema_of(some) for topic, some in found.items()}


def parsed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The JSON objects in ``value`` under ``schema``, one column for each field; other values are left out."""
    parsed = F.from_json("value", schema).cast(distinctly_named(schema))
    return records.where(is_json_object("value")).select(parsed.alias("record")).select("record.*")


# ---------------------------------------------------------------- the message log and landed topics

MESSAGE_COLUMNS = ["topic", "partition", "offset", "value", "timestamp"]


def message_stream(
    spark: SparkSession,
    source: KafkaTransport | str,
    topics: list[str] | None = None,
    starting: str = "earliest",
    glob: str = "messages*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``topic, partition, offset, value, timestamp`` of every message, as a stream.

    ``source`` is a Kafka cluster or a folder of Parquet files or datasets in
    the message-log shape (matched by ``glob``).  ``starting`` is ``earliest``
    or ``latest``; on a folder, ``latest`` skips every message whose offset
    is at or below the highest one of its topic partition when the stream
    starts.
    """
    from playrec.schemas import MESSAGES

    if isinstance(source, KafkaTransport):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("startingOffsets", starting)
            .options(**source.options)
        )
        reader = reader.option("subscribe", ",".join(topics or list(TOPICS)))
        return reader.load().select(*MESSAGE_COLUMNS)
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(f"{source.rstrip('/')}/{glob}").select(*MESSAGE_COLUMNS)
    if topics:
        stream = stream.where(F.col("topic").isin(topics))
    if starting == "latest":
        seen = message_table(spark, source, glob=glob).groupBy("topic", "partition").agg(F.max("offset").alias("_seen"))
        # One row per topic partition: small, so it is broadcast to the stream.
        stream = stream.join(F.broadcast(seen), ["topic", "partition"], "left").where(
            F.col("_seen").isNull() | (F.col("offset") > F.col("_seen"))
        ).drop("_seen")
    return stream


def message_table(spark: SparkSession, source: KafkaTransport | str, topics: list[str] | None = None, glob: str = "messages*.parquet") -> DataFrame:
    """The messages that :func:`message_stream` would read now, as a table."""
    from playrec.schemas import MESSAGES

    if isinstance(source, KafkaTransport):
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", source.bootstrap_servers).options(**source.options)
        return reader.option("subscribe", ",".join(topics or list(TOPICS))).load().select(*MESSAGE_COLUMNS)
    messages = spark.read.schema(MESSAGES).parquet(f"{source.rstrip('/')}/{glob}").select(*MESSAGE_COLUMNS)
    return messages.where(F.col("topic").isin(topics)) if topics else messages


LANDED = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("partition", T.IntegerType()),
    ]
)


def landed_rows(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, line`` for messages with a value."""
    return messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("line")
    )


def read_landed(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """``partition, offset, timestamp, line`` of a landed topic folder.

    The folder is read at its root, so when a streaming sink wrote it only
    files named in the sink's commit log are read.
    """
    return spark.read.schema(LANDED).parquet(topic_path(root, topic)).select("partition", "offset", "timestamp", "line")
