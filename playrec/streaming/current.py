"""Current-state tables merged from topic streams: libraries and the catalog.

Each micro-batch keeps, per key, its newest message by (timestamp,
partition, offset) and merges it into the table, where the newer of the
stored and the incoming record wins.  A late message therefore never
replaces a newer record, and replaying a batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playrec.functions.json import is_json_object, utf8_text
from playrec.schemas import message_record_schema
from playrec.session import work_dir
from playrec.sources.topics import KafkaTransport, message_stream
from playrec.streaming.decode import owned_records
from playrec.streaming.runner import SnapshotTable, run

VERSION = ["updated_at", "_partition", "_offset"]


def newest_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the one with the largest (updated_at, _partition, _offset).

    ``max_by`` aggregates map-side, so a key repeated across a third of a
    batch still ships one row per task.
    """
    rest = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in VERSION])).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def merge_newest(current: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """``current`` with each key replaced by its newer version from ``changes``."""
    incoming = newest_per_key(changes, key)
    if current is None:
        return incoming
    return newest_per_key(current.unionByName(incoming), key)


def maintain(
    spark: SparkSession,
    records: DataFrame,
    key: str,
    out_dir: str,
    until_caught_up: bool = True,
) -> DataFrame:
    """Merge the stream ``records`` into the table under ``out_dir/table``; return it, or the query of a run that keeps going."""
    table = SnapshotTable(spark, f"{out_dir}/table")

    def merge(batch_df: DataFrame, batch: int) -> None:
        table.replace(merge_newest(table.read(before=batch), batch_df, key), batch)

    writer = records.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(merge)
    query = run(writer, until_caught_up)
    if not until_caught_up:
        return query
    current = table.read()
    if current is None:
        return spark.createDataFrame([], records.schema).drop("_partition", "_offset")
    return current.drop("_partition", "_offset")


def _versioned(df: DataFrame, *cols: Column) -> DataFrame:
    return df.select(
        *cols,
        F.col("timestamp").alias("updated_at"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    )


def library_changes(messages: DataFrame) -> DataFrame:
    """``steamid, game_count, games, updated_at`` with the message position, NULL ids skipped."""
    owned = owned_records(messages).where(F.col("steamid").isNotNull())
    return _versioned(owned, F.col("steamid"), F.col("game_count"), F.col("games"))


def catalog_changes(messages: DataFrame) -> DataFrame:
    """``steam_appid, name, header_image, payload, updated_at`` from catalog messages.

    Only JSON objects whose ``steam_appid`` is an integer count; the value
    text is kept whole as the payload.
    """
    text = utf8_text("value")
    record = F.when(is_json_object(text), F.from_json(text, message_record_schema("game_detail")))
    parsed = messages.where(F.col("topic") == "game_detail").select(
        "partition", "offset", "timestamp", record.alias("r"), text.alias("payload")
    )
    usable = parsed.where(F.col("r.steam_appid").isNotNull())
    return _versioned(usable, F.col("r.steam_appid"), F.col("r.name"), F.col("r.header_image"), F.col("payload"))


def current_user_libraries_of(
    spark: SparkSession, source: KafkaTransport | str, out_dir: str, until_caught_up: bool = True
) -> DataFrame:
    """Merge library messages into the table of latest libraries under ``out_dir``."""
    changes = library_changes(message_stream(spark, source, ["user_owned_games"]))
    return maintain(spark, changes, "steamid", out_dir, until_caught_up)


def current_catalog_of(
    spark: SparkSession, source: KafkaTransport | str, out_dir: str, until_caught_up: bool = True
) -> DataFrame:
    """Merge catalog messages into the current catalog under ``out_dir``."""
    changes = catalog_changes(message_stream(spark, source, ["game_detail"]))
    return maintain(spark, changes, "steam_appid", out_dir, until_caught_up)


def current_user_libraries(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest library from the library topic stream."""
    return current_user_libraries_of(spark, root, work_dir(spark, "current-libraries"))


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The latest catalog record of every game from the catalog topic stream."""
    return current_catalog_of(spark, root, work_dir(spark, "current-catalog"))
