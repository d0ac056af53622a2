"""The batch engine's run for one requested user.

Loads every landed topic once (all partitions, exact repeats removed),
publishes the global leaderboard, shows the requested user's friends'
leaderboard and publishes ranked, named recommendations for every user
with recent play.  Each output is written, then counted from what was
written; a failure in any of them fails the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from playrec.operators.dedup import dedup_rows
from playrec.operators.skew import deal_rows
from playrec.plans.interactions import ModelInput
from playrec.plans.leaderboards import default_friends_user, friend_popular_games_of, popular_games_of
from playrec.plans.recommend import personal_recommendations_of
from playrec.session import work_dir
from playrec.sources.sinks import JdbcTable, write_jdbc, write_jsonl
from playrec.sources.tables import Tables
from playrec.sources.topics import JSON_OPTIONS, read_topic, topic_path

ENGINE_TOPICS = ["user_idx", "user_owned_games", "user_friend_list", "user_recently_played_games", "game_detail"]
LANDED_PARTITIONS = 3


@dataclass(frozen=True)
class Serving:
    """Serving tables whose rows the run replaces; either may be absent."""

    popular_games: JdbcTable | None = None
    personal_recommendation: JdbcTable | None = None


def load_landed_topics(spark: SparkSession, landed_root: str, topics: list[str] | None = None) -> dict[str, DataFrame]:
    """Each landed topic under its declared schema, every partition, exact repeats removed once.

    The deduplicated topics are kept (memory, then disk) because the three
    outputs read them again; a lost executor recomputes its part from the
    landed files.
    """
    loaded = {}
    for topic in topics or ENGINE_TOPICS:
        loaded[topic] = dedup_rows(read_topic(spark, landed_root, topic)).persist(StorageLevel.MEMORY_AND_DISK)
    return loaded


def batch_engine_run_of(
    spark: SparkSession,
    topics: dict[str, DataFrame],
    user_id: str,
    out_dir: str,
    serving: Serving = Serving(),
    k: int = 10,
) -> DataFrame:
    """``output, n_rows`` of the three outputs for ``user_id`` (bound as a value).

    ``topics`` have no repeated rows, as :func:`load_landed_topics` leaves them.
    """
    out = out_dir.rstrip("/")
    owned, catalog = topics["user_owned_games"], topics["game_detail"]

    popular = popular_games_of(owned, catalog, k, distinct=True)
    write_jsonl(popular, f"{out}/popular_games")
    if serving.popular_games is not None:
        write_jdbc(spark.read.json(f"{out}/popular_games"), serving.popular_games)

    wanted = spark.createDataFrame([(user_id,)], "user_id string")
    friends = friend_popular_games_of(topics["user_friend_list"], owned, catalog, wanted, k, distinct=True)
    write_jsonl(friends.select("game_name", "play_time").dropDuplicates(), f"{out}/friend_games")

    mi = ModelInput(topics["user_idx"], topics["user_recently_played_games"], distinct=True)
    recs = personal_recommendations_of(mi, catalog, f"{out}/recommendations", k)
    write_jsonl(recs, f"{out}/personal_recommendation")
    if serving.personal_recommendation is not None:
        write_jdbc(spark.read.json(f"{out}/personal_recommendation"), serving.personal_recommendation)

    counts = [
        (name, spark.read.text(f"{out}/{name}").count())
        for name in ("popular_games", "friend_games", "personal_recommendation")
    ]
    return spark.createDataFrame(counts, "output string, n_rows bigint")


def release(topics: dict[str, DataFrame]) -> None:
    """Drop the kept copies of the loaded topics."""
    for df in topics.values():
        df.unpersist()


def land_records(records: DataFrame, landed_root: str, topic: str) -> None:
    """Add records to a landed topic: JSON lines in one folder per topic and partition."""
    line = F.to_json(F.struct(*records.columns), JSON_OPTIONS)
    partition = F.pmod(F.xxhash64(line), F.lit(LANDED_PARTITIONS)).cast("int")
    rows = deal_rows(records).select(line.alias("value"), partition.alias("partition"))
    rows.write.mode("append").partitionBy("partition").text(topic_path(landed_root, topic))


def land_tables(spark: SparkSession, root: str, landed_root: str) -> None:
    """Write the engine's tables as landed topics."""
    tables = Tables(spark, root)
    for topic in ENGINE_TOPICS:
        land_records(getattr(tables, topic), landed_root, topic)


def batch_engine_run(spark: SparkSession, root: str) -> DataFrame:
    """Land the tables below ``root`` as topics and run the engine for the first user with friends."""
    out = work_dir(spark, "engine")
    land_tables(spark, root, f"{out}/landed")
    user_id = default_friends_user(Tables(spark, root).user_friend_list)
    topics = load_landed_topics(spark, f"{out}/landed")
    try:
        return batch_engine_run_of(spark, topics, user_id, f"{out}/outputs")
    finally:
        release(topics)
