"""From a finished crawl to fresh serving tables in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playrec.operators.aggregate import playtime_by_game
from playrec.operators.dedup import dedup_rows
from playrec.operators.joins import label_popular
from playrec.operators.ranking import top_games
from playrec.operators.skew import stored_evenly
from playrec.plans.engine import Serving, land_records, load_landed_topics, release
from playrec.plans.ingest import USER_TOPICS, ingest_catalog_of, ingest_users_of
from playrec.plans.interactions import ModelInput
from playrec.plans.recommend import personal_recommendations_of
from playrec.schemas import TOPICS, message_record_schema
from playrec.session import work_dir
from playrec.sources.sinks import write_jdbc, write_jsonl
from playrec.sources.tables import Tables
from playrec.sources.topics import FileTransport, Transport


def stored_records(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The records of ``topic`` that ingestion wrote to ``path``, in the columns of the topic's table."""
    parsed = spark.read.text(path).select(F.from_json("value", message_record_schema(topic)).alias("r"), F.col("value").alias("payload"))
    return parsed.select("r.*", "payload").select(*TOPICS[topic].names)


def compared_popular_games(owned: DataFrame, catalog: DataFrame, before: DataFrame, k: int = 10) -> DataFrame:
    """The global leaderboard over ``owned``, each game with its total in the libraries of ``before`` (``previous``).

    Neither table of libraries has repeated rows.  A game that ``before`` lacks has a NULL there.
    """
    top = top_games(playtime_by_game(owned).select(F.col("appid").alias("game_id"), "play_time"), k, game="game_id")
    old = playtime_by_game(before).select(F.col("appid").alias("old_id"), F.col("play_time").alias("previous"))
    # At most k rows are broadcast.
    compared = old.join(F.broadcast(top), F.col("old_id").eqNullSafe(F.col("game_id")), "right").drop("old_id")
    return label_popular(compared, catalog, also=["previous"])


def refresh_after_crawl_of(
    responses: DataFrame,
    landed_root: str,
    before: DataFrame,
    transport: Transport,
    out_dir: str,
    serving: Serving = Serving(),
    k: int = 10,
) -> DataFrame:
    """Publish what ``responses`` hold, land it beside the topics in ``landed_root`` and refresh what is served.

    Returns the new leaderboard with each game's total in the libraries of
    ``before``.  Below ``out_dir`` lie the crawl's records, the leaderboard, the
    ranked and the named recommendations and the store requests that are
    still pending.  Landed repeats are removed on loading, so running again
    with the same responses changes nothing.
    """
    spark, out = responses.sparkSession, out_dir.rstrip("/")
    responses = stored_evenly(responses, "responses")
    ingest_users_of(responses, transport, f"{out}/records")
    catalog = ingest_catalog_of(responses, transport, f"{out}/records/game_detail", f"{out}/pending")
    for topic in USER_TOPICS:
        land_records(stored_records(spark, f"{out}/records/{topic}", topic), landed_root, topic)
    land_records(catalog, landed_root, "game_detail")

    topics = load_landed_topics(spark, landed_root)
    try:
        popular = compared_popular_games(topics["user_owned_games"], topics["game_detail"], dedup_rows(before), k)
        popular.write.parquet(f"{out}/popular_games")
        popular = spark.read.parquet(f"{out}/popular_games")
        if serving.popular_games is not None:
            write_jdbc(popular.drop("previous").distinct(), serving.popular_games)
        mi = ModelInput(topics["user_idx"], topics["user_recently_played_games"], distinct=True)
        named = personal_recommendations_of(mi, topics["game_detail"], f"{out}/recommendations", k, serving.personal_recommendation)
        write_jsonl(named, f"{out}/personal_recommendation")
    finally:
        release(topics)
    return popular


def refresh_after_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Add the captured crawl to the stored topics and refresh the leaderboard and everyone's recommendations."""
    out, tables = work_dir(spark, "refresh"), Tables(spark, root)
    for topic in TOPICS:
        land_records(getattr(tables, topic), f"{out}/landed", topic)
    return refresh_after_crawl_of(tables.responses, f"{out}/landed", tables.user_owned_games, FileTransport(f"{out}/topics"), out)
