"""Results that follow each user's newest record while a topic streams in.

A topic holds many records of a user, and some arrive late or twice.  The
query's state keeps each user's newest one.  A micro-batch passes on only users
whose record was replaced, with the old and the new one, so what the old
record added can be taken back.  The state lies in the query's checkpoint, so a restart
goes on where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playrec.operators import factors as M
from playrec.plans.interactions import ModelInput
from playrec.plans.recommend import implicit_model
from playrec.session import work_dir
from playrec.sources.tables import Tables
from playrec.sources.topics import KafkaTransport, message_stream
from playrec.streaming.decode import decode_topic
from playrec.streaming.leaderboard import board_order, leaderboard
from playrec.streaming.runner import SnapshotTable, run

GAMES = "array<struct<appid:bigint,playtime_forever:bigint>>"
VERSION = "at long, partition long, offset long"


def _newest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    old = state.get if state.exists else None
    best = old
    for batch in batches:
        for row in batch[["at", "partition", "offset", "games"]].itertuples(index=False, name=None):
            if best is None or row[:3] > tuple(best[:3]):
                best = row
    if best is not old:
        state.update(tuple(best))
        yield pd.DataFrame({"steamid": [key[0]], "at": [best[0]], "games": [best[3]], "old_games": [old[3] if old else None]})


def replaced_records(messages: DataFrame, topic: str) -> DataFrame:
    """``steamid, updated_at, games, old_games`` whenever a user's newest record in the stream changes.

    The newest record has the largest (timestamp, partition, offset).  Both
    lists hold ``appid`` and ``playtime_forever``; ``old_games`` is null at a
    user's first record.  Messages without a steamid are skipped.
    """
    records = decode_topic(messages, topic).where("record.steamid IS NOT NULL")
    # A list is kept as text, which passes through Python without a change of types.
    games = F.transform("record.games", lambda g: F.struct(g["appid"].alias("appid"), g["playtime_forever"].alias("playtime_forever")))
    rows = records.select(
        "record.steamid", F.unix_micros("timestamp").alias("at"), F.col("partition").cast("long"), "offset", F.coalesce(F.to_json(games), F.lit("[]")).alias("games")
    )
    changed = rows.groupBy("steamid").applyInPandasWithState(
        _newest, "steamid string, at long, games string, old_games string", f"{VERSION}, games string", "append", GroupStateTimeout.NoTimeout
    )
    games, old = F.from_json("games", GAMES), F.from_json("old_games", GAMES)
    return changed.select("steamid", F.timestamp_micros("at").alias("updated_at"), games.alias("games"), old.alias("old_games"))


def follow(
    stream: DataFrame, merge: Callable[[DataFrame, int], None], out_dir: str, until_caught_up: bool
) -> StreamingQuery:
    """Give each micro-batch of ``stream`` to ``merge``, with progress kept under ``out_dir``."""

    def once(batch_df: DataFrame, batch: int) -> None:
        batch_df.persist()  # so that the state is read and updated once
        try:
            merge(batch_df, batch)
        finally:
            batch_df.unpersist()

    return run(stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(once), until_caught_up)


# ------------------------------------------------------------------ the leaderboard of current libraries


def total_changes(changed: DataFrame) -> DataFrame:
    """``appid, minutes, entries, known``: what replaced libraries add to each game's totals, or take away.

    ``entries`` counts the game's places in libraries and ``known`` those with a playtime.
    """
    signed = changed.select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), "games"), F.struct(F.lit(-1).alias("sign"), F.col("old_games").alias("games")))).alias("side"))
    each = signed.select("side.sign", F.explode("side.games").alias("game"))
    known = F.col("game.playtime_forever").isNotNull().cast("long")
    return each.groupBy("game.appid").agg(
        F.sum(F.col("sign") * F.coalesce("game.playtime_forever", F.lit(0))).alias("minutes"), F.sum("sign").alias("entries"), F.sum(F.col("sign") * known).alias("known")
    )


def live_popular_games_of(
    spark: SparkSession, source: KafkaTransport | str, catalog: DataFrame, out_dir: str, k: int = 10, until_caught_up: bool = True
) -> DataFrame | StreamingQuery:
    """The global leaderboard over every user's current library, kept under ``out_dir``.

    Totals have one row per game.  A newer library of a user takes back what
    the older one added, so the order of messages does not matter.  A run that keeps going returns its query.
    """
    totals = SnapshotTable(spark, f"{out_dir}/totals")

    def merge(changed: DataFrame, batch: int) -> None:
        changes, before = total_changes(changed), totals.read(before=batch)
        both = changes if before is None else before.unionByName(changes)
        summed = both.groupBy("appid").agg(*[F.sum(c).alias(c) for c in ("minutes", "entries", "known")])
        totals.replace(summed.where("entries > 0"), batch)

    query = follow(replaced_records(message_stream(spark, source, ["user_owned_games"]), "user_owned_games"), merge, out_dir, until_caught_up)
    if not until_caught_up:
        return query
    now = totals.read()
    if now is None:
        now = spark.createDataFrame([], "appid bigint, minutes bigint, entries bigint, known bigint")
    return leaderboard(now.select("appid", F.when(F.col("known") > 0, F.col("minutes")).alias("play_time")), catalog, k).orderBy(board_order())


def live_popular_games(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten games with the most playtime in users' current libraries, from the library stream."""
    return live_popular_games_of(spark, root, Tables(spark, root).game_detail, work_dir(spark, "live-board"), k)


# ------------------------------------------------------------------ recommendations that follow new plays


def recommendations_for(changed: DataFrame, model: ALSModel, k: int) -> DataFrame:
    """``user_id, updated_at, recommendations`` for users with a played game that the model knows."""
    plays = changed.select(F.col("steamid").alias("user_id"), F.explode("games").alias("game")).select("user_id", "game.*")
    plays = plays.where("appid IS NOT NULL AND playtime_forever > 0").groupBy("user_id", "appid").agg(F.max("playtime_forever").alias("playtime_forever"))
    games = model.itemFactors.select(F.col("id").alias("appid"), "features")
    vectors = M.fold_in(plays, games, model.rank, M.IMPLICIT["regParam"], implicit=True, alpha=M.IMPLICIT["alpha"])
    found = M.recommend_from_vectors(vectors, model, k)
    return found.join(changed.select(F.col("steamid").alias("user_id"), "updated_at"), "user_id").select("user_id", "updated_at", "recommendations")


def live_recommendations_of(
    spark: SparkSession, source: KafkaTransport | str, model: ALSModel, out_dir: str, k: int = 10, until_caught_up: bool = True
) -> DataFrame | StreamingQuery:
    """Each user's ``k`` best games by their newest record of recent plays, kept under ``out_dir``.

    Only users with a new record are scored again.  Their rows in the table are
    replaced, or removed if the record has no play of a game with factors.  A
    run that keeps going returns its query.
    """
    table = SnapshotTable(spark, f"{out_dir}/recommendations")

    def merge(changed: DataFrame, batch: int) -> None:
        fresh, before = recommendations_for(changed, model, k), table.read(before=batch)
        if before is not None:
            fresh = fresh.unionByName(before.join(changed.select(F.col("steamid").alias("user_id")), "user_id", "left_anti"))
        table.replace(fresh, batch)

    topic = "user_recently_played_games"
    query = follow(replaced_records(message_stream(spark, source, [topic]), topic), merge, out_dir, until_caught_up)
    if not until_caught_up:
        return query
    now = table.read()
    return now if now is not None else spark.createDataFrame([], "user_id string, updated_at timestamp, recommendations array<struct<appid:int,rating:float>>")


def live_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Recommendations that follow the stream of recent plays, by the implicit model of the stored ones."""
    return live_recommendations_of(spark, root, implicit_model(ModelInput.of(spark, root)), work_dir(spark, "live-recommendations"), k)
