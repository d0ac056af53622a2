"""Joins of leaderboards, users and recommendations to ids and the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from playrec.operators.dedup import dedup_by_key, nulls_last


def catalog_labels(catalog: DataFrame) -> DataFrame:
    """The three catalog columns every label join needs."""
    return catalog.select("steam_appid", "name", "header_image")


def label_popular(top: DataFrame, catalog: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Left join of the top games (``game_id, play_time``) to the catalog.

    ``top`` holds at most k rows, so its ids are broadcast to cut the catalog
    down in a semi join before the outer join; then exact repeat result rows
    are removed.  An unknown game
    keeps its place with NULL name, id and image.  Columns of ``top`` named in
    ``also`` are kept.
    """
    kept = F.broadcast(top.select(F.col("game_id").alias("steam_appid")))
    labels = catalog_labels(catalog).join(kept, "steam_appid", "left_semi")
    joined = top.join(labels, top.game_id == labels.steam_appid, "left")
    return joined.select(
        "name", F.col("play_time").alias("ranks"), "steam_appid", "header_image", *also
    ).dropDuplicates()


def label_friend_games(top: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join of per-user top games to catalog names, distinct rows.

    Unknown games vanish after taking a place; games sharing a name and a
    total merge into one row.
    """
    names = catalog.select("steam_appid", F.col("name").alias("game_name"))
    joined = top.join(names, top.appid == names.steam_appid, "inner")
    return joined.select("user_id", "game_name", "play_time").dropDuplicates()


def users_with_recent(users: DataFrame, recent: DataFrame) -> DataFrame:
    """Users with at least one recently-played record, each once."""
    return users.join(recent.select(F.col("steamid").alias("user_id")), "user_id", "left_semi").select(*users.columns)


def attach_user_index(recent: DataFrame, index: DataFrame) -> DataFrame:
    """Swap each record's external steamid for the model's integer index."""
    joined = recent.join(index, recent.steamid == index.user_id, "inner")
    return joined.select("user_idx", "total_count", "games")


def label_recommendations(ranked: DataFrame, index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach user ids and catalog details; one row per ``(user_id, name)``.

    ``ranked`` holds ``user_idx, game_id, ranks``.  The kept row per user and
    name has the smallest ``(ranks, steam_appid, header_image)``, NULLs last;
    ranks keep their gaps.
    """
    labels = catalog_labels(catalog).dropDuplicates()
    rows = (
        ranked.join(index, "user_idx", "inner")
        .join(labels, ranked.game_id == labels.steam_appid, "inner")
        .select("user_id", "ranks", "name", "header_image", "steam_appid")
    )
    return dedup_by_key(
        rows, ["user_id", "name"], [nulls_last("ranks"), nulls_last("steam_appid"), nulls_last("header_image")]
    )
