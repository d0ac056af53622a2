"""Generators and filters over the nested topic records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F


def flatten_games(df: DataFrame, keep: Iterable[str] = ("steamid",)) -> DataFrame:
    """One row per element of ``games``: ``*keep, appid, playtime_forever``.

    Empty and NULL arrays give no rows; repeated input rows give repeated
    output rows.
    """
    keep = list(keep)
    return df.select(*keep, F.explode("games").alias("g")).select(
        *keep, F.col("g.appid").alias("appid"), F.col("g.playtime_forever").alias("playtime_forever")
    )


def friend_edges(friend_list: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Directed ``(user_id, friend_id)`` edges, repeats kept.

    ``users`` is an optional one-column DataFrame of ``user_id``; only their
    lists are unnested.  A semi join keeps the choice a value, never SQL text.
    """
    rows = friend_list
    if users is not None:
        rows = rows.join(users.select(F.col("user_id").alias("steamid")).distinct(), "steamid", "left_semi")
    return rows.select(F.col("steamid").alias("user_id"), F.explode("friends").alias("f")).select(
        "user_id", F.col("f.steamid").alias("friend_id")
    )


def valid_recent(recent: DataFrame) -> DataFrame:
    """Recently-played records whose count is not zero; NULL counts drop, -1 stays."""
    return recent.where(F.col("total_count") != 0)


def interactions(indexed_recent: DataFrame) -> DataFrame:
    """``(user_idx, appid, playtime_forever)`` triples, zero and NULL kept.

    The weight is the lifetime playtime of each recent game, not its
    two-week figure.
    """
    return indexed_recent.select("user_idx", F.explode("games").alias("g")).select(
        "user_idx", F.col("g.appid").alias("appid"), F.col("g.playtime_forever").alias("playtime_forever")
    )


def positive_interactions(triples: DataFrame) -> DataFrame:
    """Triples with playtime above zero, the implicit model's input."""
    return triples.where(F.col("playtime_forever") > 0)
