"""Playtime totals over libraries and friends' libraries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from playrec.operators.skew import salted_join, tasks_for
from playrec.operators.unnest import flatten_games
from playrec.session import work_dir

#: Friend links whose libraries one task unpacks and sums, about.
LINKS_PER_TASK = 50_000
#: Games of friends' libraries that one task joins to links, or unpacks and sums, about.
GAMES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Taste:
    """Vectors whose dot product scores a game for a user.

    ``users`` has ``user_id`` and ``features``, ``games`` has ``appid`` and ``features``, each of ``rank`` numbers.
    """

    users: DataFrame
    games: DataFrame
    rank: int


def dot(a: Column, b: Column, rank: int) -> Column:
    """The dot product of the first ``rank`` numbers of two arrays, in double precision."""
    return sum((a[i].cast("double") * b[i].cast("double") for i in range(rank)), F.lit(0.0))


def playtime_by_game(owned: DataFrame) -> DataFrame:
    """``appid, play_time, owners`` over every element of every library row.

    ``play_time`` sums ``playtime_forever`` ignoring NULLs (NULL when all are
    NULL); ``owners`` counts distinct non-NULL steamids.  A NULL appid forms
    its own row.  Partial aggregation runs map-side, so the game found in
    half of all libraries costs one row per task before the shuffle.
    """
    plays = flatten_games(owned, ["steamid"])
    return plays.groupBy("appid").agg(
        F.sum("playtime_forever").alias("play_time"),
        F.countDistinct("steamid").alias("owners"),
    )


def library_totals(owned: DataFrame) -> DataFrame:
    """``steamid, appid, play_time``: each user's playtime per game over snapshots."""
    return (
        flatten_games(owned, ["steamid"])
        .groupBy("steamid", "appid")
        .agg(F.sum("playtime_forever").alias("play_time"))
    )


def playtime_by_friends(
    edges: DataFrame,
    owned: DataFrame,
    heavy_from: DataFrame | None = None,
    part_rows: int = 100_000,
    taste: Taste | None = None,
) -> DataFrame:
    """``user_id, appid, play_time, friend_count`` over friends' libraries.

    Each edge reaches every library row of its friend, so a friend listed
    twice counts twice and two snapshots of a friend both add.  Edges and
    libraries are first reduced to ``(user, friend, multiplicity)`` and
    ``(friend, appid, total)``; the join then runs once per distinct pair and
    the multiplicity scales the friend's total.  Friends that many users list
    are spread over several tasks, each with about ``part_rows`` of their links,
    or fewer if their library is large.
    They are counted on ``heavy_from``, a
    ``friend_id`` column whose per-friend counts are at least the number of
    users listing that friend (the raw unnested lists, say), so the aggregated
    links are not computed twice; without it they are counted on the links.

    A library travels along a link as one row, and is unpacked where all of a
    user's friends have come together.  The result is dealt by user, so further
    steps for each user need no shuffle.

    With ``taste``, only users and games with vectors take part, and ``score`` is
    added.  Games are scored where libraries meet links, so no vectors travel on.
    """
    links = (
        edges.where(F.col("friend_id").isNotNull())
        .groupBy("user_id", "friend_id")
        .agg(F.count(F.lit(1)).alias("mult"))
    )
    libraries = library_totals(owned.where(F.col("steamid").isNotNull())).withColumnRenamed("steamid", "friend_id")
    game = ["appid", "play_time"]
    if taste is not None:
        links = links.join(taste.users.select("user_id", F.col("features").alias("uf")), "user_id")
        libraries = salted_join(libraries, taste.games.select("appid", F.col("features").alias("gf")), ["appid"], spread_by=["friend_id"])
        game.append("gf")
    libraries = libraries.groupBy("friend_id").agg(F.collect_list(F.struct(*game)).alias("games"))
    spark, folder = edges.sparkSession, work_dir(edges.sparkSession, "friend-libraries")
    libraries.write.parquet(f"{folder}/libraries")
    libraries = spark.read.parquet(f"{folder}/libraries")
    # Each link brings a whole library, so the work grows with both.
    listed = (links if heavy_from is None else heavy_from).groupBy("friend_id").agg(F.count("*").alias("links"))
    brought = listed.join(libraries.select("friend_id", F.size("games").alias("size")), "friend_id").selectExpr("friend_id", "links", "links * size AS games")
    brought.write.parquet(f"{folder}/brought")
    brought = spark.read.parquet(f"{folder}/brought")
    parts = F.ceil(F.greatest(F.col("links") / part_rows, F.col("games") / GAMES_PER_TASK)).cast("int")
    heavy = brought.select("friend_id", parts.alias("parts")).where("parts > 1")
    unpacking = tasks_for(spark, brought.agg(F.sum("games")).first()[0], GAMES_PER_TASK)
    joined = salted_join(links, libraries, ["friend_id"], "inner", spread_by=["user_id"], heavy=heavy, tasks=unpacking)
    tasks = max(unpacking, tasks_for(spark, (edges if heavy_from is None else heavy_from).count(), LINKS_PER_TASK))
    if taste is None:
        dealt = joined.select("user_id", "mult", "games").repartition(tasks, "user_id")
        plays = dealt.select("user_id", "mult", F.explode("games").alias("g")).select("user_id", "mult", "g.*")
    else:
        plays = joined.select("user_id", "mult", "uf", F.explode("games").alias("g"))
        score = dot(F.col("uf"), F.col("g.gf"), taste.rank).alias("score")
        plays = plays.select("user_id", "mult", "g.appid", "g.play_time", score).repartition(tasks, "user_id")
    return plays.groupBy("user_id", "appid").agg(
        F.sum(F.col("mult") * F.col("play_time")).alias("play_time"),
        F.sum("mult").alias("friend_count"),
        *([] if taste is None else [F.max("score").alias("score")]),
    )
