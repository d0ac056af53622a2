"""Games that belong together and players who do."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, functions as F

from playrec.operators.unnest import flatten_games
from playrec.plans.social import reciprocal_friendships
from playrec.session import work_dir
from playrec.sources.tables import Tables


def games_owned_together_of(owned: DataFrame, min_share: float = 0.02, min_users: int = 20) -> DataFrame:
    """``appids, then_appid, users, confidence, lift`` for each game of each set that many users own whole.

    A set counts if at least ``min_share`` of all owners and ``min_users`` of
    them own all its games.  Sets are found by a pattern tree, which leaves out
    games that too few own, so a very large library adds only its common games.
    """
    spark = owned.sparkSession
    folder = work_dir(spark, "owned-together")
    pairs = flatten_games(owned, ["steamid"]).where("steamid IS NOT NULL AND appid IS NOT NULL").select("steamid", "appid").distinct()
    pairs.groupBy("steamid").agg(F.collect_list("appid").alias("items")).write.parquet(f"{folder}/libraries")
    libraries = spark.read.parquet(f"{folder}/libraries")
    users = libraries.count()
    if not users:
        return spark.createDataFrame([], "appids array<bigint>, then_appid bigint, users bigint, confidence double, lift double")
    # The tree's own threshold is a share; half a user less keeps it from rounding up.
    share = max(min_share, min_users / users) - 0.5 / users
    sets = FPGrowth(minSupport=min(1.0, max(0.0, share))).fit(libraries).freqItemsets
    sets = sets.select(F.sort_array("items").alias("items"), F.col("freq").alias("users")).where((F.col("users") >= min_users) & (F.col("users") / users >= min_share))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    rules = sets.where("size(items) > 1").select("items", "users", F.explode("items").alias("then_appid"))
    rules = rules.select(F.array_remove("items", F.col("then_appid")).alias("appids"), "then_appid", "users")
    rules = rules.join(sets.select(F.col("items").alias("appids"), F.col("users").alias("owners")), "appids")
    rules = rules.join(sets.where("size(items) = 1").select(F.col("items")[0].alias("then_appid"), F.col("users").alias("then_owners")), "then_appid")
    confidence = F.col("users") / F.col("owners")
    return rules.select("appids", "then_appid", "users", confidence.alias("confidence"), (confidence / (F.col("then_owners") / users)).alias("lift"))


def games_owned_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of games that many users own together, and which further game their owners tend to have."""
    return games_owned_together_of(Tables(spark, root).user_owned_games)


def player_communities_of(friends: DataFrame, rounds: int = 20) -> DataFrame:
    """``user_id, community_id, members`` from mutual friends (``user_id, friend_id``, each pair both ways and once).

    Everyone starts with their own id as label.  In each round all take the
    most frequent label among their friends and themselves, ties by the smallest.  Rounds end
    when no label changes, at the latest after ``rounds``.  Each one is written to the shared
    checkpoint folder and counts labels before they are shuffled to the user, so
    a user with very many friends is no burden to one task.
    """
    spark = friends.sparkSession
    folder = work_dir(spark, "communities")
    friends.union(friends.select("user_id", "user_id").distinct()).write.parquet(f"{folder}/friends")
    friends = spark.read.parquet(f"{folder}/friends")
    friends.select("user_id", F.col("user_id").alias("label")).distinct().write.parquet(f"{folder}/0")
    labels = spark.read.parquet(f"{folder}/0")
    for n in range(1, rounds + 1):
        heard = friends.join(labels.select(F.col("user_id").alias("friend_id"), "label"), "friend_id").groupBy("user_id", "label").count()
        best = heard.groupBy("user_id").agg(F.min(F.struct(-F.col("count"), "label")).alias("best"))
        best.select("user_id", "best.label").write.parquet(f"{folder}/{n}")
        before, labels = labels, spark.read.parquet(f"{folder}/{n}")
        if labels.join(before.withColumnRenamed("label", "old"), "user_id").where("label <> old").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("members"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("community_id"), "members")


def player_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of players who are mostly friends with each other."""
    pairs = reciprocal_friendships(spark, root)
    a, b = pairs.columns[:2]
    both = pairs.select(F.col(a).alias("user_id"), F.col(b).alias("friend_id"))
    return player_communities_of(both.union(both.select("friend_id", "user_id")).distinct())
