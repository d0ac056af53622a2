"""Why a game is recommended: what each played game adds to its rating."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, functions as F

from playrec.operators.factors import IMPLICIT, gram, recommend_for_users, whole_keys


def explain_users(rows: pd.DataFrame, yty: np.ndarray, reg: float) -> pd.DataFrame:
    """The contributions of all users in ``rows``, each user's rows being contiguous.

    Played games have rank 0; recommended ones have no weight of their own, so
    they leave the user's system of equations as it is.
    """
    keys = rows["key"].to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    user = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))
    y = np.stack(rows["features"].to_numpy()).astype(np.float64)
    confidence, n = rows["confidence"].to_numpy(), rows["n"].to_numpy(dtype=np.float64)
    systems = yty + np.add.reduceat(y[:, :, None] * y[:, None, :] * confidence[:, None, None], starts, axis=0)
    systems += reg * np.add.reduceat(n, starts)[:, None, None] * np.eye(len(yty))
    rank = rows["rank"].to_numpy()
    wanted, played = np.flatnonzero(rank > 0), np.flatnonzero(rank == 0)
    directions = np.linalg.solve(systems[user[wanted]], y[wanted][:, :, None])[:, :, 0]
    pairs = pd.DataFrame({"user": user[wanted], "w": np.arange(len(wanted))}).merge(pd.DataFrame({"user": user[played], "p": played}), on="user")
    w, p = pairs["w"].to_numpy(), pairs["p"].to_numpy()
    ids = rows["appid"].to_numpy()
    return pd.DataFrame(
        {
            "user_idx": keys[p], "rank": rank[wanted[w]], "appid": ids[wanted[w]], "played_appid": ids[p],
            "contribution": (n[p] + confidence[p]) * np.einsum("ij,ij->i", directions[w], y[p]),
        }
    )


def recommendation_reasons(model: ALSModel, plays: DataFrame, k: int = 10) -> DataFrame:
    """``user_idx, rank, appid, played_appid, contribution`` for each trained user's k best games.

    ``plays`` are the rows (``user_idx, appid, playtime_forever``, all positive)
    that the implicit ``model`` was trained on.  A user's vector solves a
    linear system whose right side is a sum over the played games, so each
    rating splits into one part for each of them; the parts add up to the
    rating.  Rows of one user and game are added up first, and one shuffle
    brings a user's played and recommended games together.
    """
    games = model.itemFactors.select(F.col("id").alias("appid"), "features")
    yty, reg = gram(games, model.rank), IMPLICIT["regParam"]
    playtime = F.col("playtime_forever").cast("float").cast("double")  # as in training
    played = plays.groupBy(F.col("user_idx").cast("int").alias("key"), F.col("appid").cast("int").alias("appid")).agg(
        F.sum(IMPLICIT["alpha"] * playtime).alias("confidence"), F.count("*").alias("n")
    )
    best = recommend_for_users(model, k).select(F.col("user_idx").alias("key"), F.posexplode("recommendations").alias("pos", "r"))
    rows = played.withColumn("rank", F.lit(0)).unionByName(
        best.select("key", F.col("r.appid").alias("appid"), F.lit(0.0).alias("confidence"), F.lit(0).cast("long").alias("n"), (F.col("pos") + 1).alias("rank"))
    )
    clustered = rows.join(games, "appid").repartition("key").sortWithinPartitions("key")

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for users in whole_keys(batches):
            yield explain_users(users, yty, reg)

    return clustered.mapInPandas(explain, "user_idx int, rank int, appid int, played_appid int, contribution double")
