"""Streams that follow users' newest records, against the same results computed at once."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playrec.plans.interactions import ModelInput
from playrec.plans.leaderboards import popular_games_of
from playrec.plans.recommend import implicit_model
from playrec.sources.tables import Tables
from playrec.streaming import current, live
from tests.compare import data_dir, norm, spark_rows


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-")


def arrive(folder, table, name):
    """A new file of messages appears in the folder."""
    pq.write_table(table, os.path.join(folder, f"messages-{name}.parquet"))


def shuffled_parts(root, parts, seed):
    """The message log in a random order, in parts, with some messages twice."""
    table = pq.read_table(os.path.join(root, "messages.parquet"))
    order = np.random.default_rng(seed).permutation(table.num_rows)
    return [table.take(pa.array(np.r_[part, order[:20]])) for part in np.array_split(order, parts)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_board_equals_one_of_the_current_libraries(spark, scale):
    root = data_dir(scale)
    catalog = Tables(spark, root).game_detail
    libraries = current.current_user_libraries_of(spark, root, fresh("libraries")).drop("updated_at")
    want = spark_rows(popular_games_of(libraries, catalog))
    folder, out = fresh("parts"), fresh("board")
    for k, part in enumerate(shuffled_parts(root, 3, 5)):
        arrive(folder, part, k)
        got = live.live_popular_games_of(spark, folder, catalog, out)  # stops and goes on
    assert spark_rows(got) == want


MESSAGES = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("value", pa.binary()), ("timestamp", pa.timestamp("us", "UTC"))])


def made_up_messages(topic, *records):
    """Messages with (minute, record), made up for the test."""
    start = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    rows = [
        {"topic": topic, "partition": 0, "offset": 1000 * minute + k, "value": json.dumps(record).encode(), "timestamp": start + dt.timedelta(minutes=minute)}
        for k, (minute, record) in enumerate(records)
    ]
    return pa.Table.from_pylist(rows, MESSAGES)


def library(user, *games):
    return {"steamid": user, "game_count": len(games), "games": [{"appid": a, "playtime_forever": p} for a, p in games]}


def test_a_newer_library_takes_back_the_older_one(spark):
    catalog = spark.createDataFrame([(1, "one", None, "{}"), (2, "two", None, "{}")], Tables(spark, data_dir("sf0.001")).game_detail.schema)
    folder, out = fresh("parts"), fresh("board")
    board = lambda: [(r["name"], r["ranks"]) for r in live.live_popular_games_of(spark, folder, catalog, out).collect()]
    arrive(folder, made_up_messages("user_owned_games", (5, library("a", (1, 100), (2, 10))), (5, library("b", (2, 5), (2, None)))), "first")
    assert board() == [("one", 100), ("two", 15)]
    arrive(folder, made_up_messages("user_owned_games", (3, library("a", (1, 999))), (9, library("b"))), "late and empty")
    assert board() == [("one", 100), ("two", 10)]
    arrive(folder, made_up_messages("user_owned_games", (9, library("a", (2, None))), (9, {"steamid": 7})), "smaller")
    assert board() == [("two", None)]


@pytest.fixture(scope="module")
def model(spark):
    return implicit_model(ModelInput.of(spark, data_dir("sf0.01")))


def plain_recommendations(rows, model, k=10):
    """Each user's best games by the normal equation, one user after the other."""
    factors = {r["id"]: np.array(r["features"], float) for r in model.itemFactors.collect()}
    ids = np.array(sorted(factors))
    y = np.stack([factors[i] for i in ids])
    found = {}
    for row in rows:
        plays = {}
        for game in row["games"] or []:
            if game["appid"] in factors and (game["playtime_forever"] or 0) > 0:
                plays[game["appid"]] = max(plays.get(game["appid"], 0), game["playtime_forever"])
        if plays:
            own, r = np.stack([factors[a] for a in plays]), np.array(list(plays.values()), float)
            a = y.T @ y + own.T @ (own * (0.01 * r)[:, None]) + 0.01 * len(r) * np.eye(y.shape[1])
            scores = y @ np.linalg.solve(a, own.T @ (1 + 0.01 * r))
            found[row["steamid"]] = row["timestamp"], np.sort(scores)[::-1][:k], dict(zip(ids.tolist(), scores))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommendations_follow_the_newest_plays(spark, model, scale):
    root = data_dir(scale)
    records = live.decode_topic(Tables(spark, root).messages, "user_recently_played_games").where("record.steamid IS NOT NULL")
    newest = records.groupBy("record.steamid").agg(F.max_by(F.struct("timestamp", "record.games"), F.struct("timestamp", "partition", "offset")).alias("r"))
    want = plain_recommendations(newest.select("steamid", "r.*").collect(), model)
    folder, out = fresh("parts"), fresh("recommendations")
    for k, part in enumerate(shuffled_parts(root, 2, 6)):
        arrive(folder, part, k)
        got = live.live_recommendations_of(spark, folder, model, out).collect()
    assert len(got) == len(want) == len({r["user_id"] for r in got})
    for row in got:
        updated, best, scores = want[row["user_id"]]
        assert norm(row["updated_at"]) == norm(updated)
        ratings = [r["rating"] for r in row["recommendations"]]
        np.testing.assert_allclose(ratings, best, rtol=1e-3, atol=1e-4)
        np.testing.assert_allclose(ratings, [scores[r["appid"]] for r in row["recommendations"]], rtol=1e-3, atol=1e-4)
        assert len({r["appid"] for r in row["recommendations"]}) == len(ratings)


def test_a_user_without_plays_disappears(spark, model):
    games = [r["id"] for r in model.itemFactors.limit(2).collect()]
    recent = lambda user, *plays: {"steamid": user, "total_count": len(plays), "games": [{"appid": a, "playtime_forever": p} for a, p in plays]}
    folder, out, topic = fresh("parts"), fresh("recommendations"), "user_recently_played_games"
    users = lambda: sorted(r["user_id"] for r in live.live_recommendations_of(spark, folder, model, out).collect())
    arrive(folder, made_up_messages(topic, (1, recent("a", (games[0], 5))), (1, recent("b", (games[1], 5))), (1, recent("c", (-5, 5)))), "first")
    assert users() == ["a", "b"]
    arrive(folder, made_up_messages(topic, (2, recent("a")), (0, recent("b"))), "second")
    assert users() == ["b"]
    assert users() == ["b"]  # a restart without new messages
    arrive(folder, made_up_messages(topic, (3, recent("a", (games[1], 1))), (3, recent("b", (games[1], 0)))), "third")
    assert users() == ["a"]
