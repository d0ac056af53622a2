"""Forecasts of further play, and reasons for recommendations."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from playrec.operators.reasons import recommendation_reasons
from playrec.plans import forecast, recommend
from playrec.schemas import RECENT_HISTORY
from playrec.sources.tables import Tables
from tests.compare import data_dir


def test_forecasts_beat_the_overall_share(spark, tmp_path):
    history = Tables(spark, data_dir("sf0.01")).recent_history
    found = forecast.play_forecast_of(history, f"{tmp_path}/all")
    quality = spark.read.json(f"{tmp_path}/all/quality").first()
    assert quality["visits"] >= 1000 and quality["loss"] < 0.8 * quality["plain_loss"]
    rows = {(r["steamid"], r["fetched_at"]): r for r in found.collect()}
    assert len(rows) == found.count() and all(0 <= r["probability"] <= 1 for r in rows.values())

    # Without a user's later visits, the earlier ones keep their forecast.
    user = history.groupBy("steamid").count().orderBy(F.desc("count"), "steamid").first()["steamid"]
    visits = sorted(at for who, at in rows if who == user)
    cut = visits[len(visits) // 2]
    shorter = history.where((F.col("steamid") != user) | (F.col("fetched_at") <= F.lit(cut)))
    again = forecast.play_forecast_of(shorter.unionByName(shorter), f"{tmp_path}/cut").where(F.col("steamid") == user).collect()
    assert [r["fetched_at"] for r in sorted(again, key=lambda r: r["fetched_at"])] == [at for at in visits if at <= cut]
    assert all(r["probability"] == rows[user, r["fetched_at"]]["probability"] for r in again)
    assert {r["fetched_at"]: r["active_next"] for r in again}[cut] is None


def test_forecasts_without_known_outcomes(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [("a", at, 1, [(1, 5, 5)]), ("b", at, 0, []), ("c", at, -1, []), ("d", at, 1, None), ("e", at, 2, [None, (1, None, 2)])]
    found = forecast.play_forecast_of(spark.createDataFrame(rows, RECENT_HISTORY), f"{tmp_path}/few").collect()
    assert {r["steamid"]: (round(r["probability"], 6), r["active_next"]) for r in found} == {u: (0.5, None) for u in "abe"}
    assert forecast.play_forecast_of(spark.createDataFrame([], RECENT_HISTORY), f"{tmp_path}/none").count() == 0


def test_plays_are_read_from_what_the_model_was_trained_on(spark):
    reasons = recommend.recommendation_reasons(spark, data_dir("sf0.001"))
    assert not any("user_recently_played_games" in file for file in reasons.inputFiles())
    assert reasons.select("user_id", "appid").distinct().count() > 0
