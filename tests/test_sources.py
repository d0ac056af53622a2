"""Readers and sinks: landed topic folders, views with bound values and streams of any topic."""

import os
import tempfile

from pyspark.sql import functions as F

from playrec.schemas import TOPICS
from playrec.sources.sinks import register_views, write_jsonl
from playrec.sources.tables import Tables
from playrec.sources.topics import read_topic, read_topic_lines, write_records
from playrec.streaming.runner import run
from tests.compare import data_dir


def test_topic_round_trip_through_partition_folders(spark):
    root = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="topics-")
    table = Tables(spark, root).user_friend_list
    for p in range(2):
        write_records(table.where(F.pmod(F.xxhash64("steamid"), F.lit(2)) == p), f"{folder}/user_friend_list/partition={p}")
    back = read_topic(spark, folder, "user_friend_list")
    assert back.columns == TOPICS["user_friend_list"].names
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    lines = read_topic_lines(spark, folder, "user_friend_list")
    assert lines.count() == table.count()
    assert {r["partition"] for r in lines.select("partition").distinct().collect()} <= {0, 1}


def test_views_take_bound_values(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    register_views({"owned": t.user_owned_games})
    some = t.user_owned_games.where(F.col("steamid").isNotNull()).first()["steamid"]
    got = spark.sql("SELECT COUNT(*) AS n FROM owned WHERE steamid = :id", args={"id": some}).first()["n"]
    assert got == t.user_owned_games.where(F.col("steamid") == some).count()


def test_jsonl_keeps_null_fields(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-")
    df = spark.createDataFrame([("a", None)], "k string, v bigint")
    write_jsonl(df, folder)
    text = spark.read.text(folder).first()["value"]
    assert '"v":null' in text
