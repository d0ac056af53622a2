"""Streaming jobs: landing, decoding, running leaderboard, heavy games, hourly counts
and current-state tables, each checked against a batch or brute-force result."""

import collections
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window, functions as F
from playrec.sources.tables import Tables
from playrec.streaming import current, land, leaderboard, windows
from playrec.streaming.runner import SnapshotTable
from tests.compare import assert_same, data_dir, duck, spark_rows

SCALES = ["sf0.01", "odd"]


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-")


def split_messages(root, parts):
    """A folder holding the message log of ``root`` cut into ``parts`` files."""
    table = pq.read_table(os.path.join(root, "messages.parquet"))
    folder = fresh("split")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"messages-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return folder, names


@pytest.mark.parametrize("scale", SCALES)
def test_landing_matches_sql(spark, scale):
    root = data_dir(scale)
    out = fresh("land")
    land.land_topics_of(spark, root, f"{out}/topics", f"{out}/ckpt")
    assert_same(land.landed(spark, f"{out}/topics"), duck(root), land.LAND_TOPICS_SQL)


def test_landing_survives_restart(spark):
    root = data_dir("odd")
    folder, names = split_messages(root, 4)
    hidden = fresh("hidden")
    # The last two files arrive only after the first run has stopped.
    for name in names[2:]:
        os.rename(name, os.path.join(hidden, os.path.basename(name)))
    out = fresh("land-restart")
    land.land_topics_of(spark, folder, f"{out}/topics", f"{out}/ckpt", max_files_per_trigger=1)
    first = land.landed(spark, f"{out}/topics").count()
    for name in names[2:]:
        os.rename(os.path.join(hidden, os.path.basename(name)), name)
    # A second run over the same checkpoint picks up only the new files.
    land.land_topics_of(spark, folder, f"{out}/topics", f"{out}/ckpt", max_files_per_trigger=1)
    assert first > 0
    assert_same(land.landed(spark, f"{out}/topics"), duck(root), land.LAND_TOPICS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_counts_match_sql(spark, scale):
    root = data_dir(scale)
    got = windows.hourly_message_counts_of(spark, root, fresh("hourly"))
    assert_same(got, duck(root), windows.HOURLY_MESSAGE_COUNTS_SQL)


def test_hourly_counts_final_windows_only_close_behind_watermark(spark):
    root = data_dir("sf0.01")
    out = fresh("hourly-final")
    windows.hourly_message_counts_of(spark, root, out, late_by="1 hour")
    final = spark.read.schema(windows.HOURLY).parquet(f"{out}/final")
    newest = spark.read.parquet(os.path.join(root, "messages.parquet")).agg(F.max("timestamp")).first()[0]
    assert final.where(F.col("window_start") > F.lit(newest)).count() == 0
    assert final.count() > 0


def test_streaming_board_ignores_resent_messages(spark):
    root = data_dir("odd")
    folder, _ = split_messages(root, 2)
    # The same messages again under new offsets, as an at-least-once producer re-sends them.
    table = pq.read_table(os.path.join(root, "messages.parquet"))
    offsets = table.column("offset").to_pylist()
    shifted = table.set_column(table.schema.get_field_index("offset"), "offset", [[o + 10**9 for o in offsets]])
    pq.write_table(shifted, os.path.join(folder, "messages-resent.parquet"))
    catalog = Tables(spark, root).game_detail
    once = leaderboard.streaming_popular_games_of(spark, root, catalog, fresh("board-once"))
    twice = leaderboard.streaming_popular_games_of(spark, folder, catalog, fresh("board-twice"))
    assert spark_rows(once) == spark_rows(twice)


def newest_by_window(df, key):
    w = Window.partitionBy(key).orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset"))
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


@pytest.mark.parametrize("scale", SCALES)
def test_current_catalog_keeps_newest_message(spark, scale):
    root = data_dir(scale)
    got = current.current_catalog_of(spark, root, fresh("catalog"))
    rows = pq.read_table(os.path.join(root, "messages.parquet")).to_pylist()
    newest = {}
    for m in rows:
        if m["topic"] != "game_detail" or m["value"] is None:
            continue
        try:
            text = m["value"].decode("utf-8")
            obj = json.loads(text)
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("steam_appid"), int) or isinstance(obj.get("steam_appid"), bool):
            continue
        version = (m["timestamp"], m["partition"], m["offset"])
        appid = obj["steam_appid"]
        if appid not in newest or version > newest[appid][0]:
            name = obj.get("name") if isinstance(obj.get("name"), str) else None
            image = obj.get("header_image") if isinstance(obj.get("header_image"), str) else None
            newest[appid] = (version, name, image, text)
    want = {a: (v[1], v[2], v[3]) for a, v in newest.items()}
    have = {r["steam_appid"]: (r["name"], r["header_image"], r["payload"]) for r in got.collect()}
    assert have == want



def test_snapshot_table_survives_a_stop_mid_batch(spark):
    table = SnapshotTable(spark, fresh("snap"))
    assert table.read() is None
    for batch in range(3):
        table.replace(spark.createDataFrame([(batch, "v")], "n long, s string"), batch)
    # A stop after batch 3 wrote its rows but before it committed them.
    spark.createDataFrame([(3, "partial")], "n long, s string").withColumn("_batch", F.lit(3).cast("long")).write.mode(
        "overwrite"
    ).parquet(f"{table.path}/slot=1")
    assert table.committed() == 2
    assert [tuple(r) for r in table.read().collect()] == [(2, "v")]
    # The replayed batch builds on the state committed before it.
    assert [tuple(r) for r in table.read(before=3).collect()] == [(2, "v")]
    table.replace(spark.createDataFrame([(3, "v")], "n long, s string"), 3)
    assert [tuple(r) for r in table.read().collect()] == [(3, "v")]
    assert table.committed(before=3) == 2
