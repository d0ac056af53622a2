"""Salted joins and friends' totals when one key holds a third of the rows."""

from collections import Counter

from pyspark.sql import functions as F

from playrec.operators import aggregate
from playrec.operators.aggregate import playtime_by_friends
from playrec.operators.skew import heavy_keys, salted_join, stored_evenly
from playrec.plans.engine import land_records

FRIEND_LISTS = "steamid string, friends array<struct<steamid: string, relationship: string, friend_since: long>>"


def _skewed_links(spark):
    # One friend ("hot") is listed by a third of the users; the rest are spread thin.
    rows = [(f"u{i}", "hot" if i % 3 == 0 else f"f{i % 7}") for i in range(300)]
    rows += [("u1", "hot"), ("u1", "hot"), ("u2", None)]
    return spark.createDataFrame(rows, "user_id string, friend_id string")


def _libraries(spark):
    rows = [("hot", 10, 5), ("hot", 11, None), ("f1", 10, 7), ("f3", 12, 0), ("nobody", 10, 9), (None, 13, 1)]
    return spark.createDataFrame(rows, "friend_id string, appid int, play_time long")


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_heavy_keys_get_parts_by_their_rows(spark):
    links = _skewed_links(spark)
    found = {r["friend_id"]: r["parts"] for r in heavy_keys(links, ["friend_id"], part_rows=25).collect()}
    assert found["hot"] == 5 and {parts for friend, parts in found.items() if friend != "hot"} == {2}
    assert heavy_keys(links, ["friend_id"], part_rows=10_000).count() == 0


def test_salted_join_equals_plain_join(spark):
    links, libs = _skewed_links(spark), _libraries(spark)
    cols = ["user_id", "friend_id", "appid", "play_time"]
    for how in ("inner", "left"):
        plain = links.join(libs, ["friend_id"], how).select(*cols)
        salted = salted_join(links, libs, ["friend_id"], how, spread_by=["user_id"], part_rows=25)
        assert _bag(salted.select(*cols), cols) == _bag(plain, cols)
        given = salted_join(
            links, libs, ["friend_id"], how, heavy=spark.createDataFrame([("hot", 7), ("f1", 2)], "friend_id string, parts int")
        )
        assert _bag(given.select(*cols), cols) == _bag(plain, cols)


def test_salted_rows_of_a_heavy_key_spread_over_tasks(spark):
    # Tiny inputs would be broadcast and their shuffle partitions merged; force a shuffle join.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links, libs = _skewed_links(spark), _libraries(spark)
        salted = salted_join(
            links, libs, ["friend_id"], "inner", spread_by=["user_id"], part_rows=25
        )
        hot = salted.where(F.col("friend_id") == "hot").select(F.spark_partition_id().alias("p"))
        assert hot.distinct().count() > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_friend_totals_with_heavy_friend_match_brute_force(spark):
    links = _skewed_links(spark)
    owned_rows = [("hot", [(10, 5), (11, None)]), ("hot", [(10, 1)]), ("f1", [(10, 7)]), ("f3", []), ("f5", None)]
    owned = spark.createDataFrame(owned_rows, "steamid string, games array<struct<appid:int, playtime_forever:long>>")
    expected_pt, expected_n = Counter(), Counter()
    for user, friend in links.collect():
        reached = set()
        for steamid, games in owned_rows:
            if friend is not None and steamid == friend:
                for appid, pt in games or []:
                    reached.add(appid)
                    expected_pt[(user, appid)] += pt or 0
        for appid in reached:
            expected_n[(user, appid)] += 1
    got = playtime_by_friends(links, owned, heavy_from=links, part_rows=25).collect()
    assert {(r["user_id"], r["appid"]): r["friend_count"] for r in got} == dict(expected_n)
    assert {(r["user_id"], r["appid"]): r["play_time"] or 0 for r in got} == dict(expected_pt)


def test_tasks_follow_the_games_that_links_bring(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "GAMES_PER_TASK", 100, raising=False)
    links = _skewed_links(spark)
    owned = spark.createDataFrame([("hot", [(n, n) for n in range(60)])], "steamid string, games array<struct<appid:int, playtime_forever:long>>")
    totals = playtime_by_friends(links, owned)
    assert totals.rdd.getNumPartitions() >= 50
    listed = Counter(r["user_id"] for r in links.collect() if r["friend_id"] == "hot")
    expected = {(user, n, n * times, times) for user, times in listed.items() for n in range(60)}
    assert {tuple(r) for r in totals.select("user_id", "appid", "play_time", "friend_count").collect()} == expected


def test_tables_stored_in_one_piece_are_worked_on_by_several_tasks(spark, tmp_path):
    rows = [(f"u{i % 90}", [(f"f{i}", None, i)]) for i in range(100)] + [(None, None)] * 2
    spark.createDataFrame(rows, FRIEND_LISTS).coalesce(1).write.parquet(f"{tmp_path}/whole")
    whole = spark.read.parquet(f"{tmp_path}/whole")
    # So few rows would be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        copy = stored_evenly(whole, "friend-lists")
        land_records(whole, f"{tmp_path}/landed", "user_friend_list")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(copy.inputFiles()) > 1 and Counter(map(repr, copy.collect())) == Counter(map(repr, whole.collect()))
    assert len(list((tmp_path / "landed/user_friend_list/partition=0").glob("part-*"))) > 1
    assert spark.read.text(f"{tmp_path}/landed/user_friend_list").count() == len(rows)
