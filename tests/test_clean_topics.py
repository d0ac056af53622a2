"""Loading landed topics: fields of the wrong type, and dates in any time zone."""

import datetime as dt

import pytest

from playrec.plans import history

AT = dt.datetime(2026, 12, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_months_and_weeks_are_those_of_utc(spark, zone):
    played = '[{"appid":1,"playtime_2weeks":5,"playtime_forever":5}]'
    # A Sunday night and the Monday after it, which begins a month as well.
    rows = [("a", 1769990399, 1, played), ("a", 1769990400, 1, played), ("b", 1769990400, 1, played)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        recent = spark.createDataFrame(rows, "steamid string, at long, total_count long, games string").selectExpr(
            "steamid", "timestamp_seconds(at) AS fetched_at", "total_count", "from_json(games, 'array<struct<appid:bigint,playtime_2weeks:bigint,playtime_forever:bigint>>') AS games"
        )
        months = {(r["cohort_month"], r["months_later"], r["observed"]) for r in history.player_retention_of(recent).collect()}
        catalog = spark.createDataFrame([(1, "one")], "steam_appid long, name string")
        weeks = history.trending_games_of(recent, catalog).collect()
        dates = {r["d"] for r in recent.select(history.utc_date("fetched_at").alias("d")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dates == {dt.date(2026, 2, 1), dt.date(2026, 2, 2)}
    assert months == {(dt.date(2026, 2, 1), 0, 2)}
    assert weeks == []  # the share of players was 1 in both weeks
