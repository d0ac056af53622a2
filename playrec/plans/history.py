"""Changes over time, from timed snapshots of libraries and recent plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from playrec.operators.asof import latest_before
from playrec.operators.dedup import dedup_rows
from playrec.operators.ranking import top_k_per_group
from playrec.sources.tables import Tables


def library_growth_of(history: DataFrame) -> DataFrame:
    """Each available snapshot compared with the user's one before it.

    A game listed twice counts once, with its largest playtime; a NULL
    playtime counts as 0 and a NULL game not at all.
    """
    known = dedup_rows(history.where("game_count <> -1 AND games IS NOT NULL"))
    played = F.transform("games", lambda g: F.struct(g["appid"].alias("appid"), (-F.coalesce(g["playtime_forever"], F.lit(0))).alias("less")))
    listed = F.array_sort(F.filter(played, lambda g: g["appid"].isNotNull()))

    def add(done, game):  # games are in order, each one's largest playtime first
        total = done["total"] - F.when(done["appid"].eqNullSafe(game["appid"]), F.lit(0)).otherwise(game["less"])
        return F.struct(game["appid"].alias("appid"), total.cast("long").alias("total"))

    start = F.struct(F.lit(None).cast("long").alias("appid"), F.lit(0).cast("long").alias("total"))
    now = known.select(
        "steamid", "fetched_at", F.array_distinct(F.transform(listed, lambda g: g["appid"])).alias("ids"), F.aggregate(listed, start, add)["total"].alias("total")
    )
    before = F.lag(F.struct("fetched_at", "ids", "total")).over(Window.partitionBy("steamid").orderBy("fetched_at"))
    added, removed = F.size(F.array_except("ids", "before.ids")).cast("long"), F.size(F.array_except("before.ids", "ids")).cast("long")
    return now.withColumn("before", before).where("before IS NOT NULL").select(
        "steamid", F.col("before.fetched_at").alias("previous_at"), "fetched_at", added.alias("games_added"), removed.alias("games_removed"),
        (added - removed).alias("size_change"), (F.col("total") - F.col("before.total")).alias("playtime_change"),
    )


def library_growth(spark: SparkSession, root: str) -> DataFrame:
    """How each user's library and playtime changed between consecutive snapshots."""
    return library_growth_of(Tables(spark, root).library_history)


LIBRARY_GROWTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM library_history WHERE game_count <> -1 AND games IS NOT NULL),
g AS (SELECT steamid, fetched_at, x.appid AS appid, MAX(COALESCE(x.playtime_forever, 0)) AS pt
      FROM s, UNNEST(games) AS u(x) WHERE x.appid IS NOT NULL GROUP BY ALL),
l AS (SELECT steamid, fetched_at, list(appid) AS ids, SUM(pt) AS total FROM g GROUP BY ALL),
n AS (SELECT s.steamid, s.fetched_at, COALESCE(l.ids, []) AS ids, COALESCE(l.total, 0) AS total FROM s LEFT JOIN l USING (steamid, fetched_at)),
p AS (SELECT *, lag(fetched_at) OVER w AS previous_at, lag(ids) OVER w AS old, lag(total) OVER w AS old_total
      FROM n WINDOW w AS (PARTITION BY steamid ORDER BY fetched_at)),
c AS (SELECT *, len(list_filter(ids, lambda x: NOT list_contains(old, x))) AS added, len(list_filter(old, lambda x: NOT list_contains(ids, x))) AS removed
      FROM p WHERE previous_at IS NOT NULL)
SELECT steamid, previous_at, fetched_at, added AS games_added, removed AS games_removed, added - removed AS size_change,
       CAST(total - old_total AS BIGINT) AS playtime_change FROM c
"""


def utc_date(at: str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    day = 86_400_000_000
    return F.expr(f"date_from_unix_date(CAST((unix_micros({at}) - pmod(unix_micros({at}), {day})) div {day} AS INT))")


def usable_plays(history: DataFrame) -> DataFrame:
    """Recent-play snapshots that were available, with ``played``: the distinct games played in the last two weeks."""
    played = F.filter("games", lambda g: g["appid"].isNotNull() & (g["playtime_2weeks"] > 0))
    active = F.exists("games", lambda g: F.coalesce(g["playtime_2weeks"] > 0, F.lit(False)))
    rows = history.where("total_count <> -1 AND games IS NOT NULL")
    return rows.select("steamid", "fetched_at", F.array_distinct(F.transform(played, lambda g: g["appid"])).alias("played"), active.alias("active"))


def player_retention_of(history: DataFrame) -> DataFrame:
    """Per first month of play and month since then, who was seen and who still played."""
    months = usable_plays(history).groupBy("steamid", F.trunc(utc_date("fetched_at"), "month").alias("month")).agg(F.max("active").alias("active"))
    # The first active month of a user: the users' own rows are few, so a window holds them.
    cohort = F.min(F.when(F.col("active"), F.col("month"))).over(Window.partitionBy("steamid"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (
        months.withColumn("cohort_month", cohort).where("month >= cohort_month")
        .groupBy("cohort_month", later.alias("months_later"))
        .agg(F.count("*").alias("observed"), F.count_if("active").alias("active"))
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("observed"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", size.alias("cohort_users"), "observed", "active", (F.col("active") / F.col("observed")).alias("retention"))


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    """What share of the players who started in a month still play in each later month."""
    return player_retention_of(Tables(spark, root).recent_history)


PLAYER_RETENTION_SQL = """
WITH m AS (SELECT steamid, CAST(date_trunc('month', fetched_at) AS DATE) AS month,
                  BOOL_OR(len(list_filter(games, lambda g: COALESCE(g.playtime_2weeks > 0, FALSE))) > 0) AS active
           FROM recent_history WHERE total_count <> -1 AND games IS NOT NULL GROUP BY ALL),
c AS (SELECT steamid, MIN(month) AS cohort_month FROM m WHERE active GROUP BY steamid),
n AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM c GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, MAX(cohort_users) AS cohort_users,
       COUNT(*) AS observed, COUNT(*) FILTER (WHERE active) AS active, COUNT(*) FILTER (WHERE active) / COUNT(*) AS retention
FROM m JOIN c USING (steamid) JOIN n USING (cohort_month) WHERE month >= cohort_month GROUP BY ALL
"""


def trending_games_of(history: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Per week the ``k`` games whose share of players rose most against the week before.

    Shares are compared as fractions over a common denominator, so rounding
    never decides a rank.
    """
    weeks = usable_plays(history).groupBy("steamid", F.trunc(utc_date("fetched_at"), "week").alias("week_start"))
    latest = weeks.agg(F.max_by("played", "fetched_at").alias("played"))
    users = latest.groupBy("week_start").agg(F.count("*").alias("users"))
    players = latest.select("week_start", F.explode("played").alias("appid")).groupBy("week_start", "appid").agg(F.count("*").alias("players"))
    next_week = F.date_add("week_start", 7).alias("week_start")
    rows = (
        players.join(users, "week_start")
        .join(users.select(next_week, F.col("users").alias("old_users")), "week_start")
        .join(players.select(next_week, "appid", F.col("players").alias("old_players")), ["week_start", "appid"], "left")
        .withColumn("old_players", F.coalesce("old_players", F.lit(0)))
        .withColumn("rise", F.col("players") * F.col("old_users") - F.col("old_players") * F.col("users"))
        .where("rise > 0")
    )
    top = top_k_per_group(rows, ["week_start"], [F.col("rise").desc(), F.col("appid")], k)
    names = catalog.groupBy(F.col("steam_appid").alias("appid")).agg(F.min("name").alias("name"))
    share = F.col("players") / F.col("users")
    return top.join(names, "appid", "left").select(
        "week_start", F.col("rank").cast("int").alias("rank"), "appid", "name", "players", share.alias("share"), (share - F.col("old_players") / F.col("old_users")).alias("change")
    )


def trending_games(spark: SparkSession, root: str) -> DataFrame:
    """The ten games of each week whose share of players rose most."""
    tables = Tables(spark, root)
    return trending_games_of(tables.recent_history, tables.game_detail)


TRENDING_GAMES_SQL = """
WITH r AS (SELECT steamid, CAST(date_trunc('week', fetched_at) AS DATE) AS w, arg_max(games, fetched_at) AS games
           FROM recent_history WHERE total_count <> -1 AND games IS NOT NULL GROUP BY ALL),
u AS (SELECT w, COUNT(*) AS users FROM r GROUP BY w),
p AS (SELECT w, g.appid AS appid, COUNT(DISTINCT steamid) AS players FROM r, UNNEST(games) AS t(g)
      WHERE g.playtime_2weeks > 0 AND g.appid IS NOT NULL GROUP BY ALL),
c AS (SELECT p.w, p.appid, p.players, u.users, o.users AS old_users, COALESCE(q.players, 0) AS old_players
      FROM p JOIN u ON p.w = u.w JOIN u o ON o.w = p.w - 7 LEFT JOIN p q ON q.w = p.w - 7 AND q.appid = p.appid),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY w ORDER BY players * old_users - old_players * users DESC, appid) AS rank
      FROM c WHERE players * old_users > old_players * users),
n AS (SELECT steam_appid, MIN(name) AS name FROM game_detail GROUP BY ALL)
SELECT w AS week_start, CAST(rank AS INTEGER) AS rank, appid, name, players, players / users AS share,
       players / users - old_players / old_users AS change
FROM k LEFT JOIN n ON appid = steam_appid WHERE rank <= 10
"""


def games_played_before_of(libraries: DataFrame, plays: DataFrame, k: int = 10) -> DataFrame:
    """Per game the ``k`` games that most of its new owners had been playing just before they got it.

    Someone gets a game when it first appears in their available snapshots
    and they have an earlier one without it.  Only new owners with
    an earlier available record of recent play count.
    """
    usable = libraries.where("game_count <> -1 AND games IS NOT NULL AND steamid IS NOT NULL")
    since = usable.groupBy("steamid").agg(F.min("fetched_at").alias("since"))
    listed = usable.select("steamid", "fetched_at", F.explode("games.appid").alias("appid")).where("appid IS NOT NULL")
    got = listed.groupBy("steamid", "appid").agg(F.min("fetched_at").alias("fetched_at")).join(since, "steamid").where("fetched_at > since").drop("since")

    known = usable_plays(plays.where("total_count IS NOT NULL"))
    owners = latest_before(got, known, "steamid", "fetched_at", F.array_sort("played"))
    new_owners = owners.groupBy("appid").agg(F.count("*").alias("new_owners"))
    players = (
        owners.select("appid", F.explode("state").alias("played_appid")).where("appid <> played_appid")
        .groupBy("appid", "played_appid").agg(F.count("*").alias("players"))
    )
    top = top_k_per_group(players, ["appid"], [F.col("players").desc(), F.col("played_appid")], k)
    return top.join(new_owners, "appid").select(
        "appid", F.col("rank").cast("int").alias("rank"), "played_appid", "new_owners", "players", (F.col("players") / F.col("new_owners")).alias("share")
    )


def games_played_before(spark: SparkSession, root: str) -> DataFrame:
    """What the new owners of each game had been playing before they got it."""
    tables = Tables(spark, root)
    return games_played_before_of(tables.library_history, tables.recent_history)


GAMES_PLAYED_BEFORE_SQL = """
WITH s AS (SELECT DISTINCT steamid, fetched_at, games FROM library_history WHERE game_count <> -1 AND games IS NOT NULL),
f AS (SELECT steamid, MIN(fetched_at) AS since FROM s GROUP BY ALL),
g AS (SELECT steamid, x.appid AS appid, MIN(fetched_at) AS at FROM s, UNNEST(games) AS u(x) WHERE x.appid IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT steamid, fetched_at, games FROM recent_history WHERE total_count <> -1 AND games IS NOT NULL),
b AS (SELECT g.steamid, g.appid, arg_max(r.games, r.fetched_at) AS games
      FROM g JOIN f ON g.steamid = f.steamid AND g.at > f.since JOIN r ON r.steamid = g.steamid AND r.fetched_at < g.at GROUP BY ALL),
n AS (SELECT appid, COUNT(*) AS new_owners FROM b GROUP BY ALL),
p AS (SELECT b.appid, x.appid AS played_appid, COUNT(DISTINCT steamid) AS players
      FROM b, UNNEST(b.games) AS u(x) WHERE x.playtime_2weeks > 0 AND x.appid <> b.appid GROUP BY ALL),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY appid ORDER BY players DESC, played_appid) AS rank FROM p)
SELECT appid, CAST(rank AS INTEGER) AS rank, played_appid, new_owners, players, players / new_owners AS share FROM k JOIN n USING (appid) WHERE rank <= 10
"""
