"""Playtime leaderboards: global, per user and among each user's friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playrec.operators.aggregate import Taste, library_totals, playtime_by_friends, playtime_by_game
from playrec.operators.dedup import dedup_rows
from playrec.operators.joins import label_friend_games, label_popular
from playrec.operators.ranking import top_games
from playrec.operators.unnest import friend_edges
from playrec.sources.sinks import JdbcTable, write_jdbc
from playrec.sources.tables import Tables


def popular_games_of(owned: DataFrame, catalog: DataFrame, k: int = 10, distinct: bool = False) -> DataFrame:
    """Global leaderboard over deduplicated libraries and catalog.

    ``distinct`` says that ``owned`` has no repeated rows, which are otherwise removed first.

    The top ``k`` games by summed lifetime playtime (ties by smaller appid)
    are cut before the catalog join, as the serving table expects; an
    unknown game keeps a row with NULL labels and a game with conflicting
    catalog rows gives one row per version.
    """
    totals = playtime_by_game(owned if distinct else dedup_rows(owned)).select(F.col("appid").alias("game_id"), "play_time")
    top = top_games(totals, k, game="game_id")
    return label_popular(top, catalog).orderBy(
        F.col("ranks").desc_nulls_last(),
        F.col("steam_appid").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("header_image").asc_nulls_last(),
    )


def popular_games(spark: SparkSession, root: str, k: int = 10, serving: JdbcTable | None = None) -> DataFrame:
    """The global leaderboard; replaces the ``popular_games`` serving table when given."""
    t = Tables(spark, root)
    result = popular_games_of(t.user_owned_games, t.game_detail, k)
    if serving is not None:
        write_jdbc(result, serving)
    return result


POPULAR_GAMES_SQL = """
WITH owned AS (SELECT DISTINCT * FROM user_owned_games),
plays AS (SELECT g.appid AS appid, g.playtime_forever AS pt FROM owned, UNNEST(owned.games) AS u(g)),
totals AS (SELECT appid, CAST(SUM(pt) AS BIGINT) AS play_time FROM plays GROUP BY appid),
top AS (SELECT * FROM totals ORDER BY play_time DESC NULLS LAST, appid ASC NULLS LAST LIMIT 10)
SELECT DISTINCT c.name, t.play_time AS ranks, c.steam_appid, c.header_image
FROM top t LEFT JOIN game_detail c ON t.appid = c.steam_appid
"""


def game_playtime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total playtime and distinct owners of every game in any library."""
    return playtime_by_game(dedup_rows(Tables(spark, root).user_owned_games))


GAME_PLAYTIME_TOTALS_SQL = """
WITH owned AS (SELECT DISTINCT * FROM user_owned_games),
plays AS (SELECT steamid, g.appid AS appid, g.playtime_forever AS pt FROM owned, UNNEST(owned.games) AS u(g))
SELECT appid, CAST(SUM(pt) AS BIGINT) AS play_time, COUNT(DISTINCT steamid) AS owners
FROM plays GROUP BY appid
"""


def top_games_per_user(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each user's own ``k`` most-played games, ranked from 1."""
    owned = dedup_rows(Tables(spark, root).user_owned_games).where(F.col("steamid").isNotNull())
    totals = library_totals(owned)
    ranked = top_games(totals, k, per="steamid")
    return ranked.select("steamid", F.col("rank").cast("int").alias("rank"), "appid", "play_time")


TOP_GAMES_PER_USER_SQL = """
WITH owned AS (SELECT DISTINCT * FROM user_owned_games WHERE steamid IS NOT NULL),
plays AS (SELECT steamid, g.appid AS appid, g.playtime_forever AS pt FROM owned, UNNEST(owned.games) AS u(g)),
totals AS (SELECT steamid, appid, CAST(SUM(pt) AS BIGINT) AS play_time FROM plays GROUP BY steamid, appid),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY steamid
             ORDER BY play_time DESC NULLS LAST, appid ASC NULLS LAST) AS rank FROM totals)
SELECT steamid, CAST(rank AS INTEGER) AS rank, appid, play_time FROM ranked WHERE rank <= 10
"""


def friend_totals_of(
    friend_list: DataFrame, owned: DataFrame, users: DataFrame | None = None, distinct: bool = False, taste: Taste | None = None
) -> DataFrame:
    """``user_id, appid, play_time, friend_count`` over friends' deduplicated libraries.

    With ``users``, only their lists and their friends' libraries are
    deduplicated and summed.  ``distinct`` says that neither table has repeated rows.
    ``taste`` adds scores, as in :func:`playtime_by_friends`.
    """
    if users is not None:
        wanted = users.select(F.col("user_id").alias("steamid"))
        friend_list = friend_list.join(wanted, "steamid", "left_semi").select(*friend_list.columns)
        friends = friend_edges(friend_list).select(F.col("friend_id").alias("steamid"))
        owned = owned.join(friends, "steamid", "left_semi").select(*owned.columns)
    heavy_from = friend_edges(friend_list)
    if not distinct:
        friend_list, owned = dedup_rows(friend_list), dedup_rows(owned)
    return playtime_by_friends(friend_edges(friend_list), owned, heavy_from=heavy_from, taste=taste)


def friend_playtime_totals(spark: SparkSession, root: str) -> DataFrame:
    """For every user, playtime per game summed over their friends' libraries."""
    t = Tables(spark, root)
    return friend_totals_of(t.user_friend_list, t.user_owned_games)


FRIEND_PLAYTIME_TOTALS_SQL = """
WITH fl AS (SELECT DISTINCT * FROM user_friend_list),
owned AS (SELECT DISTINCT * FROM user_owned_games),
edges AS (SELECT fl.steamid AS user_id, f.steamid AS friend_id, ROW_NUMBER() OVER () AS edge
          FROM fl, UNNEST(fl.friends) AS u(f)),
plays AS (SELECT o.steamid, g.appid AS appid, g.playtime_forever AS pt FROM owned o, UNNEST(o.games) AS u(g))
SELECT e.user_id, p.appid, CAST(SUM(p.pt) AS BIGINT) AS play_time, COUNT(DISTINCT e.edge) AS friend_count
FROM edges e JOIN plays p ON e.friend_id = p.steamid
GROUP BY e.user_id, p.appid
"""


def friend_popular_games_of(
    friend_list: DataFrame, owned: DataFrame, catalog: DataFrame, users: DataFrame | None = None, k: int = 10, distinct: bool = False
) -> DataFrame:
    """``user_id, game_name, play_time``: each user's friends' top ``k`` games, named."""
    totals = friend_totals_of(friend_list, owned, users, distinct)
    top = top_games(totals, k, per="user_id")
    return label_friend_games(top, catalog)


def friend_popular_games(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` games their friends played longest, named."""
    t = Tables(spark, root)
    return friend_popular_games_of(t.user_friend_list, t.user_owned_games, t.game_detail, None, k)


FRIEND_POPULAR_GAMES_SQL = """
WITH fl AS (SELECT DISTINCT * FROM user_friend_list),
owned AS (SELECT DISTINCT * FROM user_owned_games),
catalog AS (SELECT DISTINCT * FROM game_detail),
edges AS (SELECT fl.steamid AS user_id, f.steamid AS friend_id FROM fl, UNNEST(fl.friends) AS u(f)),
plays AS (SELECT o.steamid, g.appid AS appid, g.playtime_forever AS pt FROM owned o, UNNEST(o.games) AS u(g)),
totals AS (SELECT e.user_id, p.appid, CAST(SUM(p.pt) AS BIGINT) AS play_time
           FROM edges e JOIN plays p ON e.friend_id = p.steamid GROUP BY e.user_id, p.appid),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY play_time DESC NULLS LAST, appid ASC NULLS LAST) AS rn FROM totals)
SELECT DISTINCT r.user_id, c.name AS game_name, r.play_time
FROM ranked r JOIN catalog c ON r.appid = c.steam_appid WHERE r.rn <= 10
"""


def default_friends_user(friend_list: DataFrame) -> str | None:
    """The first user, in string order, with a non-empty friend list."""
    row = friend_list.where(F.size("friends") > 0).agg(F.min("steamid")).first()
    return row[0] if row else None


def friend_popular_games_for_user(
    spark: SparkSession, root: str, user_id: str | None = None, k: int = 10
) -> DataFrame:
    """The friends' leaderboard of one user, the batch job's command-line form.

    The id is bound as a value and compared as a string.  Without one, the
    first user in string order with a non-empty friend list is shown.
    """
    t = Tables(spark, root)
    if user_id is None:
        user_id = default_friends_user(t.user_friend_list)
    users = spark.createDataFrame([(user_id,)], "user_id string")
    rows = friend_popular_games_of(t.user_friend_list, t.user_owned_games, t.game_detail, users, k)
    return rows.select("game_name", "play_time").dropDuplicates()


FRIEND_POPULAR_GAMES_FOR_USER_SQL = (
    "WITH fpg AS (" + FRIEND_POPULAR_GAMES_SQL + ")\n"
    "SELECT DISTINCT game_name, play_time FROM fpg\n"
    "WHERE user_id = (SELECT MIN(steamid) FROM user_friend_list WHERE len(friends) > 0)"
)
