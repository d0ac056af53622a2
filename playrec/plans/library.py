"""Library and catalog analytics: per-user stats, catalog gaps and conflicts,
approximate owners and playtime quantiles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from playrec.functions.json import is_json_object, string_field
from playrec.operators.aggregate import playtime_by_game
from playrec.operators.dedup import dedup_rows
from playrec.operators.unnest import flatten_games
from playrec.operators.similar_sets import similar_sets
from playrec.session import work_dir
from playrec.sources.tables import Tables


def dedup_owned_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Distinct library snapshots; different snapshots of one user all stay."""
    return dedup_rows(Tables(spark, root).user_owned_games)


DEDUP_OWNED_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM user_owned_games"


def flatten_owned_games(spark: SparkSession, root: str) -> DataFrame:
    """One row per owned game of every library row, repeats and NULLs kept."""
    return flatten_games(Tables(spark, root).user_owned_games, ["steamid"])


FLATTEN_OWNED_GAMES_SQL = """
SELECT o.steamid, g.appid AS appid, g.playtime_forever AS playtime_forever
FROM user_owned_games o, UNNEST(o.games) AS u(g)
"""


def library_stats_of(owned: DataFrame) -> DataFrame:
    """Per user: snapshots, distinct and unplayed games, private markers, top playtime.

    Row-level and element-level figures are aggregated separately by
    steamid and joined; both sides come out hash-partitioned on steamid, so
    the join adds no shuffle.
    """
    rows = dedup_rows(owned).where(F.col("steamid").isNotNull())
    per_row = rows.groupBy("steamid").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("game_count") == -1, 1)).alias("private_snapshots"),
    )
    per_game = (
        flatten_games(rows, ["steamid"])
        .groupBy("steamid", "appid")
        .agg(
            F.max("playtime_forever").alias("top"),
            F.bool_and(F.coalesce(F.col("playtime_forever") == 0, F.lit(False))).alias("unplayed"),
        )
    )
    per_user = per_game.groupBy("steamid").agg(
        F.count("appid").alias("distinct_games"),
        F.count(F.when(F.col("appid").isNotNull() & F.col("unplayed"), 1)).alias("unplayed_games"),
        F.max("top").alias("max_playtime"),
    )
    return per_row.join(per_user, "steamid", "left").select(
        "steamid",
        "snapshots",
        F.coalesce("distinct_games", F.lit(0)).alias("distinct_games"),
        F.coalesce("unplayed_games", F.lit(0)).alias("unplayed_games"),
        "private_snapshots",
        "max_playtime",
    )


def user_library_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size and use of each user's library across snapshots."""
    return library_stats_of(Tables(spark, root).user_owned_games)


USER_LIBRARY_STATS_SQL = """
WITH owned AS (SELECT DISTINCT * FROM user_owned_games WHERE steamid IS NOT NULL),
per_row AS (SELECT steamid, COUNT(*) AS snapshots,
                   COUNT(*) FILTER (WHERE game_count = -1) AS private_snapshots
            FROM owned GROUP BY steamid),
plays AS (SELECT o.steamid, g.appid AS appid, g.playtime_forever AS pt FROM owned o, UNNEST(o.games) AS u(g)),
per_game AS (SELECT steamid, appid, MAX(pt) AS top, BOOL_AND(COALESCE(pt = 0, FALSE)) AS unplayed
             FROM plays GROUP BY steamid, appid),
per_user AS (SELECT steamid, COUNT(appid) AS distinct_games,
                    COUNT(*) FILTER (WHERE appid IS NOT NULL AND unplayed) AS unplayed_games,
                    MAX(top) AS max_playtime
             FROM per_game GROUP BY steamid)
SELECT r.steamid, r.snapshots, COALESCE(u.distinct_games, 0) AS distinct_games,
       COALESCE(u.unplayed_games, 0) AS unplayed_games, r.private_snapshots, u.max_playtime
FROM per_row r LEFT JOIN per_user u ON r.steamid = u.steamid
"""


def unknown_played_games(spark: SparkSession, root: str) -> DataFrame:
    """Games in libraries without any catalog row, with their playtime and owners."""
    t = Tables(spark, root)
    totals = playtime_by_game(dedup_rows(t.user_owned_games)).where(F.col("appid").isNotNull())
    known = t.game_detail.select(F.col("steam_appid").alias("appid")).where(F.col("appid").isNotNull())
    return totals.join(known, "appid", "left_anti")


UNKNOWN_PLAYED_GAMES_SQL = """
WITH owned AS (SELECT DISTINCT * FROM user_owned_games),
plays AS (SELECT steamid, g.appid AS appid, g.playtime_forever AS pt FROM owned, UNNEST(owned.games) AS u(g)),
totals AS (SELECT appid, CAST(SUM(pt) AS BIGINT) AS play_time, COUNT(DISTINCT steamid) AS owners
           FROM plays WHERE appid IS NOT NULL GROUP BY appid)
SELECT * FROM totals t
WHERE NOT EXISTS (SELECT 1 FROM game_detail c WHERE c.steam_appid = t.appid)
"""


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids carrying two or more distinct (name, image) records."""
    versions = (
        Tables(spark, root)
        .game_detail.select("steam_appid", "name", "header_image")
        .where(F.col("steam_appid").isNotNull())
        .dropDuplicates()
    )
    return (
        versions.groupBy("steam_appid")
        .agg(F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.col("versions") >= 2)
    )


CATALOG_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT steam_appid, name, header_image FROM game_detail WHERE steam_appid IS NOT NULL)
SELECT steam_appid, COUNT(*) AS versions,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names
FROM v GROUP BY steam_appid HAVING COUNT(*) >= 2
"""


def shared_game_names(spark: SparkSession, root: str) -> DataFrame:
    """Catalog names used by two or more different game ids."""
    pairs = (
        Tables(spark, root)
        .game_detail.select("name", "steam_appid")
        .where(F.col("name").isNotNull() & F.col("steam_appid").isNotNull())
        .dropDuplicates()
    )
    return (
        pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("games"), F.array_sort(F.collect_list("steam_appid")).alias("appids"))
        .where(F.col("games") >= 2)
    )


SHARED_GAME_NAMES_SQL = """
WITH p AS (SELECT DISTINCT name, steam_appid FROM game_detail WHERE name IS NOT NULL AND steam_appid IS NOT NULL)
SELECT name, COUNT(*) AS games, list_sort(list(steam_appid)) AS appids
FROM p GROUP BY name HAVING COUNT(*) >= 2
"""


def approx_game_owners(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct owners per game from mergeable HyperLogLog++ sketches.

    Sketches combine map-side, so refreshing costs one pass over the
    libraries and a shuffle of one small sketch per game and task.
    """
    plays = flatten_games(Tables(spark, root).user_owned_games, ["steamid"]).where(F.col("appid").isNotNull())
    return plays.groupBy("appid").agg(
        F.approx_count_distinct("steamid", rsd).cast("double").alias("owners_estimate")
    )


def playtime_quantiles_per_game(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of each game's lifetime playtime.

    ``percentile_approx`` keeps a bounded summary per game (rank error at
    most ``n / accuracy``), merged map-side.
    """
    owned = dedup_rows(Tables(spark, root).user_owned_games)
    plays = flatten_games(owned, []).where(F.col("appid").isNotNull())
    quantiles = F.percentile_approx("playtime_forever", [0.5, 0.9], accuracy)
    return (
        plays.groupBy("appid")
        .agg(F.count("playtime_forever").alias("n_values"), quantiles.alias("q"))
        .select("appid", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


GENRES = T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())]))


def game_genres(catalog: DataFrame) -> DataFrame:
    """``steam_appid, genre``: each game's genre names from its catalog payload, each pair once.

    Conflicting catalog rows of a game contribute the union of their genres;
    payloads that are not JSON or carry no genre array give none.
    """
    listed = catalog.where(F.col("steam_appid").isNotNull()).select(
        "steam_appid", F.from_json(F.get_json_object("payload", "$.genres"), GENRES).alias("g")
    )
    pairs = listed.select("steam_appid", F.explode("g").alias("e")).select(
        "steam_appid", F.col("e.description").alias("genre")
    )
    return pairs.where(F.col("genre").isNotNull()).distinct()


def genre_playtime_of(owned: DataFrame, catalog: DataFrame) -> DataFrame:
    """``genre, n_games, owners, play_time`` over deduplicated libraries.

    Library entries are first summed per (user, game); the join to the
    genre pairs then carries one row per pair, and a second aggregation
    per (genre, user) makes owner counting a plain count, not a distinct
    over the whole join.  The genre table is catalog-sized; the planner
    broadcasts it only when its measured size allows.
    """
    per_user_game = (
        flatten_games(dedup_rows(owned), ["steamid"])
        .where(F.col("appid").isNotNull())
        .groupBy("steamid", "appid")
        .agg(F.sum("playtime_forever").alias("pt"))
    )
    genres = game_genres(catalog).withColumnRenamed("steam_appid", "appid")
    joined = per_user_game.join(genres, "appid", "inner")
    games = joined.groupBy("genre").agg(F.count_distinct("appid").alias("n_games"))
    users = (
        joined.groupBy("genre", "steamid")
        .agg(F.sum("pt").alias("pt"))
        .groupBy("genre")
        .agg(F.count("steamid").alias("owners"), F.sum("pt").alias("play_time"))
    )
    return games.join(users, "genre", "inner").select("genre", "n_games", "owners", "play_time")


def genre_playtime(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog genre: games played, distinct owners and total lifetime playtime."""
    t = Tables(spark, root)
    return genre_playtime_of(t.user_owned_games, t.game_detail)


GENRE_PLAYTIME_SQL = """
WITH owned AS (SELECT DISTINCT * FROM user_owned_games),
plays AS (SELECT steamid, g.appid AS appid, g.playtime_forever AS pt FROM owned, UNNEST(owned.games) AS u(g)
          WHERE g.appid IS NOT NULL),
listed AS (SELECT steam_appid, json_extract(payload, '$.genres') AS gj FROM game_detail
           WHERE steam_appid IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.genres') = 'ARRAY'),
gg AS (SELECT DISTINCT steam_appid, x.description AS genre
       FROM listed, UNNEST(from_json(gj, '[{"id":"VARCHAR","description":"VARCHAR"}]')) AS t(x)
       WHERE x.description IS NOT NULL)
SELECT genre, COUNT(DISTINCT appid) AS n_games, COUNT(DISTINCT steamid) AS owners, CAST(SUM(pt) AS BIGINT) AS play_time
FROM plays JOIN gg ON plays.appid = gg.steam_appid GROUP BY genre
"""


def release_years(catalog: DataFrame) -> DataFrame:
    """``steam_appid, release_year``: the four-digit year ending each payload's release date."""
    date = F.get_json_object("payload", "$.release_date.date")
    year = F.regexp_extract(date, r"(\d{4})\s*$", 1)
    dated = catalog.where(F.col("steam_appid").isNotNull()).select("steam_appid", year.alias("y"))
    return dated.where(F.col("y") != "").select("steam_appid", F.col("y").cast("int").alias("release_year")).distinct()


def genre_release_years_of(owned: DataFrame, catalog: DataFrame) -> DataFrame:
    """``genre, release_year, n_games, play_time``: catalog games per genre and year and their playtime.

    Every dated catalog game with a genre counts, played or not; playtime
    is summed per game over deduplicated libraries before the join, so the
    join carries one row per game.
    """
    totals = playtime_by_game(dedup_rows(owned)).select(F.col("appid").alias("steam_appid"), "play_time")
    dated = game_genres(catalog).join(release_years(catalog), "steam_appid", "inner")
    return (
        dated.join(totals, "steam_appid", "left")
        .groupBy("genre", "release_year")
        .agg(F.count_distinct("steam_appid").alias("n_games"), F.sum("play_time").alias("play_time"))
    )


def genre_release_years(spark: SparkSession, root: str) -> DataFrame:
    """Catalog games and their total playtime per genre and release year."""
    t = Tables(spark, root)
    return genre_release_years_of(t.user_owned_games, t.game_detail)


GENRE_RELEASE_YEARS_SQL = """
WITH owned AS (SELECT DISTINCT * FROM user_owned_games),
plays AS (SELECT g.appid AS appid, g.playtime_forever AS pt FROM owned, UNNEST(owned.games) AS u(g)),
totals AS (SELECT appid, SUM(pt) AS play_time FROM plays GROUP BY appid),
listed AS (SELECT steam_appid, json_extract(payload, '$.genres') AS gj FROM game_detail
           WHERE steam_appid IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.genres') = 'ARRAY'),
gg AS (SELECT DISTINCT steam_appid, x.description AS genre
       FROM listed, UNNEST(from_json(gj, '[{"id":"VARCHAR","description":"VARCHAR"}]')) AS t(x)
       WHERE x.description IS NOT NULL),
years AS (SELECT DISTINCT steam_appid, CAST(y AS INTEGER) AS release_year FROM (
            SELECT steam_appid,
                   regexp_extract(json_extract_string(payload, '$.release_date.date'), '(\\d{4})\\s*$', 1) AS y
            FROM game_detail WHERE steam_appid IS NOT NULL AND json_valid(payload))
          WHERE y <> ''),
dated AS (SELECT gg.steam_appid, genre, release_year FROM gg JOIN years USING (steam_appid))
SELECT genre, release_year, COUNT(DISTINCT dated.steam_appid) AS n_games, CAST(SUM(play_time) AS BIGINT) AS play_time
FROM dated LEFT JOIN totals ON dated.steam_appid = totals.appid GROUP BY genre, release_year
"""


def game_prices(catalog: DataFrame) -> DataFrame:
    """``appid, currency, price``: the smallest price of each game in each currency, in hundredths."""
    offer = F.get_json_object("payload", "$.price_overview")
    found = catalog.where(is_json_object("payload")).select(
        F.col("steam_appid").alias("appid"),
        string_field(offer, "currency").alias("currency"),
        F.from_json("payload", "price_overview struct<final: bigint>")["price_overview"]["final"].alias("price"),
    )
    return found.dropna().groupBy("appid", "currency").agg(F.min("price").alias("price"))


def library_value_of(owned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user and currency, what their priced games cost, and what the unplayed ones among them cost."""
    unplayed = F.min(F.coalesce(F.col("playtime_forever") == 0, F.lit(False)))
    games = flatten_games(owned).dropna(subset=["steamid", "appid"]).groupBy("steamid", "appid").agg(unplayed.alias("unplayed"))
    return games.join(game_prices(catalog), "appid").groupBy("steamid", "currency").agg(
        F.count("*").alias("priced_games"),
        F.sum("price").alias("value"),
        F.sum(F.when(F.col("unplayed"), F.col("price")).otherwise(0)).alias("unplayed_value"),
    )


def library_value(spark: SparkSession, root: str) -> DataFrame:
    """What each user's library would cost at current store prices."""
    tables = Tables(spark, root)
    return library_value_of(tables.user_owned_games, tables.game_detail)


LIBRARY_VALUE_SQL = """
WITH o AS (SELECT steamid, g.appid AS appid, BOOL_AND(COALESCE(g.playtime_forever = 0, FALSE)) AS unplayed
           FROM user_owned_games, UNNEST(games) AS u(g) WHERE steamid IS NOT NULL AND g.appid IS NOT NULL GROUP BY ALL),
j AS (SELECT steam_appid AS appid, payload FROM game_detail WHERE steam_appid IS NOT NULL AND json_valid(payload)),
p AS (SELECT appid, payload ->> '$.price_overview.currency' AS currency, MIN(CAST(payload ->> '$.price_overview.final' AS BIGINT)) AS price
      FROM j WHERE json_type(payload, '$.price_overview.currency') = 'VARCHAR'
      AND json_type(payload, '$.price_overview.final') IN ('BIGINT', 'UBIGINT') GROUP BY ALL)
SELECT steamid, currency, COUNT(*) AS priced_games, CAST(SUM(price) AS BIGINT) AS value,
       CAST(COALESCE(SUM(price) FILTER (WHERE unplayed), 0) AS BIGINT) AS unplayed_value
FROM o JOIN p USING (appid) GROUP BY ALL
"""


@F.pandas_udf(T.StringType())
def composed_lower(names: pd.Series) -> pd.Series:
    """Names in lower case and in Unicode's composed form, which Spark has no function for."""
    return names.map(lambda name: None if name is None else unicodedata.normalize("NFC", name.lower()))


def same_game_entries_of(catalog: DataFrame, similarity: float = 0.7) -> DataFrame:
    """``appid_a, appid_b, similarity`` of catalog entries whose names are nearly the same.

    Names are compared by their distinct runs of three characters, without
    regard to case, punctuation and white space.  Each different name is
    compared once, however many entries carry it.
    """
    entries = catalog.where("steam_appid IS NOT NULL AND name IS NOT NULL").select("steam_appid", "name").distinct()
    plain = F.trim(F.regexp_replace(composed_lower("name"), r"[^\p{L}\p{M}\p{N}]+", " "))
    folder = work_dir(catalog.sparkSession, "game-names")
    entries.select("steam_appid", plain.alias("name")).where("name <> ''").distinct().write.parquet(folder)
    entries = catalog.sparkSession.read.parquet(folder)

    pieces = F.expr("array_distinct(transform(sequence(1, greatest(length(name) - 2, 1)), i -> substring(name, i, 3)))")
    names = entries.select(F.col("name").alias("id")).distinct().withColumn("name", F.col("id")).select("id", pieces.alias("pieces"))
    equal = names.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = similar_sets(names, similarity).union(equal)
    found = pairs.join(entries.select(F.col("name").alias("a"), F.col("steam_appid").alias("x")), "a")
    found = found.join(entries.select(F.col("name").alias("b"), F.col("steam_appid").alias("y")), "b").where("x <> y")
    return found.groupBy(F.least("x", "y").alias("appid_a"), F.greatest("x", "y").alias("appid_b")).agg(F.max("similarity").alias("similarity"))


def same_game_entries(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries that are probably one game: re-releases, editions and double entries."""
    return same_game_entries_of(Tables(spark, root).game_detail)


SAME_GAME_ENTRIES_SQL = r"""
WITH n AS (SELECT DISTINCT steam_appid, trim(regexp_replace(nfc_normalize(lower(name)), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')) AS name
           FROM game_detail WHERE steam_appid IS NOT NULL AND name IS NOT NULL),
p AS (SELECT steam_appid, list_distinct(list_transform(range(1, greatest(length(name) - 2, 1) + 1), lambda i: substring(name, i, 3))) AS p
      FROM n WHERE name <> ''),
s AS (SELECT a.steam_appid AS appid_a, b.steam_appid AS appid_b, len(list_intersect(a.p, b.p)) AS common, len(a.p) + len(b.p) AS total
      FROM p a JOIN p b ON a.steam_appid < b.steam_appid)
SELECT appid_a, appid_b, MAX(common / (total - common)) AS similarity FROM s WHERE common / (total - common) >= 0.7 GROUP BY ALL
"""
