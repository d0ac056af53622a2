"""Model inputs: one row per user, the dense user index and rating triples.

Both recommenders index the users that have recent play densely from 0 in
string order of user id, attach that index to the non-empty recent records
and unnest them into ``(user_idx, appid, playtime_forever)`` triples.  The
index is materialised once so the model and every later join see the same
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playrec.operators.dedup import dedup_rows
from playrec.operators.indexing import dense_index
from playrec.operators.joins import attach_user_index, label_recommendations as label_ranked
from playrec.operators.joins import users_with_recent as semi_recent
from playrec.operators.ranking import by_playtime, top_k_per_group
from playrec.operators.unnest import interactions, positive_interactions as positive, valid_recent as nonzero
from playrec.sources.tables import Tables


def one_row_per_user_of(user_idx: DataFrame) -> DataFrame:
    """One row per non-NULL user id with its smallest discovery index."""
    return (
        user_idx.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("user_idx").alias("user_idx"))
        .select("user_idx", "user_id")
    )


def users_with_recent_of(user_idx: DataFrame, recent: DataFrame) -> DataFrame:
    """Users of the index with at least one recent record, each once."""
    return semi_recent(one_row_per_user_of(user_idx), recent)


def sorted_user_index_of(user_idx: DataFrame, recent: DataFrame) -> DataFrame:
    """``user_idx, user_id``: dense index from 0 in binary string order of user id."""
    users = users_with_recent_of(user_idx, recent).select("user_id")
    return dense_index(users, ["user_id"], "user_idx").select("user_idx", "user_id")


def indexed_recent_of(recent: DataFrame, index: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct recent records with a non-zero, non-NULL count, keyed by model index; ``distinct`` if there are no repeats."""
    return attach_user_index(nonzero(recent if distinct else dedup_rows(recent)), index)


class ModelInput:
    """The user index and the triples built from one set of tables.

    The index is materialised on first use and reused by every later step.
    """

    def __init__(self, user_idx: DataFrame, recent: DataFrame, distinct: bool = False):
        self.user_idx = user_idx
        self.recent = recent
        self.distinct = distinct  # no repeated records
        self._index: DataFrame | None = None

    @property
    def index(self) -> DataFrame:
        if self._index is None:
            self._index = sorted_user_index_of(self.user_idx, self.recent)
        return self._index

    @property
    def indexed_recent(self) -> DataFrame:
        return indexed_recent_of(self.recent, self.index, self.distinct)

    @property
    def triples(self) -> DataFrame:
        return interactions(self.indexed_recent)

    @property
    def positive(self) -> DataFrame:
        return positive(self.triples)

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "ModelInput":
        t = Tables(spark, root)
        return cls(t.user_idx, t.user_recently_played_games)


def one_row_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The discovery index reduced to one row per user id, lowest index kept."""
    return one_row_per_user_of(Tables(spark, root).user_idx)


ONE_ROW_PER_USER_SQL = """
SELECT MIN(user_idx) AS user_idx, user_id FROM user_idx WHERE user_id IS NOT NULL GROUP BY user_id
"""


def valid_recent(spark: SparkSession, root: str) -> DataFrame:
    """Recent records whose count is not zero (NULL dropped, -1 kept), repeats kept."""
    return nonzero(Tables(spark, root).user_recently_played_games)


VALID_RECENT_SQL = "SELECT * FROM user_recently_played_games WHERE total_count <> 0"


def users_with_recent(spark: SparkSession, root: str) -> DataFrame:
    """Indexed users with any recent record, even an empty one."""
    t = Tables(spark, root)
    return users_with_recent_of(t.user_idx, t.user_recently_played_games)


USERS_WITH_RECENT_SQL = (
    "WITH u AS (" + ONE_ROW_PER_USER_SQL + ")\n"
    "SELECT * FROM u WHERE user_id IN (SELECT steamid FROM user_recently_played_games)"
)


def sorted_user_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense model index of the users with recent play, in string order of id."""
    return ModelInput.of(spark, root).index


SORTED_USER_INDEX_SQL = (
    "WITH u AS (" + USERS_WITH_RECENT_SQL + ")\n"
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_idx, user_id FROM u"
)


def indexed_recent(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty-count recent records with the model index for the id."""
    return ModelInput.of(spark, root).indexed_recent


INDEXED_RECENT_SQL = (
    "WITH ix AS (" + SORTED_USER_INDEX_SQL + "),\n"
    "r AS (SELECT DISTINCT * FROM user_recently_played_games)\n"
    "SELECT ix.user_idx, r.total_count, r.games FROM r JOIN ix ON r.steamid = ix.user_id "
    "WHERE r.total_count <> 0"
)


def recent_interactions(spark: SparkSession, root: str) -> DataFrame:
    """``(user_idx, appid, playtime_forever)`` for every recent game, zeros kept."""
    return ModelInput.of(spark, root).triples


RECENT_INTERACTIONS_SQL = (
    "WITH ir AS (" + INDEXED_RECENT_SQL + ")\n"
    "SELECT ir.user_idx, g.appid AS appid, g.playtime_forever AS playtime_forever "
    "FROM ir, UNNEST(ir.games) AS u(g)"
)


def positive_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Triples with playtime above zero, the implicit model's training rows."""
    return ModelInput.of(spark, root).positive


POSITIVE_INTERACTIONS_SQL = (
    "WITH t AS (" + RECENT_INTERACTIONS_SQL + ")\nSELECT * FROM t WHERE playtime_forever > 0"
)


def standin_scores(triples: DataFrame) -> DataFrame:
    """``user_idx, appid, score``: the largest playtime per user and game."""
    return (
        triples.where(F.col("appid").isNotNull())
        .groupBy("user_idx", "appid")
        .agg(F.max("playtime_forever").alias("score"))
    )


def rank_scored(scores: DataFrame, k: int = 10) -> DataFrame:
    """``user_idx, game_id, ranks``: each user's games numbered from 1, best first."""
    ranked = top_k_per_group(scores, ["user_idx"], by_playtime("score", "appid"), k, "ranks")
    return ranked.select("user_idx", F.col("appid").alias("game_id"), F.col("ranks").cast("long").alias("ranks"))


def rank_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per-user ranks 1..k over stand-in scores taken from recent playtime."""
    return rank_scored(standin_scores(ModelInput.of(spark, root).triples), k)


RANK_RECOMMENDATIONS_SQL = (
    "WITH t AS (" + RECENT_INTERACTIONS_SQL + "),\n"
    "s AS (SELECT user_idx, appid, MAX(playtime_forever) AS score FROM t WHERE appid IS NOT NULL "
    "GROUP BY user_idx, appid),\n"
    "r AS (SELECT user_idx, appid, ROW_NUMBER() OVER (PARTITION BY user_idx "
    "ORDER BY score DESC NULLS LAST, appid ASC) AS ranks FROM s)\n"
    "SELECT user_idx, appid AS game_id, CAST(ranks AS BIGINT) AS ranks FROM r WHERE ranks <= 10"
)


def label_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Stand-in ranks labelled with user ids and catalog details, one row per user and name."""
    mi = ModelInput.of(spark, root)
    ranked = rank_scored(standin_scores(mi.triples), k)
    return label_ranked(ranked, mi.index, Tables(spark, root).game_detail).orderBy("user_id", "ranks")


LABEL_RECOMMENDATIONS_SQL = (
    "WITH rr AS (" + RANK_RECOMMENDATIONS_SQL + "),\n"
    "ix AS (" + SORTED_USER_INDEX_SQL + "),\n"
    "c AS (SELECT DISTINCT * FROM game_detail),\n"
    "j AS (SELECT ix.user_id, rr.ranks, c.name, c.header_image, c.steam_appid FROM rr "
    "JOIN ix ON rr.user_idx = ix.user_idx JOIN c ON rr.game_id = c.steam_appid),\n"
    "d AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, name ORDER BY ranks NULLS LAST, "
    "steam_appid NULLS LAST, header_image NULLS LAST) AS rn FROM j)\n"
    "SELECT user_id, ranks, name, header_image, steam_appid FROM d WHERE rn = 1"
)


STAGES = [
    "owned_distinct",
    "catalog_distinct",
    "friend_lists_distinct",
    "recent_distinct",
    "users_distinct",
    "valid_recent",
    "user_index",
    "indexed_recent",
    "interactions",
    "positive_interactions",
]


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the batch jobs, as one ``stage, n_rows`` table.

    Each stage is a one-row count aggregate; the union runs as one job whose
    branches share the scans Spark can reuse.
    """
    t = Tables(spark, root)
    mi = ModelInput(t.user_idx, t.user_recently_played_games)
    recent_distinct = dedup_rows(t.user_recently_played_games)
    frames = {
        "owned_distinct": dedup_rows(t.user_owned_games),
        "catalog_distinct": dedup_rows(t.game_detail),
        "friend_lists_distinct": dedup_rows(t.user_friend_list),
        "recent_distinct": recent_distinct,
        "users_distinct": one_row_per_user_of(t.user_idx),
        "valid_recent": nonzero(recent_distinct),
        "user_index": mi.index,
        "indexed_recent": mi.indexed_recent,
        "interactions": mi.triples,
        "positive_interactions": mi.positive,
    }
    counts = [frames[s].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(s).alias("stage"), "n_rows") for s in STAGES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


STAGE_COUNTS_SQL = (
    "SELECT 'owned_distinct' AS stage, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_owned_games)) AS n_rows\n"
    "UNION ALL SELECT 'catalog_distinct', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM game_detail))\n"
    "UNION ALL SELECT 'friend_lists_distinct', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_friend_list))\n"
    "UNION ALL SELECT 'recent_distinct', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_recently_played_games))\n"
    "UNION ALL SELECT 'users_distinct', (SELECT COUNT(*) FROM (" + ONE_ROW_PER_USER_SQL + "))\n"
    "UNION ALL SELECT 'valid_recent', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_recently_played_games) "
    "WHERE total_count <> 0)\n"
    "UNION ALL SELECT 'user_index', (SELECT COUNT(*) FROM (" + SORTED_USER_INDEX_SQL + "))\n"
    "UNION ALL SELECT 'indexed_recent', (SELECT COUNT(*) FROM (" + INDEXED_RECENT_SQL + "))\n"
    "UNION ALL SELECT 'interactions', (SELECT COUNT(*) FROM (" + RECENT_INTERACTIONS_SQL + "))\n"
    "UNION ALL SELECT 'positive_interactions', (SELECT COUNT(*) FROM (" + POSITIVE_INTERACTIONS_SQL + "))"
)
