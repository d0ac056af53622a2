"""Recommendation jobs: train the two factor models, score users and games.

The batch job trains an implicit-feedback model on positive recent lifetime
playtime and serves every indexed user ten named games.  The on-demand job
trains an explicit model on stored recent playtime and serves users that were
just fetched, folding in those the model has never seen.  Both models are
stored next to the user index they were trained on, because the index shifts
when users are added.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from playrec.operators import extract as X
from playrec.operators import factors as M
from playrec.operators.aggregate import Taste
from playrec.operators.dedup import dedup_by_key, dedup_rows, nulls_last
from playrec.operators.joins import label_recommendations as label_ranked
from playrec.operators.ranking import top_k_per_group
from playrec.operators.reasons import recommendation_reasons as reasons_of
from playrec.operators.unnest import flatten_games
from playrec.plans.interactions import ModelInput
from playrec.plans.leaderboards import friend_totals_of
from playrec.session import work_dir
from playrec.sources.sinks import JdbcTable, write_jdbc, write_jsonl
from playrec.sources.tables import Tables


def explicit_triples(mi: ModelInput) -> DataFrame:
    """Rating triples for the explicit model: NULL games and playtimes dropped, zeros kept."""
    return mi.triples.where(F.col("appid").isNotNull() & F.col("playtime_forever").isNotNull())


def implicit_model(mi: ModelInput, store: str | None = None, plays: str | None = None) -> ALSModel:
    """The implicit model over ``mi``; stored with its index under ``store`` when given, its training rows under ``plays``."""
    triples = mi.positive.persist()  # read for the check of ids and for training
    try:
        model = M.train_implicit(triples)
        if plays is not None:
            triples.write.parquet(plays)
    finally:
        triples.unpersist()
    if store is not None:
        M.save_model(model, mi.index, store)
    return model


def explicit_model(mi: ModelInput, store: str | None = None) -> ALSModel:
    """The explicit model over ``mi``; stored with its index under ``store`` when given."""
    model = M.train_explicit(explicit_triples(mi))
    if store is not None:
        M.save_model(model, mi.index, store)
    return model


def train_implicit_model(spark: SparkSession, root: str) -> DataFrame:
    """User and game factors of the implicit model, saved with the user index."""
    mi = ModelInput.of(spark, root)
    return M.model_factors(implicit_model(mi, work_dir(spark, "implicit-model")))


def train_explicit_model(spark: SparkSession, root: str) -> DataFrame:
    """User and game factors of the explicit model, saved with the user index."""
    mi = ModelInput.of(spark, root)
    return M.model_factors(explicit_model(mi, work_dir(spark, "explicit-model")))


def recommend_all_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best games of every trained user of the implicit model, in one batch."""
    return M.recommend_all(implicit_model(ModelInput.of(spark, root)), k)


def recommend_one_user(spark: SparkSession, root: str, user: int = 0, k: int = 10) -> DataFrame:
    """``user, product, rating``: the k best games of one user index, best first."""
    return M.recommend_user(implicit_model(ModelInput.of(spark, root)), user, k)


def fetched_users(responses: DataFrame) -> DataFrame:
    """``user_id``: each user with a captured recently-played answer, once."""
    return X.of_kind(responses, "recent").select(F.col("key").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def fresh_plays(responses: DataFrame) -> DataFrame:
    """``user_id, appid, playtime_forever`` from each user's newest recently-played answer."""
    latest = X.latest_per_key(X.normalize_recent(responses))
    return flatten_games(latest, ["steamid"]).select(F.col("steamid").alias("user_id"), "appid", "playtime_forever")


def recommend_user_subset_of(model: ALSModel, index: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    """Recommendations of the indexed users among those just fetched."""
    subset = index.join(fetched_users(responses), "user_id", "left_semi").select("user_idx")
    return M.recommend_subset(model, subset, k)


def recommend_user_subset(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best games of the already-indexed users that were just fetched."""
    mi = ModelInput.of(spark, root)
    return recommend_user_subset_of(implicit_model(mi), mi.index, Tables(spark, root).responses, k)


def new_user_vectors(model: ALSModel, index: DataFrame, responses: DataFrame, implicit: bool) -> DataFrame:
    """``user_id, features`` folded in for fetched users outside ``index``."""
    new = fetched_users(responses).join(index, "user_id", "left_anti")
    plays = fresh_plays(responses).join(new, "user_id", "left_semi")
    plays = plays.where(F.col("appid").isNotNull() & F.col("playtime_forever").isNotNull())
    if implicit:
        plays = plays.where(F.col("playtime_forever") > 0)
    games = model.itemFactors.select(F.col("id").alias("appid"), "features")
    settings = M.IMPLICIT if implicit else M.EXPLICIT
    return M.fold_in(
        plays, games, model.rank, settings["regParam"], implicit, alpha=settings.get("alpha", 0.0)
    )


def recommend_new_users_of(model: ALSModel, index: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    """Recommendations for fetched users outside the implicit model's index."""
    return M.recommend_from_vectors(new_user_vectors(model, index, responses, implicit=True), model, k)


def recommend_new_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best games for just-fetched users the implicit model was not trained on."""
    mi = ModelInput.of(spark, root)
    return recommend_new_users_of(implicit_model(mi), mi.index, Tables(spark, root).responses, k)


def on_demand_recommendations_of(model: ALSModel, index: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    """Fetched users scored by the explicit model: trained users by their own vector,
    the rest by a vector folded in from their fresh plays."""
    fetched = fetched_users(responses)
    trained = (
        model.userFactors.select(F.col("id").cast("long").alias("user_idx"), "features")
        .join(index, "user_idx", "inner")
        .join(fetched, "user_id", "left_semi")
        .select("user_id", "features")
    )
    others = fetched.join(trained.select("user_id"), "user_id", "left_anti")
    plays = fresh_plays(responses).join(others, "user_id", "left_semi")
    plays = plays.where(F.col("appid").isNotNull() & F.col("playtime_forever").isNotNull())
    games = model.itemFactors.select(F.col("id").alias("appid"), "features")
    folded = M.fold_in(plays, games, model.rank, M.EXPLICIT["regParam"], implicit=False)
    return M.recommend_from_vectors(trained.unionByName(folded), model, k)


def on_demand_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten recommendations for each just-fetched user from the explicit model.

    The model is trained on stored recent playtime and kept with its index;
    fetched users outside training are folded in from their fresh plays.
    """
    mi = ModelInput.of(spark, root)
    store = work_dir(spark, "on-demand-model")
    model = explicit_model(mi, store)
    model, index = M.load_model(spark, M.SavedModel(store))
    return on_demand_recommendations_of(model, index, Tables(spark, root).responses, k)


def ranked_recommendations(model: ALSModel, k: int = 10) -> DataFrame:
    """``user_idx, game_id, ranks``: every trained user's k best games numbered from 1."""
    recs = M.recommend_for_users(model, k)
    return recs.select("user_idx", F.posexplode("recommendations").alias("pos", "r")).select(
        F.col("user_idx").cast("long").alias("user_idx"),
        F.col("r.appid").cast("long").alias("game_id"),
        (F.col("pos") + 1).cast("long").alias("ranks"),
    )


def personal_recommendations_of(
    mi: ModelInput,
    catalog: DataFrame,
    out_dir: str,
    k: int = 10,
    serving: JdbcTable | None = None,
) -> DataFrame:
    """Named recommendations for every user with recent play.

    Trains the implicit model, stores it with its index and the ranked rows
    under ``out_dir``, labels the ranks from the catalog and, when given,
    replaces the rows of the serving table.
    """
    model = implicit_model(mi, f"{out_dir.rstrip('/')}/model")
    ranked_path = f"{out_dir.rstrip('/')}/ranked"
    write_jsonl(ranked_recommendations(model, k), ranked_path)
    ranked = mi.user_idx.sparkSession.read.schema("user_idx bigint, game_id bigint, ranks bigint").json(ranked_path)
    labelled = label_ranked(ranked, mi.index, catalog)
    # A game with several catalog names keeps one, so that a user has each rank once.
    order = [nulls_last("name"), nulls_last("steam_appid"), nulls_last("header_image")]
    labelled = dedup_by_key(labelled, ["user_id", "ranks"], order)
    if serving is not None:
        write_jdbc(labelled, serving)
    return labelled


def personal_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten named game recommendations for every user with recent play."""
    t = Tables(spark, root)
    mi = ModelInput(dedup_rows(t.user_idx), t.user_recently_played_games)
    return personal_recommendations_of(mi, t.game_detail, work_dir(spark, "personal-recommendations"), k)


def similar_games(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each trained game's k nearest games by cosine of their implicit factors."""
    return M.similar_items(implicit_model(ModelInput.of(spark, root)), k)


def friend_recommendations_of(
    model: ALSModel, index: DataFrame, friend_list: DataFrame, owned: DataFrame, k: int = 10
) -> DataFrame:
    """``user_id, rank, appid, score, friends_play_time``: friends' games ranked by the user's model.

    Candidates are all games in the user's friends' deduplicated libraries;
    each is scored by the user's and the game's factors and the k best are
    kept, ties by smaller appid.  Users or games without factors give no
    row.  Games are scored where the friends' libraries meet the links, so
    the vectors are not shuffled with every candidate.
    """
    users = model.userFactors.select(F.col("id").cast("long").alias("user_idx"), "features").join(index, "user_idx", "inner")
    games = model.itemFactors.select(F.col("id").cast("long").alias("appid"), "features")
    # Only users with factors get candidates, so friends' lists of the rest are never unnested.
    scored = friend_totals_of(friend_list, owned, index.select("user_id"), taste=Taste(users, games, model.rank)).withColumnRenamed("play_time", "friends_play_time")
    order = [F.col("score").desc(), F.col("appid").asc()]
    return top_k_per_group(scored, ["user_id"], order, k, "rank").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "appid", "score", "friends_play_time"
    )


def friend_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every user with recent play, the friends' games their own implicit model scores highest."""
    t = Tables(spark, root)
    mi = ModelInput(dedup_rows(t.user_idx), t.user_recently_played_games)
    return friend_recommendations_of(implicit_model(mi), mi.index, t.user_friend_list, t.user_owned_games, k)


def recommendation_reasons(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each user's k recommended games, how much every game that they play adds to the rating."""
    mi = ModelInput.of(spark, root)
    folder = work_dir(spark, "reasons-plays")
    model = implicit_model(mi, plays=folder)
    reasons = reasons_of(model, spark.read.parquet(folder).where("appid IS NOT NULL"), k)
    return reasons.join(mi.index, "user_idx").select("user_id", "rank", "appid", "played_appid", "contribution")
