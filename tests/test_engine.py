"""The batch engine run over the tables landed as topic folders."""

import os

from playrec.plans.engine import batch_engine_run, land_tables, load_landed_topics, release
from playrec.plans.leaderboards import default_friends_user, friend_popular_games_for_user, popular_games
from playrec.sources.tables import Tables

ROOT = os.environ["TEST_DATA_DIR"]


def test_engine_counts_match_the_separate_jobs(spark):
    root = os.path.join(ROOT, "sf0.01")
    counts = {r["output"]: r["n_rows"] for r in batch_engine_run(spark, root).collect()}
    assert counts["popular_games"] == popular_games(spark, root).count()
    user = default_friends_user(Tables(spark, root).user_friend_list)
    assert counts["friend_games"] == friend_popular_games_for_user(spark, root, user).count()
    assert 0 < counts["personal_recommendation"]


def test_landed_topics_round_trip(spark, tmp_path):
    root = os.path.join(ROOT, "odd")
    land_tables(spark, root, str(tmp_path))
    topics = load_landed_topics(spark, str(tmp_path))
    try:
        tables = Tables(spark, root)
        for name, df in topics.items():
            assert "partition" not in df.columns
            assert df.exceptAll(getattr(tables, name).dropDuplicates()).count() == 0
            assert getattr(tables, name).dropDuplicates().exceptAll(df).count() == 0
    finally:
        release(topics)
