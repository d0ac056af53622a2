"""The run from captured responses to serving tables."""

import pytest

from playrec.operators import extract as X
from playrec.plans import refresh
from playrec.plans.engine import land_records
from playrec.plans.leaderboards import popular_games_of
from playrec.schemas import TOPICS
from playrec.sources.tables import Tables
from playrec.sources.topics import FileTransport, read_topic
from tests.compare import data_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_crawl_is_added_once_however_often_it_runs(spark, scale, tmp_path):
    t, landed = Tables(spark, data_dir(scale)), f"{tmp_path}/landed"
    for topic in TOPICS:
        land_records(getattr(t, topic), landed, topic)
    run = lambda name: refresh.refresh_after_crawl_of(t.responses, landed, t.user_owned_games, FileTransport(f"{tmp_path}/{name}/topics"), f"{tmp_path}/{name}")
    first = spark_rows(run("first"))
    records = {topic: read_topic(spark, landed, topic).distinct().count() for topic in TOPICS}
    assert spark_rows(run("second")) == first
    assert {topic: read_topic(spark, landed, topic).distinct().count() for topic in TOPICS} == records

    owned = t.user_owned_games.unionByName(X.normalize_owned(t.responses).drop("seq"))
    catalog = t.game_detail.unionByName(X.app_details(t.responses))
    assert sorted({r[:4] for r in first}, key=repr) == spark_rows(popular_games_of(owned, catalog))
    before = {}
    for row in t.user_owned_games.distinct().collect():
        for game in row["games"] or []:
            if game is not None and game["playtime_forever"] is not None:
                before[game["appid"]] = before.get(game["appid"], 0) + game["playtime_forever"]
    assert all(r[4] == before.get(r[2]) for r in first if r[2] is not None)
    pending = {(r["key"], r["attempts"]) for r in spark.read.json(f"{tmp_path}/first/pending").collect()}
    assert pending == {(r["key"], r["attempts"]) for r in X.pending_requests(t.responses).collect()}
    named = spark.read.json(f"{tmp_path}/first/personal_recommendation")
    assert named.count() > 0 and named.select("user_id", "ranks").distinct().count() == named.count()
