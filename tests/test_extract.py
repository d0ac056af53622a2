"""Normalising captured API answers: every odd body gets its defined record."""

import datetime as dt

import pytest

from playrec.operators import extract as X

WHEN = dt.datetime(2026, 1, 1)

# Made-up answers for the test, covering the shapes a crawler meets.
OWNED = [
    ('{"response":{"game_count":2,"games":[{"appid":10,"playtime_forever":5},{"appid":20,"playtime_forever":0}]}}',
     (2, [(10, 5), (20, 0)])),
    ('{"response":{"game_count":0,"games":[]}}', (0, [])),
    ('{"response":{"game_count":0}}', (-1, [])),
    ('{"response":{"game_count":3}}', (-1, [])),
    ('{"response":{"games":[{"appid":1,"playtime_forever":1}]}}', (-1, [])),
    ('{"response":{"game_count":null,"games":null}}', (None, None)),
    ('{"response":{"game_count":1,"games":[{"appid":"x","playtime_forever":7,"extra":1}]}}', (1, [(None, 7)])),
    ('{"response":{}}', (-1, [])),
    ('{"response":null}', (-1, [])),
    ('{"response":"{\\"game_count\\":1,\\"games\\":[]}"}', (-1, [])),
    ('{"response":{"game_count":1,"games":[]}} trailing', (-1, [])),
    ('{"id":1,"id":2,"response":{"game_count":1,"games":[]}}', (1, [])),
    ("{}", (-1, [])),
    ("<html>rate limited</html>", (-1, [])),
    ('{"response":{"game_count":2,"games":[', (-1, [])),
    (None, (-1, [])),
]

RECENT = [
    ('{"response":{"total_count":1,"games":[{"appid":10,"name":"A","playtime_2weeks":3,"playtime_forever":9}]}}',
     (1, [(10, 9)])),
    ('{"response":{"total_count":0}}', (0, [])),
    ('{"response":{"total_count":4}}', (4, [])),
    ('{"response":{}}', (-1, [])),
    ('{"response":{"games":[]}}', (-1, [])),
    ('{"response":{"total_count":null,"games":null}}', (None, None)),
    ('{"response":null}', (-1, [])),
    ("not json", (-1, [])),
    (None, (-1, [])),
]

FRIENDS = [
    ('{"friendslist":{"friends":[{"steamid":"7","relationship":"friend","friend_since":5},'
     '{"steamid":"7","relationship":"friend","friend_since":5}]}}', [("7", "friend", 5), ("7", "friend", 5)]),
    ('{"friendslist":{"friends":null}}', None),
    ('{"friendslist":{}}', []),
    ("{}", []),
    ("<html></html>", []),
    (None, []),
]


def responses(spark, kind, bodies):
    rows = [(kind, f"user{i}", i, body, WHEN) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "kind string, key string, seq bigint, body string, fetched_at timestamp")


def games_of(row_games, fields=("appid", "playtime_forever")):
    if row_games is None:
        return None
    return [tuple(g[f] for f in fields) for g in row_games]


def test_owned_answers(spark):
    got = {r["seq"]: r for r in X.normalize_owned(responses(spark, "owned", [b for b, _ in OWNED])).collect()}
    assert len(got) == len(OWNED)
    for i, (_, (count, games)) in enumerate(OWNED):
        assert got[i]["steamid"] == f"user{i}"
        assert (got[i]["game_count"], games_of(got[i]["games"])) == (count, games), OWNED[i][0]


def test_recent_answers(spark):
    got = {r["seq"]: r for r in X.normalize_recent(responses(spark, "recent", [b for b, _ in RECENT])).collect()}
    assert len(got) == len(RECENT)
    for i, (_, (count, games)) in enumerate(RECENT):
        assert (got[i]["total_count"], games_of(got[i]["games"])) == (count, games), RECENT[i][0]


def test_friend_answers(spark):
    got = {r["seq"]: r for r in X.normalize_friends(responses(spark, "friends", [b for b, _ in FRIENDS])).collect()}
    assert len(got) == len(FRIENDS)
    for i, (_, friends) in enumerate(FRIENDS):
        assert games_of(got[i]["friends"], ("steamid", "relationship", "friend_since")) == friends, FRIENDS[i][0]


@pytest.mark.parametrize(
    "body,steamid,has_payload",
    [
        ('{"response":{"players":[{"steamid":"42","personaname":"a"},{"steamid":"43"}]}}', "42", True),
        ('{"response":{"players":[{"personaname":"a"}]}}', None, True),
        ('{"response":{"players":[]}}', "user0", False),
        ('{"response":{}}', "user0", False),
        ('{"response":null}', "user0", False),
        ("<html>", "user0", False),
        (None, "user0", False),
    ],
)
def test_summary_answers(spark, body, steamid, has_payload):
    (row,) = X.normalize_summary(responses(spark, "summary", [body])).collect()
    assert row["steamid"] == steamid
    assert (row["payload"] is not None) == has_payload
