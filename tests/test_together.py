"""Games owned together and communities, against plain dictionaries."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from playrec.plans.together import games_owned_together_of, player_communities, player_communities_of
from playrec.sources.tables import Tables
from tests.compare import data_dir


def plain_sets(libraries, least):
    """Owners of each frequent set, grown by one game at a time."""
    owners = defaultdict(set)
    for user, games in libraries.items():
        for game in games:
            owners[game,].add(user)
    found = now = {s: u for s, u in owners.items() if len(u) >= least}
    while now:
        now = {(*s, t[0]): u for s, us in now.items() for t, ut in owners.items() if t[0] > s[-1] and len(u := us & ut) >= least}
        found = found | now
    return {s: len(u) for s, u in found.items()}


def test_sets_equal_a_plain_search(spark, share=0.02, least=20):
    owned = Tables(spark, data_dir("sf0.001")).user_owned_games
    libraries = defaultdict(set)
    for row in owned.collect():
        for game in row["games"] or []:
            if game["appid"] is not None and row["steamid"] is not None:
                libraries[row["steamid"]].add(game["appid"])
    n = len(libraries)
    sets = {s: u for s, u in plain_sets(libraries, least).items() if u / n >= share}
    want = {}
    for s, users in sets.items():
        for then in s if len(s) > 1 else ():
            rest = tuple(g for g in s if g != then)
            want[rest, then] = users, users / sets[rest], users / sets[rest] / (sets[then,] / n)
    got = games_owned_together_of(owned, share, least).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert (r["users"], r["confidence"], r["lift"]) == pytest.approx(want[tuple(r["appids"]), r["then_appid"]])


def plain_communities(pairs, rounds=20):
    friends = defaultdict(set)
    for a, b in pairs:
        friends[a].add(b)
        friends[b].add(a)
    labels = {u: u for u in friends}
    for _ in range(rounds):
        heard = {u: Counter([labels[u], *(labels[f] for f in fs)]) for u, fs in friends.items()}
        new = {u: min(c, key=lambda label: (-c[label], label)) for u, c in heard.items()}
        if new == labels:
            break
        labels = new
    sizes = Counter(labels.values())
    return {(u, label, sizes[label]) for u, label in labels.items()}


def test_groups_of_friends_are_found(spark):
    """Five made-up groups, each fully connected but for a few links, with single links between them."""
    draw = random.Random(2)
    pairs = {p for g in range(5) for p in combinations([f"{g}-{k}" for k in range(9)], 2) if draw.random() < 0.9} | {(f"{g}-0", f"{g + 1}-1") for g in range(4)}
    both = spark.createDataFrame([*pairs, *((b, a) for a, b in pairs)], "user_id string, friend_id string")
    got = {r["user_id"]: r["community_id"] for r in player_communities_of(both).collect()}
    assert all(len({got[f"{g}-{k}"] for k in range(9)}) == 1 for g in range(5)) and len(set(got.values())) == 5
