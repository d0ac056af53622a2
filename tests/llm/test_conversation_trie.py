"""The conversation tree against one built from the rebuilt texts themselves."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from playrec.llm import conversation_trie as ct

COLUMNS = "conv_id long, turn int, role string, text string, parent string"


def plain_trie(rows, heads):
    """The same nodes, from dictionaries of whole sequences."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            role, text = role or "", text or ""
            tie = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
            turns[conv].append((turn is not None, turn or 0, tie, (role, text)))
    turns = {conv: [t[3] for t in sorted(some)] for conv, some in turns.items()}
    rebuilt = {}
    for conv, own in turns.items():
        base, head = heads.get(conv, (None, 0))
        rebuilt[conv] = tuple(turns.get(base, [])[:head] + own[head:])
    members = defaultdict(list)
    for conv, sequence in rebuilt.items():
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def made_up_turns(seed):
    """Short conversations from few different turns, made up for the test, with repeats, nulls and a long one."""
    draw = random.Random(seed)
    rows = []
    for conv in range(120):
        if conv % 11 == 5:
            continue
        for turn in range(draw.randrange(1, 14)):
            text = draw.choice(["yes", "no", "", None, "früh"])
            rows.append((conv, draw.choice([turn, turn, None, 3]), draw.choice(["user", "user", None]), text, "own column"))
    rows += [(500, turn, "user", draw.choice("ab"), None) for turn in range(700)]
    rows += [(501, turn, "user", row[3], None) for turn, row in enumerate(rows[-700:-300])]
    return rows + rows[:5] + [(None, 1, "user", "no conversation", None)]


def same(got, want):
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_one_of_whole_texts(spark, seed):
    rows = made_up_turns(seed)
    heads = {c: (c - c % 5, zlib.crc32(str(c).encode()) % 9) for c in {r[0] for r in rows if r[0] is not None} if c % 7}
    heads[501] = (500, 350)  # a long head
    table = spark.createDataFrame(rows, COLUMNS).repartition(4)
    given = spark.createDataFrame([(c, b, h) for c, (b, h) in heads.items()], "conv_id long, base_id long, head long")
    same(ct.conversation_trie(table, given).collect(), plain_trie(rows, heads))


def test_equal_fingerprints_of_different_turns_are_found(spark, monkeypatch):
    rows = made_up_turns(3)
    table = spark.createDataFrame(rows, COLUMNS)
    none = spark.createDataFrame([], "conv_id long, base_id long, head long")
    monkeypatch.setattr(ct, "PRIMES", (11, 13))  # far too few fingerprints
    monkeypatch.setattr(ct, "Random", lambda seed: type("Draw", (), {"randrange": lambda *_: 2 + seed})())
    with pytest.raises(RuntimeError):
        ct.conversation_trie(table, none, range(2))


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, base_id long, head long")
    assert ct.conversation_trie(spark.createDataFrame([], COLUMNS), none).collect() == []
    only = ct.conversation_trie(spark.createDataFrame([(7, None, None, None, None)], COLUMNS), none).collect()
    same(only, plain_trie([(7, None, None, None, None)], {}))
