"""The mix of sources: its targets, its repeats and its place for every word."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playrec.llm import mixing

COLUMNS = "doc_id long, source string, text string, size string"


@pytest.mark.parametrize("length", [1, 2, 7, 100, 4099])
def test_every_number_has_a_place_of_its_own(spark, length):
    rows = spark.range(length).select(mixing.shuffled("id", f"{length}L", "7L").alias("a"), mixing.shuffled("id", f"{length}L", "8L").alias("b")).collect()
    assert sorted(r["a"] for r in rows) == sorted(r["b"] for r in rows) == list(range(length))
    if length > 50:
        assert sum(r["a"] == k for k, r in enumerate(rows)) < 10
        assert [r["a"] for r in rows] != [r["b"] for r in rows]


def plain_targets(sources, most=3):
    """Sizes and weights by source to targets, sharing what is above the limits again and again."""
    targets = dict.fromkeys(sources, 0.0)
    left = float(sum(size for size, _ in sources.values()))
    while left > 1e-6:
        free = {s: w for s, (size, w) in sources.items() if targets[s] < most * size - 1e-9 and w}
        if not free:
            break
        share, left = left / sum(free.values()), 0.0
        for s, w in free.items():
            wanted = targets[s] + share * w
            targets[s] = min(wanted, most * sources[s][0])
            left += wanted - targets[s]
    return targets


@pytest.mark.parametrize(
    "sources",
    [
        {"a": (100, 1), "b": (5, 2), "c": (1, 3), "d": (50, 1), "e": (0, 2)},
        {"a": (1000, 1)},
        {"a": (10, 0), "b": (10, 1)},
        {"a": (0, 1)},
    ],
)
def test_targets(spark, sources):
    rows = spark.createDataFrame([(s, size, w) for s, (size, w) in sources.items()], "source string, size long, weight long")
    assert {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()} == pytest.approx(plain_targets(sources))


def made_up_documents():
    """Documents of a large, some small and an unnamed source, made up for the test."""
    rows = [(k, "large", " ".join(f"w{k}" for _ in range(k % 700)), None) for k in range(400)]
    rows += [(1000 + k, "small", "\tone two\n" * (k % 90), None) for k in range(60)]
    rows += [(2000 + k, None, "a b c d " * 100, None) for k in range(30)]
    rows += [(3000, "tiny", "some few words", None), (3001, "empty", "", None), (3002, "empty", None, None), (3003, "unweighted", "not wanted", None)]
    return rows + [(3004, "small", "repeated " * 500, None)] * 3 + [(None, "small", "no id " * 50, "x")]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(made_up_documents(), COLUMNS)
    weights = spark.createDataFrame([("large", 1), ("small", 2), (None, 3), ("tiny", 1), ("empty", 5)], "source string, weight long")
    return docs, weights, mixing.mix_sources(docs, weights)


def test_each_source_meets_its_target(spark, mixed):
    docs, weights, mix = mixed
    rows = mixing.taken_words(mix).collect()
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in rows) == Counter(
        (doc_id, source, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for doc_id, source, text, _ in made_up_documents()
    )
    taken, target, sizes = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert all(r["source_size"] == sizes[r["source"]] for r in rows)
    weight = {r["source"]: r["weight"] for r in weights.collect()}
    assert target == pytest.approx(plain_targets({s: (sizes[s], weight.get(s, 0)) for s in sizes}))
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK for s in sizes)


def test_spans_fill_the_blocks_they_were_cut_from(mixed):
    _, _, mix = mixed
    slots, times = defaultdict(int), Counter()
    for r in mix.spans.collect():
        slots[r["shard"], r["slot"]] += r["words"]
        times.update((r["source_no"], r["begins"] + k) for k in range(r["first"], r["first"] + r["words"]))
    assert max(slots.values()) == mixing.BLOCK
    assert sum(n < mixing.BLOCK for n in slots.values()) <= 3 * 5  # the short last blocks
    # All words of a source come equally often, but for one time.
    for source in {s for s, _ in times}:
        counts = {n for (s, _), n in times.items() if s == source}
        assert max(counts) - min(counts) <= 1


def test_slots_are_not_broadcast(mixed, capsys):
    _, _, mix = mixed
    mix.spans.explain()
    assert re.search(r"SortMergeJoin \[source_no#\d+L?, block#", capsys.readouterr().out)


def test_same_mix_again(spark, mixed):
    docs, weights, mix = mixed
    again = mixing.mix_sources(docs.repartition(5, F.rand(3)), weights)
    assert sorted(map(str, again.spans.collect())) == sorted(map(str, mix.spans.collect()))
    other = mixing.mix_sources(docs, weights, seed=2)
    assert sorted(map(str, other.spans.collect())) != sorted(map(str, mix.spans.collect()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], COLUMNS)
    mix = mixing.mix_sources(docs, spark.createDataFrame([], "source string, weight long"))
    assert mixing.taken_words(mix).collect() == [] and mix.spans.collect() == []
