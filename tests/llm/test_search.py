"""Neighbours, shards, benchmark leaks and personal data against plain Python."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from playrec.llm import decontamination, neighbours, sharding, surrogates
from playrec.llm.key_filter import with_likely_keys


@pytest.mark.parametrize("size", [3, 64])
def test_neighbours_equal_a_full_search(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "CANDIDATE_ROWS", 100)  # several blocks on both sides
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(600, size)).round(3) * rng.choice([0.001, 1, 50], size=(600, 1))
    vectors[100:140] = vectors[0]  # ties
    rows = [(k, v.tolist(), k) for k, v in enumerate(vectors)]
    bad = [None, [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, []]
    rows += [(1000 + 10 * k, v, 0) for k, v in enumerate(bad)] + [(None, [1.0] * size, 0), (2000, [1.0] * (size + 1), 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code int")
    found = defaultdict(list)
    for row in neighbours.nearest_vectors(frame, frame.where("vec_id % 10 = 0"), k=7).orderBy("query_id", "rank").collect():
        assert row.rank == len(found[row.query_id]) + 1
        found[row.query_id].append((row.vec_id, row.score))
    assert found.keys() == set(range(0, 600, 10))
    for query, got in found.items():
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        want = sorted((k for k in range(600) if k != query), key=lambda k: (-round(scores[k], 9), k))[:7]
        assert [k for k, _ in got] == want and np.allclose([s for _, s in got], scores[want])


def test_rows_that_repeat_a_querys_id_displace_no_neighbour(spark):
    vectors = np.random.default_rng(8).normal(size=(300, 8))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + 40 * [(k, (3 * vectors[k]).tolist()) for k in range(5)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in neighbours.nearest_vectors(frame, spark.createDataFrame(rows[:5], frame.schema), k=7).collect():
        found[row.query_id].append(row.score)
    for query in range(5):
        others = [v.dot(vectors[query]) * scale for k, v in enumerate(vectors) if k != query for scale in ([1] + [3] * 40 if k < 5 else [1])]
        assert np.allclose(sorted(found[query]), sorted(others)[-7:])


def test_few_and_no_candidates(spark):
    frame = spark.createDataFrame([(k, [1.0, k / 2]) for k in range(3)], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(frame, frame, k=20).count() == 6
    assert neighbours.nearest_vectors(frame.where("false"), frame, k=20).count() == 0
    assert neighbours.nearest_vectors(frame, frame.where("false"), k=20).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(5)
    rows = [(k, "é" * int(rng.paretovariate(1.1) * 20 % 900), rng.choice("ab") * 3, f"src{int(rng.paretovariate(1))}", 0) for k in range(4000)]
    rows += [(5000 + k, "copied text", "x", f"s{k % 3}", 0) for k in range(300)] + [(None, None, None, None, 0), (1, "", None, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    found = sharding.kd_shards(frame, shards=8).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r[0], len((r[1] or "").encode()) + 1) for r in rows)
    sizes, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for row in found:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        texts[row.text_crc32].add(row.shard)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) <= 1.03 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sum(len(shards) > 1 for shards in texts.values()) <= 1  # null and empty texts have one checksum


def test_sources_with_one_beginning_lie_in_few_shards(spark):
    rng = random.Random(6)
    rows = [(k, f"{k} " * rng.randint(1, 200), "en", f"https://www.host{k % 8}.example/") for k in range(4000)]
    rows += [(k, "long text " * 900 + str(k), "en", f"https://www.host{k % 8}.example/") for k in range(4000, 4080)]  # above a hundredth of a shard
    source = {row[0]: row[3] for row in rows}
    shards = defaultdict(set)
    for row in sharding.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=8).collect():
        shards[source[row.doc_id]].add(row.shard)
    assert sum(map(len, shards.values())) <= 8 * 4


def test_a_text_larger_than_a_shard_is_cut(spark):
    frame = spark.createDataFrame([(k, "same" * 50, "a", "b") for k in range(900)] + [(k, f"t{k}" * 20, "a", "b") for k in range(900, 1500)], "doc_id long, text string, lang string, source string")
    sizes = Counter()
    for row in sharding.kd_shards(frame, shards=4).collect():
        sizes[row.shard] += row.size
    assert len(sizes) == 4 and max(sizes.values()) <= 1.3 * min(sizes.values())
    assert sharding.kd_shards(frame.where("false"), shards=4).count() == 0


@pytest.mark.parametrize("words, changed", [(13, 2), (15, 3)])
def test_masks_find_every_overlap(words, changed):
    for gone in combinations(range(words), changed):
        assert any(not any(at + k in gone for k in mask) for mask in decontamination.MASKS for at in range(words - mask[-1]))


def test_short_items_are_found_with_every_allowed_change(spark):
    items = {n: [f"w{n}-{k}".replace("-", "x") for k in range(n)] for n in range(5, 15)}
    texts = [
        (n, " ".join(["before", *("other" if k in gone else word for k, word in enumerate(item)), "after"]))
        for n, item in items.items() for gone in combinations(range(1, n - 1), n // 5)
    ]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.leaked_items(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert Counter((r.doc_id, r.item_id, r.start, r.words) for r in found) == Counter((n, n, 1, n) for n, _ in texts)


def test_the_shortest_items_leak_as_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Forty-two!"), (2, "The answer is forty-two."), (3, "no"), (3, "No."), (4, None), (5, "42")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "forty two"), (8, "no"), (9, ""), (9, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, benchmark).collect()) == [(1, 7), (3, 8), (3, 8)]


def test_longest_overlap_equals_trying_all():
    rng = random.Random(2)
    for _ in range(300):
        equal = np.array([rng.random() < 0.7 for _ in range(rng.randint(1, 25))])
        best = max((b - a for a in range(len(equal)) for b in range(a + 1, len(equal) + 1) if equal[a] and equal[b - 1] and equal[a:b].mean() >= 0.8 - 1e-9), default=0)
        start, length, share = decontamination.longest_overlap(equal, 0.8)
        assert length == best and (not best or np.isclose(share, equal[start : start + length].mean()))


def test_leaks(spark):
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [prose(n) for n in (40, 16, 8, 3, 25)]
    changed = list(items[0])
    for at in (3, 11, 19, 27, 35):
        changed[at] = "other"
    join = " ".join
    docs = {
        0: join(prose(50) + items[0] + prose(20)), 1: join(prose(9) + changed), 2: join(items[1]).upper().replace(" ", ", "), 3: join(prose(5) + items[2] + prose(5)),
        4: join(items[3]), 5: join(prose(30) + items[4][:9] + prose(30)), 6: join(prose(100)), 7: None, 8: "", 9: join(prose(60_000) + items[4] + items[1]),
    }
    frame = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], "item_id long, text string, words string").withColumn("doc_id", frame_id())
    benchmark = spark.createDataFrame([(k, join(v)) for k, v in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in decontamination.leaked_items(frame, benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 0), (2, 1), (3, 2), (4, 3), (9, 4), (9, 1)}
    assert (found[0, 0].start, found[0, 0].words, found[0, 0].similarity) == (50, 40, 1.0)
    clean = decontamination.drop_leaked(frame, benchmark)
    assert clean.columns == frame.columns and sorted(row.doc_id for row in clean.collect()) == [5, 6, 7, 8]
    assert decontamination.leaked_items(frame, benchmark.where("false")).count() == 0


def frame_id():
    from pyspark.sql import functions as F

    return F.col("item_id")


# All personal data here is made up for the tests.
PRIVATE = [
    "Write to anna.b@firm.test or ANNA.B@FIRM.TEST.", "Call +1 (243) 555-5526 or +1 243 555 5526!", "Mrs. Clara Smith met Mr. Smith and Herr Müller.",
    'token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6", password=e3b3ed3cc8548923', "4417 7442 8035 1547, 4417744280351547 from 56.187.231.175", "Госпожа Иванова и Господин Петров",
]
CLEAN = ["Version 2.0 of 12 parts, 1999-2004.", "It met the Smith family.", None, "", "a@b", "x " * 50_000]


def test_personal_data(spark):
    frame = spark.createDataFrame([(k, text, "kept") for k, text in enumerate(PRIVATE + CLEAN + PRIVATE[:2])], "doc_id long, text string, new string")
    found = surrogates.replace_personal_data(frame, "key")
    assert found.columns == frame.columns
    new = {row.doc_id: row.text for row in found.collect()}
    assert [new[6 + k] for k in range(len(CLEAN))] == CLEAN and new[12] == new[0] and new[13] == new[1]
    first, second = re.findall(r"[\w.]+@[\w.]+\w", new[0])
    assert first == second.lower() and second.isupper() and "anna" not in first
    first, second = re.search(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4})!", new[1]).groups()
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second) != "12435555526"
    given, family, again, other = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+) and Herr (\w+)\.", new[2]).groups()
    assert given.endswith("na") and family == again != other and "Smith" not in new[2]
    assert re.fullmatch(r'token = "[0-9a-f]{40}", password=[0-9a-f]{16}', new[3]) and "0b96a8" not in new[3]
    first, second = re.fullmatch(r"(\d{4} \d{4} \d{4} \d{4}), (\d{16}) from 2[45]\d\.\d+\.\d+\.\d+", new[4]).groups()
    assert first.replace(" ", "") == second
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+енко и Господин [А-Я][а-я]+енко", new[5])
    assert surrogates.replace_personal_data(frame.where("false"), "key").count() == 0


def test_numbers_keep_their_identity_and_their_check_digit(spark):
    # The numbers are made up for the test.
    texts = ["+12435555526 or +1 243 555 5526, +35312345678 or +353 1 234 5678", "4417744280351547 but 4417744280351548"]
    new = {row.doc_id: row.text for row in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    for one, other in zip(*[iter(re.split(" or |, ", new[0]))] * 2):
        assert re.sub(r"\D", "", one) == re.sub(r"\D", "", other)
    assert re.fullmatch(r"\+1\d{10} or \+1 .*, \+353\d{8} or \+353 .*", new[0]) and "2435555526" not in new[0]
    card, other = new[1].split(" but ")
    digits = [int(d) * (2 - k % 2) for k, d in enumerate(card)]
    assert other == "4417744280351548" and card != "4417744280351547" and sum(d - 9 * (d > 9) for d in digits) % 10 == 0


def test_a_name_is_replaced_wherever_its_text_repeats_it(spark):
    # The people are made up for the test.
    texts = [
        "Smith's day: Mrs. Clara Smith wrote. Smith said, and Clara left the Smith-led Smithsonian.", "Mr. McDonald met Mr. O'Brien. O'Brien and McDonald spoke.",
        "Señora García-López y Señor Ruiz. García-López habla.", "Smith wrote to a@firm.test.", "Mr. Smith " + "X" * 100_000,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {row.doc_id: row.text for row in surrogates.replace_personal_data(frame, "key").collect()}
    first, given, family = re.fullmatch(r"(\w+)'s day: Mrs\. (\w+) (\w+) wrote\. \1 said, and \2 left the \1-led Smithsonian\.", new[0]).groups()
    assert first == family != "Smith" and given != "Clara"
    one, other = re.fullmatch(r"Mr\. (\w+) met Mr\. (\w+)\. \2 and \1 spoke\.", new[1]).groups()
    assert one != other and "Donald" not in new[1] and "Brien" not in new[1]
    assert re.fullmatch(r"Señora (\w+) y Señor \w+\. \1 habla\.", new[2]) and "García" not in new[2]
    assert new[3].startswith("Smith wrote to ") and "firm" not in new[3]
    assert "Smith" not in new[4]


def test_clashing_replacements_are_drawn_again(spark):
    values = spark.createDataFrame([("family", f"Name{k}") for k in range(3000)] + [("email", f"{c}@x.test") for c in "abcdefghijklmnopqrstuvwxyz"], "kind string, identity string")
    found = surrogates.distinct_replacements(values, "key").collect()
    assert len(found) == 3026 and len({(row.kind, row.new) for row in found}) == 3026


def test_likely_keys_lose_none(spark):
    rows = spark.range(-5000, 5000).selectExpr("xxhash64(id) AS key", "id")
    keys = rows.where("id % 50 = 0").select("key")
    left = with_likely_keys(rows, keys, "key")
    assert left.columns == rows.columns and left.join(keys, "key").count() == 200 and left.count() < 300
