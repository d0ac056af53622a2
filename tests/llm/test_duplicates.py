"""Near duplicates by fingerprint and by line, against comparisons of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from playrec.llm import line_dedup, simhash
from playrec.llm.components import connected_components
from playrec.llm.key_filter import parted_by_keys
from playrec.operators import similar_sets


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(n, near):
    """The smallest member of each row's group."""
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if label[i] != label[j] and near(i, j):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("text", ["", None, " \t\n", "one", "One TWO three", "a b c d", "a b c d e a b c d e", "É é x \x1c y z", "w " * 70_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 3, 4, 5, 7])
def test_close_fingerprints_are_connected(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "HOME_ROWS", 8)  # so that dense anchors are split
    rng = random.Random(max_bits)
    values = {0}
    for center in [rng.getrandbits(64) for _ in range(12)]:
        for _ in range(25):
            values.add(center := center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits + 2))))
    dense = rng.getrandbits(64)
    values |= {dense ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)}
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits)
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(bits(row.a, row.b) <= max_bits for row in links.collect())
    found = {row.node: row.component for row in connected_components(links).collect()}
    want = groups(len(values), lambda i, j: bits(values[i], values[j]) <= max_bits)
    assert [found.get(v, v) for v in values] == [values[k] for k in want]


def test_copies_share_a_component_and_one_stays(spark):
    long = " ".join(f"word{k}" for k in range(400))
    texts = [long, "something else altogether here now", long.upper(), long + " more", None, "", "  ", long]
    docs = spark.createDataFrame([(k + 10, text, "x") for k, text in enumerate(texts)] + [(10, long, "y"), (None, long, "z")], "doc_id long, text string, component string")
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert found == {10: 10, 11: 11, 12: 10, 13: 10, 14: 14, 15: 14, 16: 14, 17: 10, None: 10}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(row.component + str(row.doc_id) for row in left.collect()) == ["x10", "x11", "x14", "y10", "zNone"]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_chain_a_star_and_nulls(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(1000, 1100)]
    links = spark.createDataFrame(chain + star + [(5, 5), (None, 3), (7, 1000)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 7 for k in range(1000, 1100)}


def plain_lines(docs):
    shingles = lambda text: {text[i : i + 8] for i in range(max(1, len(text) - 7))}
    lines = [line for _, text in docs for line in (text or "").split("\n") if line.strip()]
    sets = [shingles(line) for line in lines]
    group = groups(len(lines), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    seen, at, out = set(), iter(group), {}
    for doc_id, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            if line.strip():
                label = next(at)
                if label in seen:
                    continue
                seen.add(label)
            kept.append(line)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_lines_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9))) for _ in range(300)]
    lines = [" ".join(rng.choices(words, k=rng.choice([1, 2, 8, 30, 80]))) for _ in range(60)]
    docs = []
    for doc_id in range(80):
        own = []
        for line in rng.choices(lines, k=rng.randint(0, 6)):
            if rng.random() < 0.5:  # one word of a copy differs
                parts = line.split(" ")
                parts[rng.randrange(len(parts))] = rng.choice(words)
                line = " ".join(parts)
            own += [line] + [""] * (rng.random() < 0.2)
        docs.append((doc_id, "\n".join(own)))
    docs += [(80, None), (81, "x"), (82, "x"), (83, "\n\n"), (84, "long " * 30_000)]
    frame = spark.createDataFrame([(*row, "kept") for row in docs], "doc_id long, text string, gone string").repartition(3)
    found = line_dedup.dedup_lines(frame)
    assert found.columns == frame.columns
    want, got = plain_lines(docs), {row.doc_id: row.text for row in found.collect()}
    assert got.keys() == want.keys()
    # Banding may miss a pair now and then.
    assert sum(got[k] != want[k] for k in want) <= 2
    emptied = {row.doc_id for row in line_dedup.dedup_lines(frame, keep_emptied=False).collect()}
    assert 82 not in emptied and {80, 81, 83, 84} <= emptied
    assert line_dedup.dedup_lines(frame.where("false")).count() == 0


def test_lines_that_differ_late_in_their_words_stay(spark):
    lines = ["Introduction", "Introducing", "10000000000000017", "10000000000999999", "Introduction"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [row.text for row in line_dedup.dedup_lines(docs).orderBy("doc_id").collect()] == [*lines[:4], ""]


def test_blank_lines_stay_whatever_their_white_space(spark):
    docs = spark.createDataFrame([(1, "one\r\n\r\ntwo\r\n\r\n \t\n\n"), (2, "\r\n\r\none\r\n")], "doc_id long, text string")
    assert [r.text for r in line_dedup.dedup_lines(docs).orderBy("doc_id").collect()] == ["one\r\n\r\ntwo\r\n\r\n \t\n\n", "\r\n\r\n"]


def test_pairs_among_many_lines_of_one_kind_are_found(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "PART", 50)  # so that common shingles are cut
    rng = random.Random(6)
    drawn = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    common, lines = drawn(200), []
    for _ in range(250):
        own = drawn(50)
        lines += [common + own + drawn(4), common + own + drawn(4)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {row.doc_id: row.text for row in line_dedup.dedup_lines(docs).collect()}
    assert found == plain_lines(list(enumerate(lines)))


def test_rows_are_parted_by_keys_without_loss(spark):
    rows = spark.createDataFrame([(k, f"t{k}") for k in [*range(-50, 50), None, None, 7]], "id long, text string")
    likely, others = parted_by_keys(rows, spark.createDataFrame([(7,), (-3,)], "id long"), "id")
    assert sorted(r.text for r in likely.collect()) == ["t-3", "t7", "t7"]
    assert likely.count() + others.count() == 103 and others.where("id IS NULL").count() == 2
    likely, others = parted_by_keys(rows, rows.where("false"), "id")
    assert likely.count() == 0 and others.count() == 103
