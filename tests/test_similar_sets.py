"""The join of similar sets against a comparison of all pairs."""

import random

import pytest

from playrec.operators import similar_sets as S


def made_up_sets(seed):
    """Sets of letters and numbers with near copies, made up for the test; ``common`` is in nearly all."""
    draw = random.Random(seed)
    sets = {}
    for k in range(0, 240, 3):
        one = {"common", *(f"p{int(draw.paretovariate(0.6))}" for _ in range(draw.randrange(1, 25)))}
        sets[k] = one
        sets[k + 1] = one ^ {f"x{draw.randrange(9)}"} if draw.random() < 0.7 else set(one)
        sets[k + 2] = set(draw.sample(sorted(one), max(1, len(one) - 3)))
    return sets | {1000: set(), 1001: set()}


@pytest.mark.parametrize("similarity", [0.5, 0.7, 0.8, 1.0])
@pytest.mark.parametrize("part", [7, 2000])
def test_pairs_equal_a_comparison_of_all(spark, monkeypatch, similarity, part):
    monkeypatch.setattr(S, "PART", part)
    sets = made_up_sets(4)
    rows = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "id long, pieces array<string>")
    got = S.similar_sets(rows, similarity).collect()
    want = {}
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and len(x & y) / len(x | y) >= similarity:
                want[a, b] = len(x & y) / len(x | y)
    assert len(got) == len(want) > 20
    assert {(r["a"], r["b"]): r["similarity"] for r in got} == want
    grouped = S.similar_sets(rows.selectExpr("*", "id div 3 AS group"), similarity).collect()
    assert {(r["a"], r["b"]) for r in grouped} == {(a, b) for a, b in want if a // 3 != b // 3}


def test_sets_with_little_in_common_are_not_kept_as_pairs(spark):
    rows = [(k, ["shared", *(f"{k}-{n // 2 if k % 2 else n}" for n in range(0, 40, 2))]) for k in range(100)]
    rows = [(k, [*pieces, *(f"pair {k // 2} {n}" for n in range(3))]) for k, pieces in rows]
    sets = spark.createDataFrame(rows, "id long, pieces array<string>")
    assert S.likely_pairs(sets, 0.2).count() == 0 and S.similar_sets(sets, 0.05).count() >= 50
