"""Collocations against a count of every phrase, one by one."""

import random
import re
from collections import Counter

import pytest

from playrec.llm import phrase_words, phrases

COLUMNS = "lang string, text string, words string"


def plainly(rows, min_count, best):
    """The same result from a dictionary of all phrases."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts[lang, tuple(words[i : i + k])] += 1
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    hidden = set()
    for (lang, words), f in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                if 100 * f >= 100 * counts[lang, words[i : i + k]]:
                    hidden.add((lang, words[i : i + k]))
    found = {}
    for (lang, words), a in candidates.items():
        if (lang, words) in hidden:
            continue
        n, cuts = totals[lang], []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * n // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, n))
    return {
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, some in found.items()
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(some)[:best], 1)
    }


def made_up_texts(seed):
    """Texts from a small vocabulary with a few fixed phrases, made up for the test."""
    draw = random.Random(seed)
    words = ["a", "B", "the", "über", "Éa", "x1", "of", "日本", "n't", "--", "in one"]
    fixed = ["state of the Art", "a b a b a", "über über über"]
    for _ in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randrange(60))]
        yield draw.choice(["en", "de", None, ""]), "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for p in parts)
    yield from [("en", None), ("en", ""), (None, " . \n"), ("de", "word"), ("en", "a b a b a"), ("en", "a b a b a"), ("long", "to be or not " * 5000)]


@pytest.mark.parametrize("best", [2000, 7])
def test_phrases_equal_a_plain_count(spark, best):
    rows = list(made_up_texts(1))
    docs = spark.createDataFrame([(lang, text, "own column") for lang, text in rows], COLUMNS).repartition(3)
    got = [tuple(row) for row in phrases.collocations(docs, min_count=20, best=best).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plainly(rows, 20, best)


def test_slices_cut_no_piece(monkeypatch):
    monkeypatch.setattr(phrase_words, "SLICE", 50)
    texts = ["one two, three. " * 30, "no end in sight " * 20, None, "", "short", "x" * 200 + ".", "a, b"]
    parts = list(phrase_words.slices(texts))
    assert len(parts) > 10
    read = lambda text: [p.split() for p in re.split(r"[.,\n]", text) if p.split()]
    assert sorted(p for part in parts for p in read(part.decode())) == sorted(p for text in texts for p in read(text or ""))


def test_products_beyond_64_bits(spark, monkeypatch):
    """Counts as large as those of 100 TB of text still give the exact score."""
    a, n, l, r = 9_000_000_000_001, 30_000_000_000_007, 9_100_000_000_003, 9_200_000_000_009
    counts = spark.createDataFrame([("en", 0, "", n), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)], "lang string, words int, phrase string, f long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, min_count: counts)
    assert phrases.collocations(counts).first()["score"] == 1000 * a * n // (l * r)


def test_no_texts(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(spark.createDataFrame([(None, None, None)], COLUMNS)).collect() == []
