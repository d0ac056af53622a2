"""Classifiers on held-out made-up texts, and odd inputs."""

import random

import pytest

from pyspark.sql import functions as F

from playrec.llm import language, quality

ALPHABETS = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "ung", "ei", "ber", "st"], "cc": ["ção", "ñi", "qué", "ar", "os"], "dd": ["ak", "ol", "im", "ut", "en"]}


def text_in(rng, lang, words):
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(k, text_in(rng, lang := "aa bb cc".split()[k % 3], rng.randint(3, 60)), lang, lang) for k in range(300)]
    rows += [(900, None, "aa", ""), (901, "", "bb", ""), (902, "12 + 3 !", None, ""), (903, "привет мир, как дела", None, ""), (904, text_in(rng, "cc", 50_000), None, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages(docs):
    model = language.train(docs, docs.doc_id % 2 == 0, per_language=30)
    found = {row.doc_id: row for row in language.predict_languages(docs, model).collect()}
    truth = {row.doc_id: row.score for row in docs.collect()}
    assert all(found[k].lang_pred == truth[k] and not found[k].rejected for k in range(1, 300, 2))
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902))
    assert found[903].rejected and found[904].lang_pred == "cc"
    kept = language.keep_known_languages(docs, model)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {*range(300), 904}


def test_an_unknown_language_of_the_same_script_is_rejected(docs):
    model = language.train(docs, docs.doc_id % 2 == 0)
    rng = random.Random(2)
    rejected = lambda lang, words: sum(model.predict(text_in(rng, lang, words))[2] for _ in range(100))
    assert rejected("dd", 20) >= 95 and rejected("dd", 60) >= 95
    assert all(rejected(lang, words) <= 2 for lang in ("aa", "bb", "cc") for words in (1, 3, 20, 60, 500))


def test_no_labelled_text_gives_no_language(docs):
    model = language.train(docs.where("lang IS NULL"))
    assert {row.lang_pred for row in language.predict_languages(docs, model).collect()} == {"und"}


def test_quality(spark, docs):
    shout = lambda text, k: " ".join(word.upper() + "!!" if k % 2 else word + " " + word for word in text.split())
    texts = {row.doc_id: row.text for row in docs.where("doc_id < 300").collect()}
    rows = [(k, shout(text, k) if k % 5 == 0 else text, "w") for k, text in texts.items()] + [(900, None, ""), (901, "", ""), (902, "word " * 100_000, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, weights string")
    labels = spark.createDataFrame([(k, int(k % 5 > 0), 0) for k in texts] + [(1, None, 0), (2, 7, 0)], "doc_id long, quality int, text int")
    weights = quality.train(frame, labels, labels.doc_id % 3 != 1)
    found = {row.doc_id: row for row in quality.score_quality(frame, weights).collect()}
    assert all(0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5) for row in found.values())
    held_out = range(1, 300, 3)
    assert sum(found[k].predicted == int(k % 5 > 0) for k in held_out) >= 0.95 * len(held_out)
    nothing = quality.score_quality(frame, quality.train(frame, labels.where("false")))
    assert {row.score for row in nothing.collect()} == {0.5}


def test_number_characters_are_no_letters():
    assert language.gram_counts("½ ² ³ 10") is None
    assert (language.gram_counts("ab½cd") == language.gram_counts("ab cd")).all()


def test_without_labelled_texts_all_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some plain text", None), (2, "½ 12", None), (3, None, None)], "doc_id long, text string, lang string")
    model = language.train(docs, F.lit(True))
    assert [r.doc_id for r in language.keep_known_languages(docs, model).collect()] == [1]
