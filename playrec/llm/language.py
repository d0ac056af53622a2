"""Language of a text by the nearest of several centroids for each language.

A text becomes a vector of hashed character n-grams, weighted by TF-IDF and
scaled to length 1.  The training texts of each language are clustered, since
one language holds several kinds of text, and a new text takes the language of
the centroid with the largest cosine.  A text that is farther from all
centroids than nearly all known texts of its length is in no language the model
knows and is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

UNKNOWN = "und"
DIMENSIONS = 1 << 13
GRAMS = (1, 2, 3)
#: Characters hashed at a time.
PART = 1 << 20
#: Characters to which training texts are cut to learn how near texts of each length lie.
CUTS = (8, 16, 32, 64, 128, 512, 2048)

_NO_LETTERS = re.compile(r"[\W\d_]+")
PREDICTED = "doc_id long, lang_pred string, score double, rejected boolean"


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of a text's lower-cased letters; None without letters."""
    words = _NO_LETTERS.sub(" ", (text or "").lower())
    # The pattern leaves characters such as fractions, which are numbers but no digits.
    if not words.replace(" ", "").isalpha():
        words = words.translate({ord(c): " " for c in set(words) if not c.isalpha()})
    words = words.strip()
    if not words:
        return None
    letters = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    counts = np.zeros(DIMENSIONS)
    for n in GRAMS:
        for at in range(0, len(letters) - n + 1, PART):
            part = letters[at : at + PART + n - 1]
            code = np.full(len(part) - n + 1, n, np.uint64)
            for k in range(n):
                code = (code ^ part[k : k + len(code)]) * np.uint64(0x9E3779B97F4A7C15)
                code ^= code >> np.uint64(32)
            counts += np.bincount((code & np.uint64(DIMENSIONS - 1)).astype(np.int64), minlength=DIMENSIONS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, and the smallest cosines accepted for texts of some sizes (logarithms of n-gram counts)."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    sizes: np.ndarray
    least: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) * self.weights)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its cosine from 0 to 1, and whether the text is rejected."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, counts is None
        near = self.centroids @ self.vector(counts)
        best = int(np.argmax(near))
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(near[best] < np.interp(np.log(counts.sum()), self.sizes, self.least))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means on the unit sphere, started from vectors far from each other."""
    chosen = [0]
    for _ in range(1, min(k, len(vectors))):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.stack([_unit(vectors[own == c].mean(axis=0)) if (own == c).any() else centroids[c] for c in range(len(centroids))])
    return centroids


def _least_cosines(texts: list[str], vectors: np.ndarray, labels: np.ndarray, weights: np.ndarray, clusters: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of texts and the smallest cosine to accept at each, from texts that the centroids were not learned from."""
    half = np.arange(len(texts)) % 2
    sizes, near = [[] for _ in CUTS], [[] for _ in CUTS]
    for h in (0, 1):
        learned = [_clusters(vectors[own], clusters) for x in sorted(set(labels)) if (own := (labels == x) & (half != h)).any()]
        if not learned:
            continue
        centroids = np.concatenate(learned)
        for text in texts[h::2]:
            for c, cut in enumerate(CUTS):
                if len(text) >= cut and (counts := gram_counts(text[:cut])) is not None:
                    sizes[c].append(np.log(counts.sum()))
                    near[c].append((centroids @ _unit(np.sqrt(counts) * weights)).max())
    known = [(np.median(x), slack * np.quantile(y, 0.005)) for x, y in zip(sizes, near) if x]
    at, least = zip((0.0, 0.0), *known)
    return np.array(at), np.array(least)


def train(docs: DataFrame, usable: Column | None = None, per_language: int = 400, clusters: int = 4, slack: float = 0.9) -> LanguageModel:
    """Learn from up to ``per_language`` rows of each ``lang`` for which ``usable`` holds.

    Rows are chosen by a hash of ``doc_id``, so the choice doesn't depend on
    how they are stored.  Each half of them is compared with centroids of the other
    half, whole and cut short.  A text is accepted if its cosine is at least
    ``slack`` times the one that all but 0.005 of those of its length reach.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known if usable is None else known.where(usable)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).orderBy("lang", F.xxhash64("doc_id"))

    languages, counts, texts = [], [], []
    for row in rows.toLocalIterator():
        if (found := gram_counts(row.text)) is not None:
            languages.append(row.lang)
            counts.append(np.sqrt(found).astype(np.float32))
            texts.append(row.text[: CUTS[-1]])
    if not counts:
        return LanguageModel(np.ones(DIMENSIONS), np.empty((0, DIMENSIONS)), (), np.zeros(1), np.zeros(1))
    roots = np.stack(counts)
    weights = np.log((1 + len(roots)) / (1 + (roots > 0).sum(axis=0))) + 1
    vectors, labels = _unit(roots * weights.astype(np.float32)), np.array(languages)
    centroids, names = [], []
    for language in sorted(set(languages)):
        middle = _clusters(vectors[labels == language], clusters)
        centroids.append(middle)
        names += [language] * len(middle)
    return LanguageModel(weights, np.concatenate(centroids), tuple(names), *_least_cosines(texts, vectors, labels, weights, clusters, slack))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine) and ``rejected`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A text
    that is null or has no letters is ``und`` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            language, score, rejected = zip(*found) if found else ((), (), ())
            columns = [batch.column(0), pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, PREDICTED)


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows that the model rejects; all columns stay as they are.

    A model that was trained without labelled texts knows no language.  It rejects only texts without letters.
    """
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not shared.value.predict(x.as_py())[2] for x in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
