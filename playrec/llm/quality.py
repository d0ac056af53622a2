"""Text quality by logistic regression on hashed word n-grams.

Words, pairs of words and the shapes of three words in a row (lower case, upper
case, number, mark, the same word again) are hashed to weights.  The weights
are learned with the follow-the-regularised-leader update, which keeps those
of rare features at zero, and a text's score is the sparse product of its
features with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from playrec.llm.words import WordNumbers
from playrec.llm.worker_store import held

DIMENSIONS = 1 << 18
SCORED = "doc_id long, score double, predicted int"

#: Shape of a word that repeats the one before it.
AGAIN = 7


def _shape(word: str) -> int:
    if not word[0].isalnum():
        return 0 if word in {".", ",", "?", "!", ";", ":", "'", '"', "-", "(", ")"} else 1
    if word.isdigit():
        return 2
    if word.islower():
        return 3
    if len(word) > 1 and word.isupper():
        return 4
    return 5 if word.istitle() else 6


def _numbers() -> WordNumbers:
    """A word's hash without case, with its shape in the lowest three bits."""
    return held("words with shapes", lambda: WordNumbers(r"\w+|[^\w\s]+", lambda word: xxhash.xxh64_intdigest(word.lower()) >> 4 << 3 | _shape(word)))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their values, which have length 1 together; the first is the bias."""
    numbers = _numbers().of(text or "")
    words, shapes = numbers >> 3, numbers & 7
    shapes[1:][words[1:] == words[:-1]] = AGAIN
    pairs = words[:-1] * np.int64(0x1F123BB5) ^ words[1:]
    threes = shapes[:-2] << 6 | shapes[1:-1] << 3 | shapes[2:]
    mixed = np.concatenate([words * 3, pairs * 3 + 1, threes * 3 + 2]) * np.int64(0x2545F4914F6CDD1D)
    found, counts = np.unique(mixed >> 40 & (DIMENSIONS - 1), return_counts=True)
    values = np.sqrt(counts) / np.sqrt(max(1, counts.sum()))
    keep = found > 0
    return np.concatenate([[0], found[keep]]), np.concatenate([[1.0], values[keep]])


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights learned from (features, values, label 0 or 1), taken in order ``rounds`` times."""
    z, n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)

    def weights(at):
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(rounds):
        for at, values, label in rows:
            own = weights(at)
            slope = (_probability(own @ values) - label) * values
            squares = slope * slope
            z[at] += slope - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * own
            n[at] += squares
    return weights(slice(None))


def _probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = 8000) -> np.ndarray:
    """Weights learned from at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are
    ignored), of which those count for which ``usable`` holds.  Rows are chosen
    by a hash of ``doc_id``.  The sample is learned from in one task.  Without
    any labelled document all weights are 0 and every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1))
    known = known if usable is None else known.where(usable)
    chosen = known.select("doc_id", F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [(*features(text), label) for batch in batches for text, label in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_arrays([pa.array([fit(sample).astype("<f4").tobytes()], pa.binary())], names=["weights"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1)
    ordered = sample.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "quality")
    learned = ordered.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned.weights, "<f4") if learned else np.zeros(DIMENSIONS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (how likely the text is good, 0 to 1) and ``predicted`` (1 from 0.5 on).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have no features but the bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_probability(shared.value[at] @ values) for at, values in (features(text.as_py()) for text in batch.column(1))]
            columns = [batch.column(0), pa.array(found, pa.float64()), pa.array([int(x >= 0.5) for x in found], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCORED)
