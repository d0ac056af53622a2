"""Training documents that quote benchmark items, found by spaced seeds.

A seed is a fixed mask over neighbouring words.  Only the words under its ones
are hashed, so a hit survives a changed word at the position it skips.  Hashes
of the documents are joined with those of the benchmark.  Around each hit
the texts are compared word by word on the same alignment, which tells a quoted
passage, with some words substituted, from a common phrase.

The two masks together find every overlap of 13 words with 2 substitutions and
every one of 15 words with 3.  Shorter items have two shorter masks as well, and
the shortest are compared as whole texts.

One pass over the documents serves a benchmark of any size.  Tasks get a bitmap
of the benchmark's hashes, whose size is fixed, and pass on only the passages
around hashes that it knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from playrec.llm.words import WordNumbers
from playrec.llm.worker_store import held
from playrec.operators.skew import salted_join
from playrec.session import work_dir

MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
#: Masks for items of fewer than SHORT words, in which the others may not fit between substitutions.
SHORT_MASKS, SHORT = ((0, 1, 2), (0, 1, 3)), 13
#: Shorter items cannot be told from ordinary phrases, so they count only as a whole text.
LEAST_WORDS = 5
#: Bits of the bitmap of known hashes: 8 MB.
BITS, BUCKET = 1 << 26, 1 << 15

ITEMS = "item long, item_id long, words binary, at array<long>, hash array<long>"
PASSAGES = "doc long, doc_id long, text_key string, start long, words binary, at array<long>, hash array<long>"
LEAKS = "doc long, doc_id long, text_key string, item long, item_id long, start long, words long, similarity double"


def _numbers() -> WordNumbers:
    return held("benchmark words", lambda: WordNumbers(r"\w+"))


def word_numbers(text: str | None) -> np.ndarray:
    """The lower-cased words of a text as numbers; marks between words don't count."""
    return _numbers().of((text or "").lower())


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the masked words at each position that the mask fits."""
    n = len(words) - mask[-1]
    if n <= 0:
        return np.empty(0, np.int64)
    found = np.full(n, len(mask) + mask[-1], np.int64)
    for at in mask:
        found = (found ^ words[at : at + n]) * np.int64(0x2545F4914F6CDD1D)
        found ^= found >> 29
    return found


def all_seeds(words: np.ndarray, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's seeds, with those of short items if ``short``.

    A text of fewer than LEAST_WORDS words has one seed, all of it.
    """
    if len(words) < LEAST_WORDS:
        whole = seeds(words, tuple(range(len(words)))) ^ 1 if len(words) else words
        return np.zeros(len(whole), np.int64), whole
    found = [seeds(words, mask) for mask in MASKS + (SHORT_MASKS if short else ())]
    return np.concatenate([np.arange(len(x)) for x in found]), np.concatenate(found)


def longest_overlap(equal: np.ndarray, similarity: float) -> tuple[int, int, float]:
    """First position, length and share of equal words of the longest stretch that is similar enough.

    The stretch begins and ends with an equal word.
    """
    ones = np.flatnonzero(equal)
    if not len(ones):
        return 0, 0, 0.0
    # A stretch from ones[i] to ones[j] is similar if gain[j] + 1 - similarity... >= the same at i.
    rank = np.arange(len(ones))
    head = rank - similarity * ones
    tail = rank + 1 - similarity * (ones + 1)
    # The first start no higher than each end: running minima of head fall, so they can be searched.
    falling = np.minimum.accumulate(head)
    i = np.searchsorted(-falling, -(tail + 1e-9))
    i = np.minimum(i, rank)
    length = ones - ones[i] + 1
    j = int(np.argmax(length))
    return int(ones[i[j]]), int(length[j]), float((j - i[j] + 1) / length[j])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, types[kind]) for name, kind in (column.split(" ") for column in columns.split(", "))])


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int | None, str | None]]]:
    """Each batch's ids and texts, with a number for every row."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        yield [(row + k, own_id, text.as_py()) for k, (own_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1)))]
        row += batch.num_rows


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and seeds of benchmark items."""
    for batch in _numbered(batches):
        rows = []
        for item, item_id, text in batch:
            words = word_numbers(text)
            at, found = all_seeds(words, len(words) < SHORT)
            rows.append((item, item_id, words.tobytes(), at, found))
        if rows:
            yield _batch(rows, _arrow(ITEMS))


def passages(words: np.ndarray, known: np.ndarray, short: bool, longest: int) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Stretches of a text around its ``known`` seeds, wide enough for an item of ``longest`` words: start, words, and the seeds' positions and hashes."""
    at, found = all_seeds(words, short)
    place = found & (BITS - 1)
    likely = np.flatnonzero(known[place >> 3] >> (place & 7).astype(np.uint8) & 1)
    likely = likely[np.argsort(at[likely], kind="stable")]
    at, found = at[likely], found[likely]
    for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * longest) + 1):
        if len(own):
            start = max(0, int(at[own[0]]) - longest)
            yield start, words[start : int(at[own[-1]]) + longest].tobytes(), at[own], found[own]


def _known_hashes(seeds: DataFrame) -> np.ndarray:
    """A bitmap of all hashes, built by the tasks in pieces of 4 KB."""
    place = F.pmod("hash", F.lit(BITS))
    pieces = seeds.select(F.floor(place / BUCKET).alias("bucket"), (place % BUCKET).alias("bit")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    known = np.zeros(BITS // 8, np.uint8)
    for row in pieces.collect():
        known[row.bucket * BUCKET // 8 :][: BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return known


def _leaks(docs: DataFrame, benchmark: DataFrame, least: int, similarity: float) -> DataFrame:
    """The longest overlap of each document row with each benchmark row, if it is long enough."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "benchmark")
    benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(_items, ITEMS).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items").where("size(hash) > 0")
    item_seeds = items.select("item", F.explode(F.arrays_zip("at", "hash")).alias("seed")).select("item", F.col("seed.at").alias("place"), "seed.hash")
    length = F.octet_length("words") / 8
    longest, shortest = items.where(length >= LEAST_WORDS).agg(F.max(length), F.min(length)).first()
    longest, short = int(longest or LEAST_WORDS), shortest is not None and shortest < SHORT
    known = spark.sparkContext.broadcast(_known_hashes(item_seeds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _numbered(batches):
            rows = [
                (doc, doc_id, md5(text.encode()).hexdigest(), *passage)
                for doc, doc_id, text in batch if text for passage in passages(word_numbers(text), known.value, short, longest)
            ]
            if rows:
                yield _batch(rows, _arrow(PASSAGES))

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, PASSAGES).write.parquet(f"{folder}/passages")
    found = spark.read.parquet(f"{folder}/passages")
    hits = found.select("doc", "start", F.explode(F.arrays_zip("at", "hash")).alias("seed")).select("doc", "start", F.col("seed.at").alias("at"), "seed.hash")
    aligned = salted_join(hits, item_seeds, ["hash"], spread_by=["doc", "at"]).select("doc", "start", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()
    pairs = aligned.join(items.select("item", "item_id", F.col("words").alias("own")), "item").join(found.drop("at", "hash"), ["doc", "start"])
    # What the item and the passage have in common when the item begins at word ``shift`` of the document.
    skipped = F.greatest(F.col("start") - F.col("shift"), F.lit(0))
    first = (F.col("shift") + skipped - F.col("start")) * 8 + 1
    pairs = pairs.select(
        "doc", "doc_id", "text_key", "item", "item_id", (F.col("shift") + skipped).alias("first"), (F.octet_length("own") / 8).cast("long").alias("length"),
        F.substr("own", (skipped * 8 + 1).cast("int")).alias("own"), F.substr("words", first.cast("int"), F.octet_length("own")).alias("words"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *ids, first, length, own, words in zip(*(column.to_pylist() for column in batch.columns)):
                n = min(len(own), len(words)) // 8
                start, n, share = longest_overlap(np.frombuffer(own, np.int64, n) == np.frombuffer(words, np.int64, n), similarity)
                if n >= min(least, length):
                    rows.append((*ids, first + start, n, share))
            if rows:
                yield _batch(rows, _arrow(LEAKS))

    best = F.max(F.struct("words", "similarity", (-F.col("start")).alias("start"))).alias("best")
    leaks = pairs.mapInArrow(compare, LEAKS).groupBy("doc", "doc_id", "text_key", "item", "item_id").agg(best)
    return leaks.select("doc_id", "text_key", "item_id", (-F.col("best.start")).alias("start"), "best.words", "best.similarity")


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: int = 13, similarity: float = 0.8) -> DataFrame:
    """Benchmark items that documents quote.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  An item leaks if ``least`` words in a
    row, or all of a shorter item, stand in the document with a share of
    ``similarity`` equal.  Case and punctuation don't count.  Items of fewer than
    ``LEAST_WORDS`` words leak only if they are the whole document.  Null and empty
    texts hold nothing, and repeated rows are reported one by one.  An empty table on
    either side gives an empty result.

    Returns ``doc_id``, ``item_id``, ``start`` (words before the overlap),
    ``words`` and ``similarity`` of the longest overlap.
    """
    return _leaks(docs, benchmark, least, similarity).drop("text_key")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least: int = 13, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text quotes a benchmark item, judged as in :func:`leaked_items`.

    All columns stay as they are; rows with a null or empty text stay too.
    """
    folder = work_dir(docs.sparkSession, "leaked-texts")
    rows = docs.select(F.lit(None).alias("doc_id"), "text")
    _leaks(rows, benchmark, least, similarity).select("text_key").distinct().write.parquet(folder)
    leaked = docs.sparkSession.read.parquet(folder)
    return docs.join(leaked, F.md5(docs["text"].cast("string").cast("binary")) == leaked["text_key"], "left_anti")
