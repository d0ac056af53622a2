"""Phrases whose words stand together more often than chance would have it.

Each word starts one window: itself and the words that follow it in the same
piece of text, five at most, padded with nulls.  Only these windows are
counted.  A ROLLUP over their columns then adds up the counts of all shorter
prefixes, and since every phrase is the prefix of some windows, that gives the
count of every phrase without counting each length by itself.

A frequent phrase has only frequent word pairs, so a first pass counts pairs by
hash and marks the frequent ones in a bitmap of fixed size.  Windows end where a
pair is not marked.  That changes no frequent phrase's count, but leaves few
different windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from playrec.llm.phrase_words import Words, mixed, slices, words_of
from playrec.session import work_dir

LONGEST = 5
WORDS = [f"w{k + 1}" for k in range(LONGEST)]
#: Texts that a task holds as Python strings at once.
ROWS = 2000
#: Bits of the bitmap of frequent pairs, 8 MB in all.  With very many such pairs it passes more, but loses none.
MARKS = 1 << 26
#: Bits in one row of the bitmap, as Spark's bitmap functions cut it.
ROW_BITS = 1 << 15

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, Words]]:
    """The words of each language's texts, some at a time, with the language's own number."""
    for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
        texts = defaultdict(list)
        for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
            texts[lang].append(text)
        for lang, some in texts.items():
            number = np.uint64(xxhash.xxh64_intdigest(lang))
            for part in slices(some):
                yield lang, number, words_of(part)


def _pairs(words: Words, language: np.uint64) -> np.ndarray:
    """A number for each word with the next one (the last word has none)."""
    return mixed((words.numbers[:-1] ^ language) * _STEP + words.numbers[1:])


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct number, and how often it occurs."""
    order = np.argsort(numbers, kind="stable")
    ordered = numbers[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else order
    return order[first], np.diff(np.r_[first, len(order)])


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """The bitmap of all word pairs that occur ``min_count`` times in a language, and few others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, language, words in _by_language(batches):
            pairs = _pairs(words, language)[words.joined[:-1]]
            at, n = _distinct(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[at].view(np.int64)), pa.array(n, pa.int64())], ["pair", "n"])

    counts = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    place = F.pmod("pair", F.lit(MARKS)) + 1  # Spark's rows of bits begin with 1
    rows = counts.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros(MARKS // 8, np.uint8)
    for row, bits in rows.collect():  # at most MARKS / ROW_BITS rows
        start = (row - 1) * ROW_BITS // 8
        marks[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def _marked(pairs: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = pairs.view(np.int64) % MARKS
    return (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _windows(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """``lang``, the words ``w1`` to ``w5`` of each distinct window, null-padded, and ``n``, how often it occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, language, words in _by_language(batches):
            total = len(words.numbers)
            if not total:
                continue
            goes_on = np.zeros(total, bool)
            goes_on[:-1] = words.joined[:-1] & _marked(_pairs(words, language), shared.value)
            length, number, reaches = np.ones(total, np.int64), words.numbers.copy(), np.ones(total, bool)
            for k in range(1, LONGEST):
                # The window reaches its next word if it reached the last one and that one goes on.
                reaches[: total - k + 1] &= goes_on[k - 1 :]
                reaches[total - k :] = False
                at = np.flatnonzero(reaches)
                length[at] += 1
                number[at] = mixed(number[at] * _STEP + words.numbers[at + k])
            at, n = _distinct(number)
            columns = [words.strings(np.minimum(at + k, total - 1)) for k in range(LONGEST)]
            padded = [pc.if_else(pa.array(length[at] > k), column, None) for k, column in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), *padded, pa.array(n, pa.int64())], ["lang", *WORDS, "n"])

    return texts.mapInArrow(cut, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``words`` (how many), ``phrase`` and ``f`` of all phrases that occur ``min_count`` times.

    A row with 0 ``words`` and no phrase gives all word occurrences of a language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    windows = _windows(texts, _frequent_pairs(texts, min_count)).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    # Leaving out the last columns sets as many low bits.  Shorter windows are padded, so a prefix must end in a word.
    kept = F.col("left_out") == (1 << LONGEST) - 1
    words = F.when(kept, 0)
    for k, word in enumerate(WORDS, 1):
        words = words.when((F.col("left_out") == (1 << LONGEST - k) - 1) & F.col(word).isNotNull(), k)
    sums = sums.withColumn("words", words).where((F.col("words") == 0) | (F.col("words") > 0) & (F.col("f") >= min_count))
    return sums.select("lang", "words", F.concat_ws(" ", *WORDS).alias("phrase"), "f")


def _within(phrase: str) -> str:
    """SQL for all shorter phrases of two or more words inside ``phrase``."""
    return (
        f"transform(array(split({phrase}, ' ')), w -> flatten(transform(sequence(2, greatest(size(w) - 1, 2)), "
        "k -> transform(sequence(1, size(w) - k + 1), i -> array_join(slice(w, i, k), ' ')))))[0]"
    )


def collocations(docs: DataFrame, min_count: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words in each language, by how far their count exceeds chance.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A-Z count
    as lower case.  Phrases end at ``.,;:!?`` and line breaks, words at spaces
    and tabs.  A phrase that occurs ``a`` times, in a language of ``n`` words, is
    cut in two parts with the counts ``l`` and ``r``; its score is the floor of
    1000 a n / (l r), the lowest one of all its cuts.  Phrases that occur less
    than ``min_count`` times are left out, and so are those that occur only
    within one longer phrase.  The rank goes by score, count and phrase, so there are no ties.

    Null and empty texts hold no words, a null ``lang`` is named ``und``, and
    repeated rows count again.  An empty table gives no rows.
    """
    folder = work_dir(docs.sparkSession, "phrases")
    phrase_counts(docs, min_count).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    known = counts.where("words > 0")
    candidates = known.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))

    inner = candidates.where("words > 2").select("lang", F.explode(F.expr(_within("phrase"))).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(totals, "lang")
    # Decimals hold the products, which may pass 64 bits.
    score = "CAST(1000 * CAST(a AS DECIMAL(17)) * CAST(n AS DECIMAL(17)) AS DECIMAL(38)) div (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))"
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(score).alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
