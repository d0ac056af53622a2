"""Training sequences of equal power-of-two lengths that never cross documents.

Concatenating documents and cutting every ``max_length`` ids puts unrelated
texts into one attention window, and one document per row wastes most of it on
padding.  Here each document is cut into pieces whose lengths are powers of
two: as many of ``max_length`` as fit, then one for each binary digit of the
rest.  Every piece is a sequence of its own, needs no padding, and is batched
with others of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from playrec.llm.tokens import END_ID, encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(n: int, max_length: int) -> list[int]:
    """Lengths that sum to ``n``: full pieces first, then its binary digits, largest first.

    >>> piece_lengths(2048 + 5, 1024)
    [1024, 1024, 4, 1]
    """
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << k for k in reversed(range(max_length.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer: str, max_length: int = 2048, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of each document's ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is the end id alone, one piece of length 1.  Rows with equal
    ids or texts are packed one by one, each on its own.  An empty table gives
    an empty result.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` (all its ids with the end id), ``ids`` (the
    piece as little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``, which is 0 because a sequence holds one piece.  Ids of
    sequences are unique but not consecutive; write the result before joining
    on them, since they follow the order in which ``docs`` are read.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end_id).encode
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py())
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, max_length):
                    rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                size += len(ids)
                if size >= 16 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(pieces, PIECES).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, length, total, ids = zip(*rows)
    long = pa.int64()
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, long), pa.array(start, long), pa.array(length, long), pa.array(total, long), pa.array(ids, pa.binary())],
        names=["doc_id", "start", "length", "doc_tokens", "ids"],
    )


def write_length_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder for each length, for batches of equal shape."""
    packed.write.partitionBy("length").parquet(path)
