"""Drop most rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Bits of the bitmap, 8 MB in all, whatever the number of keys.
BITS = 1 << 26


def with_likely_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` (a hash, of type long) may be among those of ``keys``, and few others.

    The keys are marked in one bitmap of fixed size, which every task gets.  All
    rows with a known key stay; of the others about one in BITS / keys does, so
    a join must follow.  With very many keys the filter passes more and saves
    less, but loses nothing.
    """
    return _marked(rows, keys, key, "inner").where("_likely").select(rows.columns)


def parted_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those of :func:`with_likely_keys`, and all others, whose ``key`` is surely not in ``keys``."""
    marked = _marked(rows, keys, key, "left")
    likely = F.coalesce("_likely", F.lit(False))
    return marked.where(likely).select(rows.columns), marked.where(~likely).select(rows.columns)


def _marked(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` with ``_likely``, whether the bit of their ``key`` is set."""
    place = F.pmod(F.col(key), F.lit(BITS))
    marks = keys.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    marks = marks.distinct().groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket", how)
    return found.withColumn("_likely", F.get(F.array(*[F.lit(1 << k) for k in range(8)]), (bit % 8).cast("int")).bitwiseAND(byte) != 0)
