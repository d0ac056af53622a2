"""Removing repeats.

Topics are delivered at least once, so every job first removes exact repeat
rows.  Arrays are compared element by element in order, NULL equal to NULL.
The aggregation behind ``dropDuplicates`` combines map-side, so even a group
of copies holding a large share of the rows collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over every column."""
    return df.dropDuplicates()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first under ``order_by``.

    Written as a ``min`` over a struct of the ordering columns followed by
    the row, which aggregates map-side instead of ranking whole groups in one
    task, so a hot key costs no more than a cold one.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[oc.alias(f"_o{i}") for i, oc in enumerate(order_cols)],
        *[F.col(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def nulls_last(name: str) -> Column:
    """Ordering key for :func:`dedup_by_key` that sorts NULL after every value."""
    return F.struct(F.col(name).isNull().alias("null"), F.col(name).alias("value"))
