"""Top-k and numbering within groups.

A global top-k plans as ``TakeOrderedAndProject``; a per-group top-k with
``row_number() <= k`` plans a ``WindowGroupLimit`` that cuts each group
map-side before the shuffle, so a hot group ships only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def by_playtime(total: str = "play_time", game: str = "appid") -> list[Column]:
    """Largest total first, NULL totals last, ties by the smaller game id."""
    return [F.col(total).desc_nulls_last(), F.col(game).asc_nulls_last()]


def top_games(
    totals: DataFrame, k: int = 10, per: str | None = None, total: str = "play_time", game: str = "appid"
) -> DataFrame:
    """The ``k`` games with the largest ``total``, overall or per ``per`` (numbered in ``rank``).

    Ties go to the smaller game id, so the cut is deterministic.
    """
    order = by_playtime(total, game)
    if per is None:
        return top_k(totals, order, k)
    return top_k_per_group(totals, [per], order, k, "rank")
