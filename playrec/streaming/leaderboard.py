"""Leaderboards kept up to date from the library topic stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playrec.operators.joins import label_popular
from playrec.operators.ranking import top_games
from playrec.operators.unnest import flatten_games
from playrec.session import work_dir
from playrec.sources.tables import Tables
from playrec.sources.topics import KafkaTransport, message_stream
from playrec.streaming.decode import owned_records
from playrec.streaming.runner import SnapshotTable, run


def distinct_records(messages: DataFrame) -> DataFrame:
    """Library records that parse, each distinct record once however often it is re-sent.

    Repeats are found by a SHA-256 of the record's JSON, so the
    deduplication state holds 32 bytes per distinct record, not the record.
    """
    records = owned_records(messages).where(F.col("record").isNotNull())
    digest = F.unhex(F.sha2(F.to_json(F.col("record")), 256))
    return records.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest", "record")


def running_totals(messages: DataFrame) -> DataFrame:
    """``appid, play_time``: summed lifetime playtime per game over distinct records."""
    plays = flatten_games(distinct_records(messages), ["steamid"])
    return plays.groupBy("appid").agg(F.sum("playtime_forever").alias("play_time"))


def leaderboard(totals: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` of ``appid, play_time`` labelled from the catalog, as the batch board."""
    top = top_games(totals.select(F.col("appid").alias("game_id"), "play_time"), k, game="game_id")
    return label_popular(top, catalog)


def board_order() -> list[Column]:
    """The order of a leaderboard's rows."""
    return [F.col("ranks").desc_nulls_last(), F.col("steam_appid").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("header_image").asc_nulls_last()]


def streaming_popular_games_of(
    spark: SparkSession,
    source: KafkaTransport | str,
    catalog: DataFrame,
    out_dir: str,
    k: int = 10,
    until_caught_up: bool = True,
) -> DataFrame:
    """Keep the global leaderboard under ``out_dir/board`` current; return it.

    Per-game totals live in the query's checkpointed state.  Every
    micro-batch receives the whole totals table (one row per game, so its
    size follows the catalog, not the stream) and replaces the board.
    """
    board = SnapshotTable(spark, f"{out_dir}/board")

    def publish(totals: DataFrame, batch: int) -> None:
        board.replace(leaderboard(totals, catalog, k), batch)

    writer = (
        running_totals(message_stream(spark, source, ["user_owned_games"]))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(publish)
    )
    query = run(writer, until_caught_up)
    if not until_caught_up:
        return query
    current = board.read()
    if current is None:  # no library message has arrived
        current = leaderboard(spark.createDataFrame([], "appid bigint, play_time bigint"), catalog, k)
    return current.orderBy(board_order())


def streaming_popular_games(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The global leaderboard kept from the library stream against the catalog."""
    catalog = Tables(spark, root).game_detail
    return streaming_popular_games_of(spark, root, catalog, work_dir(spark, "stream-board"), k)


# ------------------------------------------------------------------ heavy hitters


def game_presence(messages: DataFrame) -> DataFrame:
    """``appid``: one row per (library record, distinct game in it); re-sent records count again."""
    records = owned_records(messages).where(F.col("record").isNotNull())
    return records.select(F.explode(F.array_distinct(F.col("games.appid"))).alias("appid")).where(
        F.col("appid").isNotNull()
    )


def merge_summary(summary: DataFrame, counts: DataFrame, counters: int, allowed: int | None = None) -> tuple[DataFrame, int]:
    """Merge exact batch counts into a Misra-Gries summary of about ``counters`` games.

    Counts of the same game add up; if more than ``counters`` games remain,
    the ``counters + 1``-th largest count, but no more than ``allowed``, is
    subtracted from all and games at or below zero leave.  Returns the new summary and the amount subtracted.
    The top ``counters + 1`` is a bounded take-ordered, never a global sort.
    """
    both = summary.unionByName(counts).groupBy("appid").agg(F.sum("cnt").alias("cnt"))
    cut = both.orderBy(F.col("cnt").desc()).limit(counters + 1).agg(F.count(F.lit(1)), F.min("cnt")).first()
    if cut[0] <= counters:
        return both, 0
    drop = int(cut[1]) if allowed is None else min(int(cut[1]), allowed)
    kept = both.select("appid", (F.col("cnt") - F.lit(drop)).alias("cnt")).where(F.col("cnt") > 0)
    return kept, drop


def heavy_games_of(
    spark: SparkSession,
    source: KafkaTransport | str,
    out_dir: str,
    counters: int = 100_000,
    min_share: float = 0.0075,
    max_error: float = 0.001,
    until_caught_up: bool = True,
) -> DataFrame:
    """Games present in at least about ``min_share`` of library records, with bounded state.

    Each micro-batch counts its own games exactly (a distributed
    aggregation), then folds them into a summary of at most ``counters``
    games.  With N records, each estimate lies in [c, c + D], where D is the
    total subtracted so far and at most ``max_error * N``.  Where records list
    so many games that this bound needs more counters, more are kept, at most
    (games in a record) / ``max_error``.  A game is reported when its estimate
    reaches ``min_share * N``.
    """
    summary_table = SnapshotTable(spark, f"{out_dir}/summary")
    totals_table = SnapshotTable(spark, f"{out_dir}/totals")
    empty_summary = spark.createDataFrame([], "appid bigint, cnt bigint")

    def fold(batch_df: DataFrame, batch: int) -> None:
        batch_df.persist()
        try:
            before = summary_table.read(before=batch)
            totals = totals_table.read(before=batch)
            n0, d0 = (0, 0) if totals is None else tuple(totals.first())
            counts = game_presence(batch_df).groupBy("appid").agg(F.count(F.lit(1)).alias("cnt"))
            n_records = owned_records(batch_df).where(F.col("record").isNotNull()).count()
            allowed = max(0, int(max_error * (n0 + n_records)) - d0)
            merged, drop = merge_summary(before if before is not None else empty_summary, counts, counters, allowed)
            summary_table.replace(merged, batch)
            totals_table.replace(spark.createDataFrame([(n0 + n_records, d0 + drop)], "n long, subtracted long"), batch)
        finally:
            batch_df.unpersist()

    writer = (
        message_stream(spark, source, ["user_owned_games"])
        .writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(fold)
    )
    query = run(writer, until_caught_up)
    if not until_caught_up:
        return query
    summary = summary_table.read()
    totals = totals_table.read()
    if summary is None:
        return spark.createDataFrame([], "appid bigint, count_estimate bigint")
    n, subtracted = totals.first()
    estimate = (F.col("cnt") + F.lit(subtracted)).cast("long")
    return summary.select("appid", estimate.alias("count_estimate")).where(
        F.col("count_estimate") >= F.lit(min_share * n)
    )


def streaming_heavy_games(spark: SparkSession, root: str) -> DataFrame:
    """Games in the most library messages, estimated from the stream with bounded memory."""
    return heavy_games_of(spark, root, work_dir(spark, "heavy-games"))
