"""Who will still be playing at the next visit, learned from earlier visits.

A visit is described by a few small whole numbers, so all visits fall into a
bounded number of cells.  One pass over the history counts the cells; the
models learn from the counts, whose size does not depend on the number of
players, and every visit looks up the probability of its cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playrec.session import work_dir
from playrec.sources.sinks import write_jsonl
from playrec.sources.tables import Tables

#: What describes a visit, each with its highest value; larger ones count as that.
FEATURES = {"games": 8, "minutes": 16, "idle": 4, "habit": 4}
FOLDS = 3


def described_visits(history: DataFrame) -> DataFrame:
    """``steamid, fetched_at, active_next, fold`` and the features of every usable snapshot.

    ``games`` and the logarithm of ``minutes`` tell how much was played in the
    last two weeks, ``idle`` how many visits ago the user last played, and
    ``habit`` in how many quarters of the visits so far.  Only the user's own
    visits up to this one count.
    """
    usable = history.where("total_count <> -1 AND games IS NOT NULL").dropDuplicates(["steamid", "fetched_at"])
    played = F.filter("games", lambda g: F.coalesce(g["playtime_2weeks"] > 0, F.lit(False)))
    minutes = F.aggregate(played, F.lit(0.0), lambda total, g: total + g["playtime_2weeks"])
    in_order = Window.partitionBy("steamid").orderBy("fetched_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    visits = usable.select(
        "steamid", "fetched_at", F.size(played).alias("games"), F.log2(minutes + 1).alias("minutes"), (F.size(played) > 0).alias("active")
    ).withColumn("visit", F.row_number().over(in_order))
    last_active = F.coalesce(F.max(F.when(F.col("active"), F.col("visit"))).over(so_far), F.lit(0))
    described = visits.select(
        "steamid", "fetched_at", "games", "minutes", F.lead("active").over(in_order).alias("active_next"),
        (F.col("visit") - last_active).alias("idle"), (4 * F.count_if("active").over(so_far) / F.col("visit")).alias("habit"),
    )
    return described.select(
        "steamid", "fetched_at", "active_next", F.pmod(F.xxhash64("steamid"), F.lit(FOLDS)).cast("int").alias("fold"),
        *[F.least(F.floor(name), F.lit(top)).cast("int").alias(name) for name, top in FEATURES.items()],
    )


def _as_vector(cells: DataFrame) -> DataFrame:
    """``features``: a mark for each value that a visit reaches, so that neighbouring values are rated alike."""
    marks = [(F.col(name) >= value).cast("double") for name, top in FEATURES.items() for value in range(1, top + 1)]
    return cells.withColumn("features", array_to_vector(F.array(*marks)))


def cell_probabilities(cells: DataFrame, store: str) -> DataFrame:
    """``fold``, features and ``probability`` of each cell, from models that are saved below ``store``.

    ``cells`` counts what followed (``yes``, ``no``).  The model of a fold learns
    from the users of all other folds.  One imagined visit of each outcome
    keeps it defined where nothing or only one outcome is known.
    """
    spark = cells.sparkSession
    imagined = spark.range(1).select(*[F.lit(0).alias(name) for name in FEATURES], F.lit(1).cast("long").alias("yes"), F.lit(1).cast("long").alias("no"))
    scored = []
    for fold in range(FOLDS):
        others = cells.where(F.col("fold") != fold).select(*FEATURES, "yes", "no").unionByName(imagined)
        counts = others.groupBy(*FEATURES).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        outcomes = counts.select(*FEATURES, F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("yes").alias("n")), F.struct(F.lit(0.0).alias("label"), F.col("no").alias("n")))).alias("o"))
        # The cells are few; in one order, equal counts always give equal models.
        rows = _as_vector(outcomes.select(*FEATURES, "o.label", F.col("o.n").cast("double").alias("n")).where("n > 0"))
        model = LogisticRegression(weightCol="n", regParam=0.03, maxIter=50).fit(rows.coalesce(1).sortWithinPartitions(*FEATURES, "label"))
        model.write().overwrite().save(f"{store}/model-{fold}")
        found = model.transform(_as_vector(cells.where(F.col("fold") == fold)))
        scored.append(found.select("fold", *FEATURES, vector_to_array("probability")[1].alias("probability")))
    return reduce(DataFrame.unionByName, scored)


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """``visits, share, loss, plain_loss``: mean log loss where the outcome is known, and that of always saying ``share``."""
    happened = F.when(F.col("active_next"), F.col("probability")).otherwise(1 - F.col("probability"))
    known = forecast.where("active_next IS NOT NULL").agg(
        F.count("*").alias("visits"), F.avg(F.col("active_next").cast("double")).alias("share"), F.avg(-F.ln(happened)).alias("loss")
    )
    part = lambda p: F.when(p > 0, -p * F.ln(p)).otherwise(0.0)
    return known.withColumn("plain_loss", part(F.col("share")) + part(1 - F.col("share")))


def play_forecast_of(history: DataFrame, store: str) -> DataFrame:
    """``steamid, fetched_at, probability, active_next`` for every usable snapshot.

    ``probability`` is the chance that the user's next usable snapshot shows
    recent play.  It does not depend on the user's later snapshots.  The
    models, the forecast and its measured quality are kept below ``store``.
    """
    spark = history.sparkSession
    described_visits(history).write.parquet(f"{store}/visits")
    visits = spark.read.parquet(f"{store}/visits")
    counted = visits.groupBy("fold", *FEATURES).agg(F.count_if("active_next").alias("yes"), F.count_if(~F.col("active_next")).alias("no"))
    counted.write.parquet(f"{store}/cells")
    chances = cell_probabilities(spark.read.parquet(f"{store}/cells"), store)
    # At most one row for each fold and combination of features: some 12,000.
    forecast = visits.join(F.broadcast(chances), ["fold", *FEATURES]).select("steamid", "fetched_at", "probability", "active_next")
    forecast.write.parquet(f"{store}/forecast")
    forecast = spark.read.parquet(f"{store}/forecast")
    write_jsonl(forecast_quality(forecast), f"{store}/quality")
    return forecast


def play_forecast(spark: SparkSession, root: str) -> DataFrame:
    """For every visited player, the chance that they still play at the next visit."""
    return play_forecast_of(Tables(spark, root).recent_history, work_dir(spark, "play-forecast"))
