"""Mix the sources of a corpus by weight, repeating small ones and thinning large ones.

The words of each source, document after document, are cut into blocks of equal
length.  The mix is a row of slots for such blocks, cut into shards.  Each
shard draws at random how many of its slots go to each source.  The draws are
made without replacement from as many lots as each source's target needs, so
shards differ by chance but the whole mix is exact.  A source's slots then go
through its blocks in a pseudorandom order, and through another one when all
have been taken once.

All steps are DataFrame operations.  An order is not stored or sorted:
:func:`shuffled` computes the block for a slot from its number alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playrec.llm.running_sums import with_sums_before
from playrec.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, and slots of a shard.
BLOCK, SHARD = 128, 8192
#: Rounds of swaps in a pseudorandom order; some more than the number of bits of its length.
ROUNDS = 40


def shuffled(number: str, length: str, key: str) -> Column:
    """The place of ``number`` (0 to ``length`` - 1) in a pseudorandom order that ``key`` picks.

    The arguments are SQL.  In each round every number has one partner, and a
    hash of the larger one decides whether the two change places, so different numbers
    always get different places.
    """
    partner = f"pmod(pmod(xxhash64({key}, r), {length}) - x, {length})"
    swap = f"transform(array({partner}), y -> if(xxhash64({key}, -r, greatest(x, y)) % 2 = 0, x, y))[0]"
    return F.expr(f"aggregate(sequence(1, {ROUNDS}), CAST({number} AS BIGINT), (x, r) -> {swap})")


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`mix_sources`.

    ``documents`` has one row for each row of the input: ``doc_id``, ``source``,
    ``size`` in words, its source's ``source_size`` and ``target``, and its
    place ``source_no, begins`` in the words of its source.  ``spans`` is the
    mix itself: the ``shard`` and ``slot`` where ``words`` words of a document
    go, from its word ``first`` on (0 is the first), with ``doc_id, source_no, begins``
    as above.  The order of slots in a shard is random already.
    """

    documents: DataFrame
    spans: DataFrame


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``, how many words the mix takes of each.

    Targets share the sum of all sizes by weight, but stop at ``most`` times a
    source's size; what is above goes to the others by weight.  Sources without
    a positive weight get nothing.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    full, limit = F.sum("size"), F.col("size") * float(most)
    total, share, stopped = sources.agg(full).first()[0] or 0, 0.0, -1
    while True:
        over = weight * share > limit
        now, held, open_weight = sources.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, weight))).first()
        if now == stopped or not open_weight:
            return sources.withColumn("target", F.least(weight * share, limit))
        stopped, share = now, (total - (held or 0.0)) / open_weight


def _draws(spark: SparkSession, sources: DataFrame, slots: int, seed: int) -> DataFrame:
    """``shard``, ``source_no`` and ``n``, how many of the shard's slots the source gets."""
    # A lot belongs to the source in whose range of lots it falls; ranges are found through cells of equal width.
    width = max(1, slots // max(1, sources.count()))
    cells = sources.where("slots > 0").select("source_no", "lots", (F.col("lots") + F.col("slots")).alias("lots_end"))
    cells = cells.withColumn("cell", F.explode(F.expr(f"sequence(lots div {width}, (lots_end - 1) div {width})")))
    drawn = spark.range(slots).select(F.expr(f"id div {SHARD}").alias("shard"), shuffled("id", f"{slots}L", f"{seed}L").alias("lot"))
    drawn = drawn.withColumn("cell", F.expr(f"lot div {width}")).join(cells, "cell").where("lot >= lots AND lot < lots_end")
    return drawn.groupBy("shard", "source_no").agg(F.count("*").alias("n"))


def mix_sources(docs: DataFrame, weights: DataFrame, most: int = 3, seed: int = 1) -> Mixture:
    """Take about ``target`` words of each source, as :func:`source_targets` defines it.

    ``docs`` needs ``doc_id``, ``source`` and ``text``, ``weights`` one row of ``source``
    and ``weight`` for each source; both may have a null source.  Documents of sources without
    a row are not taken.  Each part of a document is taken at most ``most`` times.

    Null and empty texts have no words and are never taken.  Repeated rows are
    documents of their own.  An empty table gives an empty mix.  The same rows and seed
    give the same mix, whatever the order of the rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "mixing")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = kept("sizes", docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("tie")))

    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).alias("s")
    sources = sources.join(weights.select(F.col("source").alias("_source"), "weight"), F.expr("source <=> _source"), "left").drop("_source")
    sources = source_targets(kept("sources", sources), most)
    # Blocks are counted by their mean length, since a source's last one may be short.
    sources = sources.withColumn("blocks", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}"))
    sources = sources.withColumn("slots", F.expr("if(size = 0, 0, CAST(round(target * blocks / size) AS BIGINT))"))
    sources = sources.withColumn("one", F.lit(1)).withColumn("unnamed", F.col("source").isNull())
    sources = with_sums_before(sources, [], ["unnamed", "source"], {"source_no": "one"})
    sources = kept("numbered", with_sums_before(sources, [], ["source_no"], {"lots": "slots"}).drop("one", "unnamed"))

    documents = sized.alias("d").join(
        sources.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", "source_no"), F.expr("source <=> _source")
    )
    documents = kept("documents", with_sums_before(documents.drop("_source"), ["source_no"], ["doc_id", "size", "tie"], {"begins": "size"}).drop("tie"))

    draws = _draws(spark, sources, sources.agg(F.sum("slots")).first()[0] or 0, seed)
    draws = with_sums_before(draws, ["source_no"], ["shard"], {"taken": "n"}).join(sources.select("source_no", "blocks"), "source_no")
    # The draws are few rows that become many, so they are spread over tasks first.
    draws = draws.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "source_no")
    turns = draws.select("shard", "source_no", "blocks", F.explode(F.expr("sequence(taken, taken + n - 1)")).alias("turn"))
    block = shuffled("turn % blocks", "blocks", f"{seed}L, source_no, turn div blocks").alias("block")
    slots = turns.select("shard", "source_no", block, F.xxhash64("shard", "source_no", "turn", F.lit(seed)).alias("slot"))

    reach = f"sequence(begins div {BLOCK}, (begins + size - 1) div {BLOCK})"
    pieces = documents.where("size > 0").select("doc_id", "source_no", "begins", "size", F.explode(F.expr(reach)).alias("block"))
    first = F.expr(f"greatest(block * {BLOCK} - begins, 0)")
    pieces = pieces.withColumn("first", first).withColumn("words", F.expr(f"least((block + 1) * {BLOCK} - begins, size) - first"))
    # The slots come from few rows, so Spark would take them for a small table and broadcast them.
    spans = slots.hint("merge").join(pieces, ["source_no", "block"])
    return Mixture(documents, spans.select("shard", "slot", "doc_id", "first", "words", "source_no", "begins"))


def taken_words(mix: Mixture) -> DataFrame:
    """The mixture's ``documents`` with ``taken``, how many of their words the mix holds, repeats counted."""
    taken = mix.spans.groupBy("source_no", "begins").agg(F.sum("words").alias("taken"))
    # A document without words begins where the next one does, so it finds that one's row.
    return mix.documents.join(taken, ["source_no", "begins"], "left").withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0))
