"""Near-duplicate lines removed from documents, with one line kept of each group.

Boilerplate repeats across documents with small changes, so equal lines are
not enough.  Every line gets a MinHash signature of its character shingles.
Lines that share one of the signature's bands are candidates, their exact
Jaccard similarity decides, and linked lines form groups by their connected
components.  The first line of a group, by document and position, stays.

All steps are DataFrame operations.  A signature is the line's smallest shingle
hashes, hashed and sorted once more.  Their range is divided into as many parts
as there are bands, and a band is the run of hashes from the start of its part
on.  Two lines agree on such a run about as often as on as many independent
MinHashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from playrec.llm.components import connected_components
from playrec.llm.key_filter import parted_by_keys, with_likely_keys
from playrec.operators.similar_sets import likely_pairs
from playrec.session import work_dir

#: Characters of a shingle; one starts at each character.
SHINGLE = 8
#: Smallest shingle hashes from which a line's bands are cut.
SKETCH = 32
#: Bands are 2**BAND_BITS runs of ROWS hashes: 0.99 of the pairs with a similarity of 0.8 share one.
BAND_BITS, ROWS = 3, 3
#: Lines of a band with which its others are compared first.
PIVOTS = 4


def shingle_hashes(line: str) -> str:
    """SQL for the distinct hashes of all character shingles of a line; a shorter line is one shingle."""
    return (
        f"array_distinct(transform(array(encode({line}, 'utf-16le')), b -> transform("
        f"sequence(0, greatest(length(b) div 2 - {SHINGLE}, 0)), i -> xxhash64(substring(b, 2 * i + 1, {2 * SHINGLE}))))[0])"
    )


def signature(line: str) -> Column:
    """``size``, the number of a line's shingles, and ``bands``; two lines are candidates if they share a band."""
    sketch = f"sort_array(transform(slice(sort_array(h), 1, {SKETCH}), x -> xxhash64(x)))"
    part = lambda x: f"shiftright({x}, {64 - BAND_BITS})"
    run = ", ".join(f"get(s, (i + {k}) % size(s))" for k in range(ROWS))
    starts = f"filter(sequence(0, size(s) - 1), i -> i = 0 OR {part('s[i]')} <> {part('s[i - 1]')})"
    bands = f"transform(array({sketch}), s -> transform({starts}, i -> xxhash64({run})))[0]"
    return F.expr(f"transform(array({shingle_hashes(line)}), h -> struct(size(h) AS size, {bands} AS bands))[0]")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (position from 0), ``line`` and its hash for all lines that are not blank."""
    each = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("at", "line"))
    return each.where(F.col("line").rlike(r"\S")).withColumn("hash", F.xxhash64("line"))


def line_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Each line that goes, as ``doc_id`` and ``at``: all lines of a group but its first."""
    spark = docs.sparkSession
    folder = work_dir(spark, "lines")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    signed = kept("signed", _lines(docs).select("doc_id", "at", "hash", signature("line").alias("signature")).select("doc_id", "at", "hash", "signature.*"))
    each = signed.select(F.explode(F.array_distinct("bands")).alias("band"), "hash", "size")
    shared = kept("shared", each.groupBy("band").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("band"))
    members = kept("members", with_likely_keys(each, shared, "band").join(shared, "band", "left_semi").distinct())
    texts = with_likely_keys(_lines(docs).select("hash", "line"), members, "hash")
    texts = kept("texts", texts.groupBy("hash").agg(F.first("line").alias("line")))

    # A few lines of each band are compared with all its others, which connects most near copies.
    drawn = [F.min_by(F.struct("hash", "size"), F.xxhash64("band", "hash", F.lit(k))) for k in range(PIVOTS)]
    pivots = kept("pivots", members.groupBy("band").agg(F.array_distinct(F.array(*drawn)).alias("pivots"), F.count("*").alias("lines")))
    pairs = members.join(pivots, "band").select(F.struct("hash", "size").alias("x"), F.explode("pivots").alias("y"))
    near = kept("near", _similar(_comparable(pairs, similarity), texts, similarity))

    # The other lines of larger bands are joined on their rare shingles, but for those that are connected already.
    groups = connected_components(near).select(F.col("node").alias("hash"), "component")
    larger = members.join(pivots.where(F.col("lines") > F.size("pivots") + 1), "band").where("NOT array_contains(pivots.hash, hash)")
    larger = larger.join(groups, "hash", "left").select("band", "hash", F.coalesce("component", "hash").alias("component"))
    mixed = larger.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = larger.join(mixed, "band", "left_semi").select("hash", F.col("component").alias("group")).distinct()
    sets = kept("sets", texts.join(rest, "hash").select(F.col("hash").alias("id"), "group", F.expr(shingle_hashes("line")).alias("pieces")))
    near = near.union(_similar(likely_pairs(sets, similarity), texts, similarity))

    groups = connected_components(near).select(F.col("node").alias("hash"), "component")
    distinct = signed.groupBy("hash").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    grouped = distinct.join(groups, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("keep"), F.sum("n").alias("lines")).where("lines > 1")
    known = kept("known", grouped.join(firsts, "component").select("hash", "keep"))
    found = with_likely_keys(signed.drop("bands", "size"), known, "hash").join(known, "hash")
    return found.where(~F.struct("doc_id", "at").eqNullSafe(F.col("keep"))).select("doc_id", "at")


def _comparable(pairs: DataFrame, similarity: float) -> DataFrame:
    """The distinct pairs ``a``, ``b`` of line hashes, without those whose sets are of too unequal sizes to be similar."""
    alike = F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size")
    pairs = pairs.where(alike & (F.col("x.hash") != F.col("y.hash")))
    return pairs.select(F.least("x.hash", "y.hash").alias("a"), F.greatest("x.hash", "y.hash").alias("b")).distinct()


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of line hashes whose shingles have at least this Jaccard similarity."""
    both = pairs.join(texts.select(F.col("hash").alias("a"), F.col("line").alias("x")), "a")
    both = both.join(texts.select(F.col("hash").alias("b"), F.col("line").alias("y")), "b")
    sets = f"struct({shingle_hashes('x')} AS x, {shingle_hashes('y')} AS y)"
    sizes = f"transform(array({sets}), s -> struct(size(array_intersect(s.x, s.y)) AS common, size(s.x) + size(s.y) AS total))[0]"
    sets = both.select("a", "b", F.expr(sizes).alias("s"))
    return sets.where(F.col("s.common") >= similarity * (F.col("s.total") - F.col("s.common"))).select("a", "b")


def dedup_lines(docs: DataFrame, similarity: float = 0.8, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with only the first line of each group of near-duplicate lines.

    ``docs`` needs ``doc_id`` and ``text``; all columns stay.  Lines end at
    ``\\n``.  Blank lines don't count and stay, null and empty texts are left as
    they are.  The first line is the one with the smallest ``doc_id`` and
    position.  Rows that repeat an id share one decision for each position, and
    rows without an id keep all their lines.  A text that loses all its lines
    becomes empty, or its row goes unless ``keep_emptied``.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "lines-gone")
    line_groups(docs, similarity).groupBy("doc_id").agg(F.collect_set("at").alias("gone")).write.parquet(folder)
    gone = spark.read.parquet(folder).select(F.col("doc_id").alias("id"), "gone")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"))
    # Documents that keep all their lines are not shuffled.
    touched, whole = parted_by_keys(rows, gone, "id")
    joined = touched.join(gone, "id", "left").unionByName(whole.withColumn("gone", F.lit(None).cast("array<int>")))
    left = F.expr(
        "transform(array(split(row.text, '\n')), lines -> array_join(transform("
        "array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\n'))[0]"
    )
    cut = joined.withColumn("text", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left))
    if not keep_emptied:
        cut = cut.where(F.col("gone").isNull() | F.col("text").rlike(r"\S"))
    return cut.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
