"""Shards of equal size from a k-d tree over document metadata.

The table is split at its weighted median, then each half at its own, until
every leaf is one shard.  Each split runs along the dimension in which the
node's documents spread most, so a shard holds documents that are alike, and
readers who want one kind open few shards.

Documents with equal texts are one point of the tree with their joint size, so
they stay together.  A point too heavy for that is cut into several.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window, functions as F

from playrec.operators.indexing import dense_index
from playrec.operators.skew import salted_join
from playrec.session import work_dir

#: Bits of a coordinate, and how many of them one pass over the points settles.
BITS, STEP = 48, 12
DIMENSIONS = 3
#: A boundary is settled once the range that holds it has at most this share of its node's bytes.
EXACT = 0.0005
#: Share of a shard from which equal texts are placed before the others, which then fill up both halves.
HEAVY = 0.01
#: Rows that are numbered in one sort.
ROWS = 100_000


@dataclass(frozen=True)
class Heavy:
    """A point too large to even out the halves of a node, and its coordinates."""

    point: int
    size: int
    at: tuple[int, ...]


@dataclass
class Node:
    """Shards ``first`` to ``first + shards - 1``, and the heavy points placed in them."""

    first: int
    shards: int
    heavy: list[Heavy] = field(default_factory=list)

    @property
    def placed(self) -> int:
        return sum(x.size for x in self.heavy)


def with_places(rows: DataFrame, column: str, folder: str) -> DataFrame:
    """``rows`` with each text in ``column`` replaced by its place among all different ones.

    Places keep the order of whole texts, null first, and lie evenly between 0 and 2**BITS.
    """
    rows = rows.withColumn(column, F.coalesce(F.concat(F.lit("+"), column), F.lit("")))
    dense_index(rows.select(column).distinct(), [F.col(column)], "place").write.parquet(f"{folder}/{column}")
    places = rows.sparkSession.read.parquet(f"{folder}/{column}")
    step = (1 << BITS) // max(1, places.count())
    return salted_join(rows, places.select(column, (F.col("place") * F.lit(step)).alias("place")), [column], spread_by=["doc_id", "point"]).drop(column).withColumnRenamed("place", column)


def kd_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal all rows of ``docs`` to ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; other columns
    are ignored.  A row's size is its text's UTF-8 bytes plus 1; a null text
    has none.  Rows with equal texts (nulls too) share a shard unless together
    they exceed one.  Rows that repeat an id are dealt one by one.  An empty
    table gives an empty result.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the
    row's place in its shard, from 0 without gaps.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.select(
        F.col("doc_id").cast("long"), size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text", F.col("text").isNull()).alias("point"), "source", "lang",
    )
    rows.write.parquet(f"{folder}/metadata")
    rows = with_places(with_places(spark.read.parquet(f"{folder}/metadata"), "source", folder), "lang", folder)
    length = (F.log2(F.col("size").cast("double")) * F.lit(float(1 << BITS - 6))).cast("long")
    rows.select("doc_id", "size", "text_crc32", "point", F.array("source", "lang", length).alias("at")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    total = rows.agg(F.sum("size")).first()[0] or 0
    points = rows.groupBy("point").agg(F.sum("size").alias("bytes"), F.min("at").alias("at"))
    # A point above a shard's size is cut by document, into parts that count as heavy ones.
    most = max(1, total // shards)
    parts = points.where(F.col("bytes") > most).select("point", F.ceil(F.col("bytes") / F.lit(max(1, most // 8))).alias("parts"))
    parts = {row.point: row.parts for row in parts.collect()}
    if parts:
        cut = F.broadcast(spark.createDataFrame(list(parts.items()), "point long, parts long"))
        own = F.when(F.col("parts").isNull(), F.col("point")).otherwise(F.xxhash64("point", F.pmod(F.xxhash64("doc_id"), "parts")))
        rows = rows.join(cut, "point", "left").withColumn("point", own).drop("parts")
        points = rows.groupBy("point").agg(F.sum("size").alias("bytes"), F.min("at").alias("at"))
    points.write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    # At most shards / HEAVY points are this large.
    heavy = points.where(F.col("bytes") > HEAVY * total / shards).collect()
    root = Node(0, shards, sorted((Heavy(r.point, r.bytes, tuple(r["at"])) for r in heavy), key=lambda x: (-x.size, x.point)))
    light = points.where(F.col("bytes") <= HEAVY * total / shards).withColumn("node", F.lit(0))
    nodes, whole = [root], _spread(light).get(0)
    while any(node.shards > 1 for node in nodes):
        light, nodes = _split(light, nodes, whole)
        light.write.parquet(level := f"{folder}/{len(nodes)}")
        light = spark.read.parquet(level)
    own = light.select("point", F.col("node").alias("shard"))
    placed = [(x.point, node.first) for node in nodes for x in node.heavy]
    own = own.union(spark.createDataFrame(placed, "point long, shard int"))
    own.write.parquet(f"{folder}/own")
    rows = rows.join(spark.read.parquet(f"{folder}/own"), "point").select("doc_id", "size", "text_crc32", "shard")
    return _with_slots(rows)


def _spread(points: DataFrame) -> dict[int, Row]:
    """For each node the bytes of its points and their deviation along each dimension."""
    deviation = [F.stddev_pop(F.col("at")[d] / float(1 << BITS)).alias(f"d{d}") for d in range(DIMENSIONS)]
    return {row.node: row for row in points.groupBy("node").agg(F.sum("bytes").alias("bytes"), *deviation).collect()}


def _split(points: DataFrame, nodes: list[Node], whole: Row | None) -> tuple[DataFrame, list[Node]]:
    """Split each node of several shards in two along its widest dimension, relative to the whole table."""
    spread = _spread(points)
    halves: list[Node] = []
    wanted: dict[int, int] = {}
    axis = {node: max(range(DIMENSIONS), key=lambda d: own[f"d{d}"] / (whole[f"d{d}"] or 1)) for node, own in spread.items()}
    ranges = _ranges(points, {node.first: axis.get(node.first, 0) for node in nodes if node.shards > 1 and node.heavy})
    for node in nodes:
        if node.shards == 1:
            halves.append(node)
            continue
        left = Node(node.first, node.shards // 2)
        right = Node(node.first + left.shards, node.shards - left.shards)
        own = spread.get(node.first)
        all_bytes = (own.bytes if own else 0) + node.placed
        target = all_bytes * left.shards / node.shards
        _place(node, left, right, target, ranges.get(node.first, Counter()), axis.get(node.first, 0))
        halves += [left, right]
        if own:
            wanted[node.first] = max(0, round(target - left.placed))
    return _cut(points, wanted, {node: axis[node] for node in wanted}, {node.first: node.first + node.shards // 2 for node in nodes}), halves


def _ranges(points: DataFrame, axis: dict[int, int]) -> dict[int, Counter]:
    """For each node the bytes of its points in each of 2**STEP equal ranges of its dimension."""
    found: dict[int, Counter] = {node: Counter() for node in axis}
    if axis:
        dimension = F.create_map(*[F.lit(x) for pair in axis.items() for x in pair])[F.col("node")]
        place = F.shiftright(F.get("at", dimension), BITS - STEP).alias("range")
        for row in points.where(F.col("node").isin(*axis)).groupBy("node", place).agg(F.sum("bytes").alias("bytes")).collect():
            found[row.node][row.range] += row.bytes
    return found


def _place(node: Node, left: Node, right: Node, target: float, ranges: Counter, dimension: int) -> None:
    """Deal a node's heavy points to its halves: by their side of the median, or by free room in the range that holds it."""
    own = {x: x.at[dimension] >> BITS - STEP for x in node.heavy}
    sizes = ranges + Counter()
    for x, place in own.items():
        sizes[place] += x.size
    median, before = 0, 0
    for median in sorted(sizes):
        before += sizes[median]
        if before > target:
            break
    left.heavy += [x for x in node.heavy if own[x] < median]
    right.heavy += [x for x in node.heavy if own[x] > median]
    rest = sum(sizes.values()) - target
    for x in node.heavy:
        if own[x] == median:
            (left if target - left.placed >= rest - right.placed else right).heavy.append(x)
    for half in (left, right):
        half.heavy.sort(key=lambda x: (-x.size, x.point))


def _cut(points: DataFrame, wanted: dict[int, int], axis: dict[int, int], upper: dict[int, int]) -> DataFrame:
    """Move all but the first ``wanted`` bytes of each node to its upper half.

    Points are ordered by the node's dimension and then by their hash.  Each
    pass sums the bytes of 2**STEP equal ranges of that order and goes on within the
    range that holds the boundary.
    """
    if not wanted:
        return points
    pick = lambda values, kind: F.create_map(*[F.lit(x) for node, value in values.items() for x in (node, value)])[F.col("node")].cast(kind)
    order = F.array(F.get("at", pick(axis, "int")), F.pmod("point", F.lit(1 << BITS)))
    ordered = points.withColumn("order", F.when(F.col("node").isin(*wanted), order))
    reached = {node: [0, 0] for node in wanted}
    before = dict.fromkeys(wanted, 0)
    for word in (0, 1):
        for low in range(BITS - STEP, -1, -STEP):
            here = F.shiftright(F.col("order")[word], low + STEP) == F.shiftright(pick({k: v[word] for k, v in reached.items()}, "long"), low + STEP)
            if word:
                here &= F.col("order")[0] == pick({k: v[0] for k, v in reached.items()}, "long")
            bins = ordered.where(F.col("order").isNotNull() & here)
            bins = bins.groupBy("node", F.shiftright(F.col("order")[word], low).alias("bin")).agg(F.sum("bytes").alias("bytes"))
            sums: dict[int, list[tuple[int, int]]] = {}
            settled = True
            for row in bins.collect():
                sums.setdefault(row.node, []).append((row.bin, row.bytes))
            for node, found in sums.items():
                for k, (bin, size) in enumerate(sorted(found)):
                    if before[node] + size > wanted[node] or k == len(found) - 1:
                        reached[node][word] = bin << low
                        settled &= size <= EXACT * wanted[node]
                        break
                    before[node] += size
            if settled:
                return _above(ordered, reached, upper, pick)
    return _above(ordered, reached, upper, pick)


def _above(ordered: DataFrame, reached: dict[int, list[int]], upper: dict[int, int], pick: Callable) -> DataFrame:
    """Move the points from the boundary on to the upper half of their node."""
    first, second = (pick({k: v[word] for k, v in reached.items()}, "long") for word in (0, 1))
    beyond = (F.col("order")[0] > first) | ((F.col("order")[0] == first) & (F.col("order")[1] >= second))
    return ordered.withColumn("node", F.when(F.col("order").isNotNull() & beyond, pick(upper, "int")).otherwise(F.col("node"))).drop("order")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in pieces of bounded size."""
    spark = rows.sparkSession
    folder = work_dir(spark, "slots")
    pieces = max(1, rows.count() // ROWS)
    rows.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(pieces)).cast("int")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    counts = rows.groupBy("shard", "piece").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("piece")) - F.col("count")
    first = counts.select("shard", "piece", before.alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32")) - 1
    numbered = rows.withColumn("place", place).join(first, ["shard", "piece"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
