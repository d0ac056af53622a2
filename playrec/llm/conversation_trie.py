"""The tree of all beginnings that conversations have in common.

A conversation may be rebuilt from the head of another one and its own later
turns.  Such a text is never put together.  A sequence of turns has a
fingerprint, the sum of each turn's hash times a power of its place, modulo a
prime.  The fingerprint of two sequences in a row follows from those of the
parts: the second one is multiplied by a power and added.  So the prefixes of a
rebuilt conversation are computed from the running sums of the original ones.

Prefixes with one fingerprint form a node.  Each member refers to its last turn
by that turn's SHA-256, and to its parent node.  A node whose members disagree
in either mixes different texts; then all is done again with other powers.

Sums over subtrees need no walk through the tree.  Every node belongs to its
smallest member.  What lies below a node is then all that its members own,
less what its own owner has above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from playrec.llm.running_sums import with_sums_before
from playrec.operators.skew import salted_join
from playrec.session import work_dir

#: Two primes below 2**31, so that products fit into 64 bits and both remainders into one number.
PRIMES = (2147483647, 2147483629)
NODE = ["depth", "print"]
NO_ENDS = hashlib.sha256().hexdigest()


def _power(base: int, exponent: str, prime: int) -> str:
    """SQL for ``base`` to the power of a column (0 or more) modulo ``prime``."""
    squares = ", ".join(f"{pow(base, 1 << bit, prime)}L" for bit in range(40))
    return f"aggregate(filter(sequence(0, 39), b -> getbit({exponent}, b) = 1), 1L, (x, b) -> x * array({squares})[b] % {prime})"


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``k`` (the turn's place from 0), the ``turn``'s hash and the ``bytes`` of its text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").alias("at"), F.unhex(content).alias("turn"), F.octet_length(text).cast("long").alias("bytes"), F.lit(1).alias("one")
    )
    return with_sums_before(rows, ["conv_id"], ["at", "turn"], {"k": "one"}).drop("one", "at")


def _members(turns: DataFrame, heads: DataFrame, powers: list[int]) -> DataFrame:
    """Each node that each rebuilt conversation passes: ``conv_id``, its ``length``, the node, its ``parent`` and its last ``turn``."""
    values = {f"v{i}": F.expr(f"pmod(xxhash64(turn, {i}), {p}) * {_power(b, 'k', p)} % {p}") for i, (b, p) in enumerate(zip(powers, PRIMES))}
    turns = with_sums_before(turns.withColumns(values), ["conv_id"], ["k"], {"s0": "v0", "s1": "v1"})
    folder = work_dir(turns.sparkSession, "turn-sums")
    turns.write.parquet(folder)
    turns = turns.sparkSession.read.parquet(folder)

    # What a rebuilt conversation needs to know of its parts: their lengths and their sums at the cut.
    own = turns.groupBy("conv_id").agg(F.count("*").alias("n")).join(heads, "conv_id", "left")
    own = own.select("conv_id", "n", "base_id", F.coalesce(F.greatest("head", F.lit(0)), F.lit(0)).cast("long").alias("head"))
    sums = F.struct("s0", "s1")
    cut = turns.select("conv_id", F.col("k").alias("head"), sums.alias("skipped"))
    own = own.join(cut, ["conv_id", "head"], "left")  # null if no turn is left after the head
    base = turns.groupBy(F.col("conv_id").alias("base_id")).agg(F.count("*").alias("base_n"))
    own = salted_join(own, base, ["base_id"], "left", spread_by=["conv_id"]).withColumn("taken", F.least("head", F.coalesce("base_n", F.lit(0))))
    last = turns.select(F.col("conv_id").alias("base_id"), (F.col("k") + 1).alias("taken"), F.struct((F.col("s0") + F.col("v0")).alias("s0"), (F.col("s1") + F.col("v1")).alias("s1")).alias("begun"))
    own = salted_join(own, last, ["base_id", "taken"], "left", spread_by=["conv_id"])
    own = own.withColumn("length", F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0)))
    folder = work_dir(turns.sparkSession, "rebuilt")
    own.write.parquet(folder)
    own = turns.sparkSession.read.parquet(folder)

    def printed(parts: list[str]) -> str:
        return f"({parts[0]}) * 2147483648 + ({parts[1]})"

    plain = lambda value: printed([f"(s{i}{value.format(i=i)}) % {p}" for i, p in enumerate(PRIMES)])
    moved = lambda value: printed(
        [
            f"(coalesce(begun.s{i}, 0) + pmod(s{i}{value.format(i=i)} - skipped.s{i}, {p}) * {_power(pow(b, -1, p), '(head - taken)', p)}) % {p}"
            for i, (b, p) in enumerate(zip(powers, PRIMES))
        ]
    )
    columns = ["conv_id", "length", "depth", "print", "parent", "turn", "bytes"]
    root = own.selectExpr("conv_id", "length", "0L AS depth", "0L AS print", "CAST(NULL AS BIGINT) AS parent", "CAST(NULL AS BINARY) AS turn", "0L AS bytes")
    begun = salted_join(own.where("taken > 0").select("base_id", "conv_id", "length", "taken"), turns.withColumnRenamed("conv_id", "base_id"), ["base_id"], spread_by=["conv_id"])
    begun = begun.where("k < taken").withColumns({"depth": F.col("k") + 1, "print": F.expr(plain(" + v{i}")), "parent": F.expr(plain(""))})
    later = salted_join(turns, own.where("n > head").drop("n", "base_n", "base_id"), ["conv_id"], spread_by=["k"]).where("k >= head")
    later = later.withColumns({"depth": F.expr("k - head + taken + 1"), "print": F.expr(moved(" + v{i}")), "parent": F.expr(moved(""))})
    return root.union(begun.select(columns)).union(later.select(columns))


def _nodes(turns: DataFrame, heads: DataFrame, seeds: range) -> tuple[DataFrame, DataFrame]:
    """The members of all nodes, and the nodes, checked to hold one sequence of turns each."""
    spark = turns.sparkSession
    for seed in seeds:
        folder = work_dir(spark, "trie")
        draw = Random(seed)
        _members(turns, heads, [draw.randrange(1 << 20, p - 1) for p in PRIMES]).write.parquet(f"{folder}/members")
        members = spark.read.parquet(f"{folder}/members")
        nodes = members.groupBy(NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("longest"), F.max("bytes").alias("bytes"),
            F.min("parent").alias("parent"), F.max("parent").alias("other_parent"), F.min("turn").alias("turn"), F.max("turn").alias("other_turn"),
        )
        nodes.write.parquet(f"{folder}/nodes")
        nodes = spark.read.parquet(f"{folder}/nodes")
        if nodes.where("parent <> other_parent OR turn <> other_turn").isEmpty():
            return members, nodes.drop("other_parent", "turn", "other_turn")
    raise RuntimeError("different conversations kept having equal fingerprints")


def _ends(members: DataFrame) -> DataFrame:
    """The hash of the ids of all conversations that end at each node, as ``ends_sha256``.

    Ids are joined to strings in sorted ranges, however many end at one node;
    only these strings meet in one task, one after the other.
    """
    ends = members.where("depth = length").select(*NODE, "conv_id")
    ends = ends.repartitionByRange(*NODE, "conv_id").withColumn("part", F.spark_partition_id())
    runs = ends.groupBy(*NODE, "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        out = lambda: pa.RecordBatch.from_pylist([{"depth": node[0], "print": node[1], "ends_sha256": state.hexdigest()}])
        for batch in batches:
            for depth, number, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if (depth, number) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield out()
                node, state = (depth, number), hashlib.sha256(ids.encode())
        if node:
            yield out()

    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids").mapInArrow(digest, "depth long, print long, ends_sha256 string")


def conversation_trie(turns: DataFrame, heads: DataFrame, seeds: range = range(10)) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  ``heads`` has at most one row for each
    conversation: it is rebuilt as the first ``head`` turns of ``base_id``
    (all if there are fewer, none if there is no such conversation), then its own turns after its first ``head``.
    Conversations without a row stay as they are.

    The columns are ``conv_id``, the smallest member; ``depth``, the number of turns;
    ``parent_conv_id``, null at the root; ``n_convs``, the members; ``n_children``;
    ``n_leaves``, the childless nodes from here down; ``saved_tokens``, what storing each shared
    turn once would save from here down, in UTF-8 bytes of text; and ``ends_sha256`` of the ids of the members
    that end here, joined by commas.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of role and text, so
    repeated rows are turns of their own.  A null role or text is empty.  Rows without ``conv_id``
    are ignored.  An empty table has no nodes, not even a root.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "turns")
    _numbered(turns).write.parquet(folder)
    members, nodes = _nodes(spark.read.parquet(folder), heads, seeds)

    owned = nodes.withColumns({"leaf": F.expr("if(longest = depth, 1L, 0L)"), "saved": F.expr("(n_convs - 1) * bytes")})
    owned = with_sums_before(owned, ["conv_id"], ["depth"], {"leaves_above": "leaf", "saved_above": "saved"})
    totals = owned.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    below = salted_join(members.select("conv_id", *NODE), totals, ["conv_id"], spread_by=["depth"])

    # All facts about a node meet in one aggregation.
    facts = owned.select(*NODE, "parent", "conv_id", "n_convs", (-F.col("leaves_above")).alias("leaves"), (-F.col("saved_above")).alias("saved"))
    facts = facts.unionByName(below.groupBy(NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), True)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print"))
    facts = facts.unionByName(children.agg(F.count("*").alias("n_children")), True).unionByName(_ends(members), True)
    found = facts.groupBy(NODE).agg(
        F.max("parent").alias("parent"), F.max("conv_id").alias("conv_id"), F.max("n_convs").alias("n_convs"),
        F.coalesce(F.max("n_children"), F.lit(0)).alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"),
    )

    # The root may have a third of all nodes as children; its smallest member is the smallest of all.
    smallest = nodes.agg(F.min("conv_id")).first()[0]
    above = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    deep = salted_join(found.where("depth > 1"), above, ["depth", "parent"], spread_by=["print"])
    top = found.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest).cast("long")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return deep.select(columns).union(top.select(columns))
