"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints within a few bits of each other are found without comparing all
pairs.  The 64 bits are cut into blocks, so many that two linked fingerprints
differ by at most one bit in one of them.  In each block a covering code gives
the anchors: every value lies within one bit of exactly one anchor, its home.
A fingerprint is copied to all anchors within two bits, and there compared
with those at home: of two values one bit apart, each comes within two bits of
the other's home.

The code is a Hamming code over the first 15 bits of a block, joined with all
values of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from playrec.llm.components import connected_components
from playrec.session import work_dir

SEED = 42
#: Bits that the Hamming code of a block covers.
CODE = 15
#: Fingerprints at home with one anchor that one task compares; more are dealt out.
HOME_ROWS = 4096
#: Fingerprints that are copied to their anchors at a time.
TILE = 4096
#: Pairs of fingerprints compared at a time.
PAIRS = 1 << 20

#: Row b holds the eight bits of byte b, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's word shingles, each counted as often as it stands.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text of
    fewer words is one shingle; one without words gives 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    stops = list(accumulate(len(part) + 1 for part in parts))
    starts = [0, *stops[:-1]]
    if len(parts) > words:
        starts, stops = starts[: 1 - words or None], stops[words - 1 :]
    else:
        starts, stops = [0], [len(joined) + 1]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])], "<u8")
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[8 * k : 8 * k + 8] += np.bincount(column, minlength=256) @ _BITS
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (long, the same 64 bits) for each row of ``docs``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(each, "doc_id long, fingerprint long")


def blocks_of(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each block: one of them differs by at most one bit."""
    n = max(3, max_bits // 2 + 1)
    edges = [64 * k // n for k in range(n + 1)]
    if edges[1] < CODE:
        raise ValueError(f"max_bits must be at most {2 * (64 // CODE) - 1}")
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def home_anchor(values: np.ndarray) -> np.ndarray:
    """The only anchor within one bit of each block value."""
    syndrome = np.zeros(len(values), np.int64)
    for k in range(CODE):
        syndrome ^= (values >> k & 1) * (k + 1)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def anchors_within_two(values: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All anchors within two bits, as (rows, anchors) in parts; the home is the first part."""
    home, rows = home_anchor(values), np.arange(len(values))
    found = [(rows, home)]
    inside = home == values
    for k in range(CODE, width):  # one bit beyond the code, and at most one inside it
        found.append((rows, home ^ (1 << k)))
        if inside.any():
            found += [(rows[inside], home[inside] ^ (1 << k) ^ (1 << j)) for j in range(k + 1, width)]
    if not inside.all():  # two bits inside the code, which flip the syndrome to nought
        off, own = values[~inside], rows[~inside]
        syndrome = np.log2((off ^ home[~inside]).astype(np.float64)).astype(np.int64) + 1
        for k in range(1, CODE + 1):
            other = syndrome ^ k
            fits = (other > k) & (other <= CODE)
            found.append((own[fits], off[fits] ^ (1 << (k - 1)) ^ (1 << (other[fits] - 1))))
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fingerprints and home flags of each anchor and part, from rows sorted by both."""
    held: list[list[np.ndarray]] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, part, prints, home = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(anchor)]):
            if key != (now := (anchor[a], part[a])):
                if held:
                    yield tuple(map(np.concatenate, zip(*held)))
                held, key = [], now
            held.append([prints[a:b], home[a:b]])
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def links_at_anchor(prints: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect each resident with all fingerprints within ``max_bits`` of it.

    A link is left out if earlier ones connect its ends, so a dense group of n
    fingerprints gives n - 1 links and not all its pairs.
    """
    residents = np.flatnonzero(home)
    bits = prints.view(np.uint64)  # the bits of a negative number are those of its absolute value
    links: list[tuple[int, int]] = []
    label = np.arange(len(prints))
    rows = max(1, PAIRS // len(prints))
    for at in range(0, len(residents), rows):
        some = residents[at : at + rows]
        near = np.bitwise_count(bits[some, None] ^ bits[None, :]) <= max_bits
        for k in np.flatnonzero(near.sum(axis=1) > 1):
            own, others = some[k], np.flatnonzero(near[k])
            groups, first = np.unique(label[others], return_index=True)
            if len(groups) > 1:
                links += [(int(prints[own]), int(prints[x])) for x in others[first] if label[x] != label[own]]
                label[np.isin(label, groups)] = groups[0]
    return links


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has each ``fingerprint`` once.  Not every close pair is
    returned, but every two close fingerprints are connected.  An anchor that
    is home to more than ``HOME_ROWS`` fingerprints is split: each part compares
    some of the residents with all that come near the anchor.
    """
    blocks = blocks_of(max_bits)

    def copy(batches: Iterator[pa.RecordBatch], visits: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(column), TILE):
                prints = column[at : at + TILE]
                for k, (first, width) in enumerate(blocks):
                    values = prints.view(np.uint64) >> np.uint64(first) & np.uint64((1 << width) - 1)
                    values = values.astype(np.int64)
                    parts = anchors_within_two(values, width) if visits else [(np.arange(len(values)), home_anchor(values))]
                    rows = np.concatenate([r for r, _ in parts])
                    anchors = np.concatenate([a for _, a in parts]) | k << 58
                    home = np.arange(len(rows)) < len(prints)
                    yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(prints[rows]), pa.array(home)], names=["anchor", "fingerprint", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, home in _runs(batches):
            links = links_at_anchor(prints, home, max_bits) if len(prints) > 1 else []
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    copied = "anchor long, fingerprint long, home boolean"
    prints = distinct.select("fingerprint")
    homes = prints.mapInArrow(lambda batches: copy(batches, False), copied).groupBy("anchor").count()
    crowded = homes.where(F.col("count") > HOME_ROWS).select("anchor", F.ceil(F.col("count") / HOME_ROWS).alias("parts"))
    folder = work_dir(distinct.sparkSession, "anchors")
    crowded.write.parquet(folder)  # mostly empty; its size on disk then decides how it is joined
    crowded = distinct.sparkSession.read.schema("anchor long, parts long").parquet(folder)

    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = (
        prints.mapInArrow(lambda batches: copy(batches, True), copied)
        .join(crowded, "anchor", "left")
        .select("anchor", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "fingerprint", "home", parts.alias("parts"))
        .withColumn("home", F.col("home") & (F.pmod(F.xxhash64("fingerprint"), F.col("parts")) == F.col("part")))
        .drop("parts")
    )
    return dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the rows of ``docs`` whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    that are null or without words all have fingerprint 0 and are linked like
    any others.  Equal fingerprints are compared once, however many rows hold
    them.  A null ``doc_id`` takes part but never names a group that has
    another id.  An empty table gives an empty result.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` of the row's group.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "simhash")
    fingerprints(docs, words).write.parquet(folder)
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id``: rows that repeat an id stay or go
    together, and rows without an id stay.
    """
    found = near_duplicates(docs, words, max_bits)
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
