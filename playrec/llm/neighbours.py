"""Nearest vectors by a block matrix join on 8-bit codes.

Queries and candidates are dealt to blocks, and every pair of blocks is one
tile of the product matrix.  A tile multiplies vectors that are rounded to
8-bit integers.  The rounding error of each product has an upper bound, so
every candidate that might still belong to a query's nearest is known; only
those are computed again from the original values.  Results are therefore
exact.  Each query keeps its best in a heap, within a tile's task and again
when the tasks' results are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Queries that one task holds.
QUERY_ROWS = 32_768
#: Candidates that pass through one task.
CANDIDATE_ROWS = 262_144
#: Fewest tasks over which the candidates are dealt.
LEAST_STRIPES = 6
#: Products in one tile.
TILE = 1 << 21

CODED = "vec_id long, size int, vector binary, code binary, scale double, length double, error double"
FOUND = "query_id long, vec_id long, score double"


def encode_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scales, and the lengths of the decoded vectors and of the rounding errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    scale[scale == 0] = 1  # values too small to divide become code 0, all of them rounding error
    code = np.rint(vectors / scale[:, None]).clip(-127, 127).astype(np.int8)
    decoded = code * scale[:, None]
    return code, scale, np.linalg.norm(decoded, axis=1), np.linalg.norm(vectors - decoded, axis=1)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lists = batch.column(0), batch.column(1)
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            rows = lists.filter(pa.array(sizes == size))
            vectors = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            code, scale, length, error = encode_vectors(vectors)
            columns = [
                ids.filter(pa.array(sizes == size)),
                pa.array(np.full(len(vectors), size, np.int32)),
                pa.array([v.tobytes() for v in vectors], pa.binary()),
                pa.array([c.tobytes() for c in code], pa.binary()),
                *map(pa.array, (scale, length, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "size", "vector", "code", "scale", "length", "error"])


class _Block:
    """Coded vectors as matrices."""

    def __init__(self, batch: pa.RecordBatch):
        get = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        self.ids = get("vec_id")
        self.vectors = np.frombuffer(b"".join(get("vector")), np.float64).reshape(len(self.ids), -1)
        self.codes = np.frombuffer(b"".join(get("code")), np.int8).reshape(len(self.ids), -1)
        self.scale, self.length, self.error = get("scale"), get("length"), get("error")


class _Search:
    """The best candidates so far for a block of queries."""

    def __init__(self, queries: _Block, k: int):
        self.queries, self.k = queries, k
        # Sums of 8-bit products are exact in 32-bit floats up to 1040 values.
        self.kind = np.float32 if queries.codes.shape[1] <= 1040 else np.float64
        self.codes = queries.codes.astype(self.kind)
        self.least = np.full(len(queries.ids), -np.inf)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]

    def add(self, block: _Block) -> None:
        columns = min(len(block.ids), 4096)
        rows = max(1, TILE // columns)
        for c in range(0, len(block.ids), columns):
            for q in range(0, len(self.codes), rows):
                self._tile(slice(q, q + rows), block, slice(c, c + columns))

    def _tile(self, q: slice, block: _Block, c: slice) -> None:
        own, k = self.queries, self.k
        product = (self.codes[q] @ block.codes[c].T.astype(self.kind)) * (own.scale[q, None] * block.scale[c])
        slack = own.length[q, None] * block.error[c] + own.error[q, None] * (block.length[c] + block.error[c])
        slack += 1e-9 * (own.length[q, None] + own.error[q, None]) * (block.length[c] + block.error[c])  # of the sums themselves
        least = self.least[q]
        other = own.ids[q, None] != block.ids[c]
        if product.shape[1] > k:
            # Rows with the query's own id are no neighbours, however many there are.
            sure = np.partition(np.where(other, product - slack, -np.inf), -k, axis=1)[:, -k]
            least = np.maximum(least, sure)
        i, j = np.nonzero((product + slack >= least[:, None]) & other)
        for at in range(0, len(i), 1 << 17):
            a, b = i[at : at + (1 << 17)] + q.start, j[at : at + (1 << 17)] + c.start
            scores = np.einsum("ij,ij->i", own.vectors[a], block.vectors[b])
            for row, score, vec_id in zip(a.tolist(), scores.tolist(), block.ids[b].tolist()):
                heap = self.heaps[row]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
        self.least[q] = [heap[0][0] if len(heap) == k else -np.inf for heap in self.heaps[q]]

    def found(self) -> Iterator[pa.RecordBatch]:
        rows = [(q, -v, s) for q, heap in zip(self.queries.ids.tolist(), self.heaps) for s, v in heap]
        if rows:
            yield _batch(rows, ["query_id", "vec_id", "score"])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables need ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored.  Rows whose id or vector is null, or whose vector is
    empty, zero or holds a null, NaN or infinity, take no part.  Only vectors of the
    same number of values are compared, and none with one of its own id.  Rows
    that repeat an id are rows of their own.  An empty table gives an empty
    result.

    Returns ``query_id``, ``rank`` (from 1, nearest first, ties to the smaller
    ``vec_id``), ``vec_id`` and ``score``, the product in double precision.
    """
    candidates, wanted = _usable(vectors), _usable(queries)
    stripes = max(LEAST_STRIPES, -(-candidates.count() // CANDIDATE_ROWS))
    groups = max(1, -(-wanted.count() // QUERY_ROWS))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    held = wanted.mapInArrow(_coded, CODED).select("*", F.lit(0).alias("role"), dealt(groups).alias("group")).withColumn("stripe", every(stripes))
    passing = candidates.mapInArrow(_coded, CODED).select("*", F.lit(1).alias("role"), dealt(stripes).alias("stripe")).withColumn("group", every(groups))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, now = None, [], None
        for batch in batches:
            for key, rows in _runs(batch):
                if key[:3] != tile:
                    if now is not None:
                        yield from now.found()
                    tile, parts, now = key[:3], [], None
                if key[3] == 0:
                    parts.append(rows)
                    continue
                if now is None and parts:
                    now = _Search(_Block(pa.Table.from_batches(parts).combine_chunks().to_batches()[0]), k)
                if now is not None:
                    now.add(_Block(rows))
        if now is not None:
            yield from now.found()

    keys = ["size", "group", "stripe"]
    tiles = held.unionByName(passing).repartition(*keys).sortWithinPartitions(*keys, "role")
    partial = tiles.mapInArrow(search, FOUND)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, heap = None, []
        for batch in batches:
            rows = []
            for query_id, vec_id, score in zip(*(column.to_pylist() for column in batch.columns)):
                if query_id != query:
                    rows += _ranked(query, heap)
                    query, heap = query_id, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
            if rows:
                yield _ranked_batch(rows)
        if heap:
            yield _ranked_batch(_ranked(query, heap))

    ranked = partial.repartition("query_id").sortWithinPartitions("query_id")
    return ranked.mapInArrow(merge, "query_id long, rank int, vec_id long, score double")


def _usable(vectors: DataFrame) -> DataFrame:
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return plain.where(F.col("vec_id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slices of equal tile and role, with both."""
    if not batch.num_rows:
        return
    keys = np.stack([batch.column(name).to_numpy() for name in ("size", "group", "stripe", "role")], axis=1)
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
        yield tuple(keys[a].tolist()), batch.slice(a, b - a)


def _ranked(query: int | None, heap: list[tuple[float, int]]) -> list[tuple]:
    return [(query, rank, -vec_id, score) for rank, (score, vec_id) in enumerate(sorted(heap, reverse=True), 1)]


def _ranked_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["query_id", "rank", "vec_id", "score"])
