"""Corpora of token ids as files of compressed bit planes.

Token ids are small numbers in wide integers.  A file takes them in blocks of
``BLOCK`` ids and stores each block by planes: all lowest bytes (or bits)
together, then all second ones and so on, each plane compressed by itself with
zstandard.  The high planes are nearly constant and shrink to almost nothing.

Layout of a file::

    magic | planes of block 0 | planes of block 1 | ... | index | index length (8 bytes) | magic

The index, compressed JSON followed by two arrays, lists where each block
begins and how long its planes are, so a reader fetches only the blocks that
it needs, and gives each document's id and number of ids.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from playrec.llm.tokens import END_ID, encoder

MAGIC = b"TKPLANE1"
BLOCK = 1 << 18

MANIFEST = "part int, file string, documents long, ids long"
READ = "doc_id long, start long, n_tokens long, ids binary"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The block's planes, lowest first: 4 of bytes, or 32 of bits."""
    by_byte = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if not bits:
        return [plane.tobytes() for plane in by_byte]
    return [np.packbits(plane >> k & 1).tobytes() for plane in by_byte for k in range(8)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block, from what :func:`to_planes` gave."""
    if len(planes) == 4:
        by_byte = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    else:
        each = [np.unpackbits(np.frombuffer(plane, np.uint8), count=n) for plane in planes]
        by_byte = np.stack([sum(each[8 * k + bit] << bit for bit in range(8)) for k in range(4)]).astype(np.uint8)
    return np.ascontiguousarray(by_byte.T).reshape(-1).view("<u4")


class PlaneWriter:
    """Writes one file, a block at a time."""

    def __init__(self, out, bits: bool = False, level: int = 3):
        self._out, self._bits = out, bits
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._waiting, self._n_waiting = [], 0
        self._blocks: list[list[int]] = []
        self._docs: list[int | None] = []
        self._counts: list[int] = []
        self._at = len(MAGIC)
        out.write(MAGIC)

    @property
    def totals(self) -> tuple[int, int]:
        """Documents and ids taken so far."""
        return len(self._docs), sum(self._counts)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._docs.append(doc_id)
        self._counts.append(len(ids) // 4)
        self._waiting.append(ids)
        self._n_waiting += len(ids) // 4
        if self._n_waiting >= BLOCK:
            self._flush(BLOCK)

    def _flush(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self._waiting), "<u4")
        done = 0
        while len(ids) - done >= least and done < len(ids):
            block = ids[done : done + BLOCK]
            planes = [self._compress(plane) for plane in to_planes(block, self._bits)]
            self._blocks.append([self._at, len(block), *map(len, planes)])
            for plane in planes:
                self._out.write(plane)
                self._at += len(plane)
            done += len(block)
        self._waiting, self._n_waiting = [ids[done:].tobytes()], len(ids) - done

    def close(self) -> None:
        self._flush(1)
        null = [k for k, doc_id in enumerate(self._docs) if doc_id is None]
        head = json.dumps({"blocks": self._blocks, "documents": len(self._docs), "null_ids": null}).encode()
        arrays = np.array([d or 0 for d in self._docs], "<i8").tobytes() + np.array(self._counts, "<i8").tobytes()
        index = self._compress(len(head).to_bytes(8, "little") + head + arrays)
        self._out.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_planes(file) -> Iterator[tuple[int | None, int, bytes]]:
    """Each document of an open file: its id, the file's ids before it, and its ids."""
    size = file.size()
    file.seek(size - 16)
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a complete file of token planes")
    length = int.from_bytes(tail[:8], "little")
    file.seek(size - 16 - length)
    expand = zstandard.ZstdDecompressor().decompress
    index = expand(file.read(length))
    at = 8 + int.from_bytes(index[:8], "little")
    head = json.loads(index[8:at])
    docs, counts = np.frombuffer(index[at:], "<i8").reshape(2, -1)
    null = set(head["null_ids"])
    blocks = iter(head["blocks"])
    have, at, start = b"", 0, 0
    for k, (doc_id, count) in enumerate(zip(docs.tolist(), counts.tolist())):
        if len(have) - at < 4 * count:
            parts, size = [have[at:]], len(have) - at
            while size < 4 * count:
                begin, n, *planes = next(blocks)
                file.seek(begin)
                parts.append(from_planes([expand(file.read(x)) for x in planes], n).tobytes())
                size += 4 * n
            have, at = b"".join(parts), 0
        yield (None if k in null else doc_id), start, have[at : at + 4 * count]
        at += 4 * count
        start += count


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, bits: bool = False) -> DataFrame:
    """Encode ``docs`` and write their ids below ``folder`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is the end id alone, null ids come first, and rows with equal
    ids are ordered by their text.  ``folder`` must be one that every executor
    reaches.  A task that is run again writes a new file; only files named in
    the manifest count, so a lost executor leaves nothing half-written behind.

    Returns the manifest, one row for each file: its place in the order
    (``part``), ``file``, ``documents`` and ``ids``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, out = encoder(tokenizer, end_id).encode, None, None
        part = TaskContext.get().partitionId()
        file = f"{folder}/ids/part-{part:06d}-{uuid.uuid4().hex}.planes"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    system, path = _store(file)
                    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(path)
                    writer = PlaneWriter(out, bits)
                writer.add(doc_id, encode(text.as_py()))
        if writer is not None:
            writer.close()
            out.close()
            row = [[part], [file], *([x] for x in writer.totals)]
            types = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], names=["part", "file", "documents", "ids"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back, one task for each file.

    Returns ``doc_id``, ``start`` (ids of all documents before it in the whole
    corpus), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    Only the manifest, a row for each file, passes through the driver.
    """
    files, before = [], 0
    for row in manifest.orderBy("part").collect():
        files.append((row.file, before))
        before += row.ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(*(column.to_pylist() for column in batch.columns)):
                system, path = _store(file)
                with system.open_input_file(path) as source:
                    rows, size = [], 0
                    for doc_id, start, ids in read_planes(source):
                        rows.append((doc_id, first + start, len(ids) // 4, ids))
                        size += len(ids)
                        if size >= 16 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    spark = manifest.sparkSession
    listed = spark.createDataFrame(files, "file string, first long")
    return listed.repartition(max(1, len(files))).mapInArrow(read, READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["doc_id", "start", "n_tokens", "ids"])
