"""Packing and token files give back exactly the ids that the tokenizer gives."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playrec.llm import packing, token_planes
from playrec.llm.tokens import DocumentEncoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [
    "One word. And  two   spaces, \n a line\n\n  end ", " leading", "", None, "é ß 汉字 😀 é don't U.S.A. 3.14!", "a", "\t", "<|endoftext|> is text",
    "word " * 3000, "x" * 5000, "One word. And  two   spaces, \n a line\n\n  end ", "stop.  Next  one", "ΟΔΟΣ ΟΔΟΣ. Straße! wait!! no.,",
]


def plain_ids(file, text):
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "other") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("file", FILES)
@pytest.mark.parametrize("text", TEXTS)
def test_encoder_equals_the_tokenizer(file, text):
    assert np.frombuffer(DocumentEncoder(tokenizer_file(file)).encode(text), "<u4").tolist() == plain_ids(file, text)


def test_pieces_are_powers_of_two_and_rebuild_each_document(docs):
    rows = packing.pack_documents(docs, tokenizer_file(FILES[0]), max_length=256).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert all(row.length & (row.length - 1) == 0 and row.length <= 256 and row.offset == 0 for row in rows)
    for doc_id, text in enumerate(TEXTS):
        own = sorted((row.start, bytes(row.ids), row.doc_tokens) for row in rows if row.doc_id == doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids, _ in own), "<u4").tolist()
        assert ids == plain_ids(FILES[0], text) and {total for *_, total in own} == {len(ids)}


def test_max_length_must_be_a_power_of_two(docs):
    with pytest.raises(ValueError):
        packing.pack_documents(docs, tokenizer_file(FILES[0]), max_length=1000)


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip_in_order_of_ids(docs, tmp_path, bits):
    manifest = token_planes.write_token_files(docs, str(tmp_path), tokenizer_file(FILES[1]), bits=bits)
    rows = sorted(token_planes.read_token_files(manifest).collect())
    assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
    start = 0
    for row in rows:
        ids = plain_ids(FILES[1], TEXTS[row.doc_id])
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert packing.pack_documents(none, tokenizer_file(FILES[0])).count() == 0
    manifest = token_planes.write_token_files(none, str(tmp_path), tokenizer_file(FILES[1]))
    assert token_planes.read_token_files(manifest).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_planes_of_large_ids_and_several_blocks(monkeypatch, bits):
    monkeypatch.setattr(token_planes, "BLOCK", 64)
    rng = np.random.default_rng(0)
    docs = [(k if k % 5 else None, rng.integers(0, 1 << 32, n, dtype=np.uint32).astype("<u4").tobytes()) for k, n in enumerate([1, 0, 63, 300, 64, 7, 128])]
    out = io.BytesIO()
    writer = token_planes.PlaneWriter(out, bits)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    found = [(doc_id, ids) for doc_id, _, ids in token_planes.read_planes(pa.BufferReader(out.getvalue()))]
    assert found == docs
    with pytest.raises(ValueError):
        list(token_planes.read_planes(pa.BufferReader(out.getvalue()[:-3])))
