"""Encoding, packing and token files against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import jobs, packing, token_files
from vitrine.llm.tokens import Encoder, default_tokenizer
from vitrine.session import run_dir

VOCABULARY = Path(default_tokenizer()).read_text(encoding="utf-8")
#: Made up for the test: odd white space, special tokens, clashing columns, nulls, repeated rows, a long text.
ROWS = [
    (3, "The quick  brown\n\n\nfox, can't.", 7), (1, None, None), (2, "", 1), (5, "word " * 3000, 0),
    (5, "word " * 3000, 0), (4, " \t<|endoftext|>\r\n é漢 ", 2), (None, "no number", 3), (9, "a\n\n b", 4),
    (10, "one<|endoftext|> two <|endoftext|>", 5), (11, "A longer text, of 300 kilobytes.\n" * 9000, 6),
]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_str(VOCABULARY)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer_on_odd_white_space(reference):
    encode, draw = Encoder(VOCABULARY).encode, random.Random(4)
    parts = ["a", "ab", " ", " ", "\n", "\n\n", "\t", "'s", "1", "é", "\x1c", "\x85", "\xa0", "!", ".", ",", "漢", "'", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert np.frombuffer(encode(text), "<u4").tolist() == reference(text), repr(text)


def test_pieces_hold_every_id_once_and_sequences_are_full(spark, reference):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, part int").repartition(3)
    sequences = packing.pack_documents(docs, VOCABULARY, end_id=1, length=64)
    rows = sorted(packing.read_pieces(sequences).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in rows:
        assert r.sequence_id * 64 + r.offset == at and len(r.ids) == 4 * r.length > 0
        at += r.length
    stream = np.frombuffer(b"".join(bytes(r.ids) for r in rows), "<u4").tolist()
    got, doc = [], []
    for i in stream:
        doc.append(i)
        if i == 1 and doc:
            got.append(tuple(doc))
            doc = []
    assert sorted(got) == sorted(tuple([*reference(t), 1]) for _, t, _ in ROWS)
    full = sequences.orderBy("sequence_id").collect()
    assert [r.sequence_id for r in full] == list(range(len(full))) and sum(r.n_tokens for r in full) == at
    assert b"".join(bytes(r.ids) for r in full)[: 4 * at] == b"".join(bytes(r.ids) for r in rows)
    assert all(len(r.ids) == 4 * 64 for r in full[:-1])


def test_token_files_give_back_every_id_and_any_single_one(spark, reference):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, part int").repartition(3)
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path, VOCABULARY, end_id=2, partitions=3)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    expected = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [r[0] for r in expected]
    at = 0
    for r, (_, text, _) in zip(rows, expected):
        assert np.frombuffer(r.ids, "<u4").tolist() == [*reference(text), 2] and r.start == at
        at += r.n_tokens
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).collect()
    for f in files:
        segment = token_files.Segment(bytes(f.content))
        assert [segment[n] for n in range(0, segment.n_tokens, 7)] == segment.ids()[::7].tolist()


def test_levels_keep_ids_of_any_size():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1] * 300, dtype=np.uint32)
    assert (token_files.decode_levels(token_files.encode_levels(ids)) == ids).all()
    segment = token_files.Segment(token_files.segment_bytes(0, 0, [1], [ids.tobytes()]))
    assert [segment[n] for n in range(len(ids))] == ids.tolist()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, VOCABULARY).count() == 0
    path = run_dir(spark, "test-no-token-files")
    token_files.write_token_files(empty, path, VOCABULARY, partitions=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_jobs_agree_on_the_documents(spark, sf0001, reference):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = jobs.token_file_round_trip(spark, sf0001).orderBy("doc_id").collect()
    assert len(rows) == len(documents)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array([*reference(documents[r.doc_id]), 2], dtype="<u4").tobytes())
    sizes = jobs.pack_sequences(spark, sf0001).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert all(r[1] == r[2] for r in sizes) and len(sizes) == len(documents)
