"""Token ids against the library that owns the format, and decoding against the text."""

import hashlib
import random

import pytest

from lendwise.llm.bpe import StreamDecoder, decoded_text, encode_documents, load_machines
from lendwise.llm.jobs import tokenizer_file, tokens_job
from lendwise.llm.packing import load_tokenizer

ALPHABETS = ["ab", "aei nth", "=- \n", "0123456789", "'s're ", "éèüñ ", "漢字かな", "\t  \r\n ", "abcdefghijklmnopqrstuvwxyz", "😀é "]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def test_random_strings_get_the_ids_of_the_library(ranks):
    machine, decoder = load_machines(ranks)
    library, draw = load_tokenizer(ranks), random.Random(3)
    for k in range(20_000):
        own = draw.choice(ALPHABETS)
        text = "".join(draw.choice(own if k % 2 else draw.choice(ALPHABETS)) for _ in range(draw.randint(0, 50)))
        ids = machine.encode(text)
        assert ids == library.encode_ordinary(text)
        assert "".join(decoder.stream(ids)) == text


def test_long_runs_take_linear_time(ranks):
    text = "a" * 200_000 + " " * 200_000 + "=-" * 100_000
    assert load_machines(ranks)[0].encode(text) == load_tokenizer(ranks).encode_ordinary(text)


def test_decoding_any_bytes_one_by_one():
    decoder, draw = StreamDecoder({b: bytes([b]) for b in range(256)}), random.Random(4)
    parts = [0x41, 0xC3, 0xA9, 0xE6, 0xBC, 0xA2, 0xF0, 0x9F, 0x98, 0x80, 0xFF, 0xED, 0xA0]
    for _ in range(5_000):
        data = bytes(draw.choices(parts, k=draw.randint(0, 12)))
        assert "".join(decoder.stream(data)) == data.decode("utf-8", "replace")


def test_odd_documents(spark, ranks):
    # Texts made up for the test; the special token's name is ordinary text.
    texts = [None, "", "a <|endoftext|> b", " \x00﻿\n", "word " * 50_000, "same", "same"]
    ids = [None, 1, 2, 3, 2**62 + 1, 5, 5]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, tokens string")
    rows = encode_documents(docs, ranks).withColumn("back", decoded_text("tokens", ranks)).collect()
    library = load_tokenizer(ranks)
    want = sorted((str(i), library.encode_ordinary(t or ""), t or "") for i, t in zip(ids, texts))
    assert sorted((str(r.doc_id), r.tokens, r.back) for r in rows) == want
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_digests_of_whole_documents(spark, sf0001, ranks):
    library = load_tokenizer(ranks)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = tokens_job(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
