"""Encoding with a byte-level vocabulary and token files, against the public tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from deliveryscope.llm import rans
from deliveryscope.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts
from deliveryscope.llm.jobs import BYTE_BPE_MODEL, BYTE_BPE_RANKS, tokenizer_path
from deliveryscope.llm.token_files import read_tokens, write_tokens

PIECES = ["a", "b", " ", "  ", "\n", "\t", "é", "漢", "🙂", "'s", "'ll", "1", "23", "!", "...", "aaa", "the", " of", "\x1c", "\x85", "　", "<|endoftext|>"]


def texts(n, seed=3):
    chosen = random.Random(seed)
    made = ["".join(chosen.choice(PIECES) for _ in range(chosen.randint(0, 14))) for _ in range(n)]
    return [*made, None, "", " ", "word " * 30_000, "x" * 20_000, "same text", "same text"]


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_path(BYTE_BPE_RANKS), "rb") as file:
        bpe = ByteBpe(file.read())
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def test_ids_and_decoded_bytes_equal_those_of_the_library(spark, library):
    given = dict(enumerate(texts(2000)))
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in given.items()], "doc_id long, text string, ids string, n_tokens int")
    rows = encode_texts(docs, tokenizer_path(BYTE_BPE_RANKS), keep=("doc_id", "ids"),
                        outputs=("n_tokens", "ids", "ids_sha256", "decoded", "decoded_sha256")).collect()
    assert len(rows) == len(given)
    for row in rows:
        text = given[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert list(row.ids) == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert bytes(row.decoded) == text.encode() and row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table_encodes_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, tokenizer_path(BYTE_BPE_RANKS)).collect() == []


@pytest.mark.parametrize("length", [0, 1, 2, 255, 256, 257, 70_000])
def test_coded_blocks_decode_to_the_same_ids(length):
    ids = (np.random.default_rng(length).pareto(0.4, length) * 3).clip(0, 50_000).astype(np.uint32)
    frequency = rans.frequencies(ids)
    state, words = rans.encode(ids, frequency)
    assert np.array_equal(rans.Decoder(frequency).decode(length, state, words), ids)


def test_token_files_read_back_in_order_of_ids(spark, scratch_dir):
    given = texts(3000, seed=5)
    docs = spark.createDataFrame([(i * 7 - 5000, t, 1) for i, t in enumerate(given)], "doc_id long, text string, start int").repartition(5)
    folder = f"{scratch_dir}/tokens"
    write_tokens(docs, tokenizer_path(BYTE_BPE_MODEL), folder)
    rows = sorted(read_tokens(spark, folder, outputs=("ids", "ids_crc32")).collect())
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_MODEL))
    tokenizer.encode_special_tokens = True
    before = 0
    for row, text in zip(rows, given, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, list(row.ids)) == (before, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)


def test_token_files_of_an_empty_table_and_of_null_ids(spark, scratch_dir):
    schema = "doc_id long, text string"
    write_tokens(spark.createDataFrame([], schema), tokenizer_path(BYTE_BPE_MODEL), f"{scratch_dir}/none")
    assert read_tokens(spark, f"{scratch_dir}/none").collect() == []
    write_tokens(spark.createDataFrame([(3, "b"), (None, "a"), (3, "b")], schema), tokenizer_path(BYTE_BPE_MODEL), f"{scratch_dir}/odd")
    rows = read_tokens(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (3, 2, 2), (3, 4, 2)]


def test_damaged_token_file_fails_the_read(spark, scratch_dir):
    write_tokens(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), tokenizer_path(BYTE_BPE_MODEL), f"{scratch_dir}/bad")
    [name] = os.listdir(f"{scratch_dir}/bad/data")
    with open(f"{scratch_dir}/bad/data/{name}", "r+b") as file:
        file.seek(-1, os.SEEK_END)
        last = file.read(1)[0]
        file.seek(-1, os.SEEK_END)
        file.write(bytes([last ^ 1]))
    with pytest.raises(Exception, match="checksum"):
        read_tokens(spark, f"{scratch_dir}/bad").collect()
