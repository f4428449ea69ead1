"""Token files and byte-level BPE against the tokenizer libraries themselves."""

import base64
import hashlib
import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalake.llm import byte_bpe, token_files
from catalake.llm.jobs import BYTE_BPE, WORD_BPE

from .corpus import SCHEMA, documents

SIGNS = "ab Zé'sŚ\x1c\x1f\xa0\x85 \n\t 09,.!?ßİñ中文\U0001f600<|endoftext|>'ll'réﬁ​\x00"


def odd_texts(seed, n, longest):
    rng = random.Random(seed)
    return ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch, word_bpe):
    texts = [None, "", "Don't STOP, it's 1999.", "a " * 5_000, *odd_texts(1, 300, 80)]
    token_files.write_tokens(documents(spark, texts), word_bpe, f"{scratch}/t", 2)
    tokenizer, start, expected = Tokenizer.from_file(word_bpe), 0, []
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    tokens = token_files.read_tokens(spark, f"{scratch}/t")
    assert sorted(map(tuple, token_files.with_ids_crc32(tokens).collect())) == expected
    found = token_files.read_tokens(spark, f"{scratch}/t", F.col("doc_id") == 2).collect()
    assert [(r.doc_id, r.start) for r in found] == [expected[2][:2]]


def test_words_are_normalized_many_at_once(word_bpe):
    encoder, calls = token_files.WordCachingEncoder(word_bpe), []
    tokenizer = encoder.tokenizer
    normalizer = SimpleNamespace(normalize_str=lambda text: calls.append(text) or tokenizer.normalizer.normalize_str(text))
    encoder.tokenizer = SimpleNamespace(normalizer=normalizer, encode_batch_fast=tokenizer.encode_batch_fast)
    text = " ".join(f"É{i}e\u0301" for i in range(1_000))
    assert encoder.encode(pa.array([text])).to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]
    assert len(calls) <= 10
    spaced = "é\xa0b \u2003 \u0301x Ü\u2003"  # words that hold white space themselves
    assert encoder.encode(pa.array([spaced])).to_pylist() == [tokenizer.encode(spaced, add_special_tokens=False).ids]


def test_token_files_of_odd_tables(spark, scratch, word_bpe):
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), word_bpe, f"{scratch}/empty")
    assert token_files.read_tokens(spark, f"{scratch}/empty").count() == 0
    token_files.write_tokens(documents(spark, [(None, "a"), (3, "b"), (3, "b")]), word_bpe, f"{scratch}/odd")
    assert sorted((str(r.doc_id), r.start) for r in token_files.read_tokens(spark, f"{scratch}/odd").collect()) == [("3", 1), ("3", 2), ("None", 0)]


def test_words_are_encoded_right_when_caches_overflow(word_bpe):
    encoder, tokenizer = token_files.WordCachingEncoder(word_bpe, cached_words=50), Tokenizer.from_file(word_bpe)
    tokenizer.encode_special_tokens = True
    for seed in range(20):
        texts = odd_texts(seed, 50, 60)
        assert encoder.encode(pa.array(texts)).to_pylist() == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def plain(ranks):
    with open(ranks, "rb") as f:
        return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}, special_tokens={})


@pytest.mark.parametrize(("leaf", "window"), [(1, 1), (3, 2), (10, 4), (40, 64)])
def test_joined_halves_equal_the_whole(ranks, leaf, window):
    with open(ranks, "rb") as f:
        tree, whole = byte_bpe.TreeEncoder(f.read(), leaf_chars=leaf, window_chars=window), plain(ranks)
    for text in [*odd_texts(leaf, 400, 150), " " * 99, "a" * 99, "\n \n" * 30, " '" * 40, "1" * 50 + "'ll" * 20]:
        ids = tree.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text), text
        assert tree.decode(ids) == text.encode()


def test_round_trip_of_a_table(spark, ranks):
    texts = [None, "", "word " * 9_000, *odd_texts(5, 50, 200)]
    docs = documents(spark, texts).withColumn("ids", F.lit("replaced"))
    got = byte_bpe.with_ids_digest(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)).collect()
    whole = plain(ranks)
    for r in got:
        ids = whole.encode_ordinary(texts[r.doc_id] or "")
        assert (r.ids, r.n_tokens, r.ids_sha256, bytes(r.decoded)) == (ids, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), (texts[r.doc_id] or "").encode())
    assert len(got) == len(texts) and byte_bpe.encode(spark.createDataFrame([], SCHEMA), ranks).count() == 0
