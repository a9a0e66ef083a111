"""Byte-level BPE against tiktoken, on texts with every kind of character."""

import gc
import os
import weakref

import numpy as np
import pytest
import tiktoken

from snapmart.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def model(ranks_path):
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(ranks_path))


@pytest.fixture(scope="module")
def library(model):
    ranks = {token: i for i, token in enumerate(model.tokens)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_hash_is_minimal_and_perfect(model):
    assert sorted(model.hash.slot(model.tokens).tolist()) == list(range(len(model.tokens)))


def test_ids_equal_tiktoken(model, library):
    random = np.random.default_rng(3)
    letters = list("abcdeéü ñß'sdt \n\t  109.,!?<|>  \x1c\x85日本😀")
    texts = ["", " ", "a" * 5000, "<|endoftext|> it's we'll", "\n\n  x  \n", "ab" * 3000 + " " * 3000]
    texts += ["".join(random.choice(letters, random.integers(1, 200))) for _ in range(400)]
    texts += ["x".join(chr(c) for c in range(start, start + 500) if not 0xD800 <= c < 0xE000) for start in range(0, 0x11000, 500)]
    for text, ids in zip(texts, model.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text), repr(text[:80])
        assert model.decode(ids) == text.encode()


def test_documents(spark, ranks_path, library):
    rows = [(1, "hello there", "a"), (2, None, "b"), (None, "", None), (1, "hello there", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = byte_bpe.encoded_documents(documents, ranks_path).collect()
    assert [(r.doc_id, r.token_ids, bytes(r.decoded)) for r in got] == [
        (i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows
    ]
    assert byte_bpe.encoded_documents(documents.limit(0), ranks_path).count() == 0


def test_remembered_ids_go_with_their_models():
    tokens = [bytes([i]) for i in range(256)] + [b"ab"]
    first, second = byte_bpe.ByteBpe(tokens), byte_bpe.ByteBpe(tokens)
    assert [ids.tolist() for ids in first.encode(["ab b", None])] == [[256, 32, 98], []]
    assert second.known is first.known and len(first.known)
    kept = weakref.ref(first.known)
    del first, second
    gc.collect()
    assert kept() is None
