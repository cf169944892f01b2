import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lotwise.llm import subwords


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(path, texts):
    tokenizer, coder = Tokenizer.from_file(path), subwords.SubwordCoder(path)
    for start in range(0, len(texts), 400):
        part = texts[start:start + 400]
        for text, got in zip(part, coder.encode(part)):
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(got, "<u4").tolist() == ids, text
            assert coder.decode(got) == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("limit", [10, 10 ** 6])
def test_same_ids_as_the_tokenizers_library(path, small, monkeypatch, limit):
    monkeypatch.setattr(subwords, "MAX_NODES", limit)
    monkeypatch.setattr(subwords, "MAX_CHUNKS", limit)
    check(path, pq.read_table(f"{small}/documents.parquet", columns=["text"])["text"].to_pylist())


def test_random_characters(path):
    pick = random.Random(5)
    near = ["".join(pick.choice("abcdefthe'sinAÉßor.,!1é \t\n") for _ in range(pick.randint(0, 200))) for _ in range(1500)]
    far = ["".join(chr(pick.choice([pick.randint(0, 0x2FF), pick.randint(32, 0xD7FF), pick.randint(0x300, 0x36F), 84, 97]))
                   for _ in range(60)) for _ in range(1500)]
    check(path, near + far)


def test_odd_texts(path):
    check(path, [None, "", "   ", "a" * 5000, "ab" * 3000 + "é" * 3000, "<|endoftext|>A<|ENDOFTEXT|> x<|startoftext|>'s", "It's T̈ İ ΑΣ\x1cx", "x" * 10 ** 6])


def test_documents_round_trip(spark, path):
    docs = spark.createDataFrame([(1, "Some words", "x"), (1, "Some words", "y"), (None, None, "z"), (3, "", "z")], "doc_id long, text string, ids string")
    encoded = subwords.encode_documents(docs, path)
    texts = [(r.doc_id, r.text) for r in subwords.decode_documents(encoded, path).collect()]
    assert sorted(texts, key=str) == [(1, "some</w> words</w>"), (1, "some</w> words</w>"), (3, ""), (None, "")]
    assert sorted(r.n_tokens for r in subwords.token_digests(docs, path).collect()) == [0, 0, 2, 2]
    assert subwords.token_digests(docs.limit(0), path).count() == 0
