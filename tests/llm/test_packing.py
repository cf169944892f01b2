import os
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lotwise.llm import packing


def total(patterns):
    out = {}
    for times, content in patterns:
        for n, k in content:
            out[n] = out.get(n, 0) + times * k
    return out


def fewest(sizes, capacity):
    """The least number of sequences, by trying every arrangement."""
    best = [len(sizes)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= sizes[i] and room not in rooms[:k]:
                place(i + 1, [*rooms[:k], room - sizes[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best[0]


def test_plan_against_every_arrangement():
    pick, extra = random.Random(2), 0
    for _ in range(150):
        sizes = sorted((pick.randint(1, 20) for _ in range(pick.randint(0, 9))), reverse=True)
        counts = {n: len(list(g)) for n, g in groupby(sizes)}
        patterns = packing.plan_sequences(counts, 20)
        assert total(patterns) == counts
        assert all(sum(n * k for n, k in c) <= 20 for _, c in patterns)
        least = fewest(sizes, 20)
        extra += sum(t for t, _ in patterns) - least
        reduced = dict(counts)
        fixed = packing.fixed_by_dominance(reduced, 20)
        rest = [n for n, c in reduced.items() for _ in range(c)]
        assert sum(t for t, _ in fixed) + fewest(sorted(rest, reverse=True), 20) == least
    assert extra <= 3


@pytest.mark.parametrize("cached", [packing._CACHED_WORDS, 10])
def test_words_are_tokenized_as_in_their_texts(odd, monkeypatch, cached):
    monkeypatch.setattr(packing, "_CACHED_WORDS", cached)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = pq.read_table(f"{odd}/documents.parquet", columns=["text"])["text"].to_pylist()[:300]
    by_word, tokenizer = packing.WordTokenizer(path), Tokenizer.from_file(path)
    for part in (texts[:100], texts[100:200], texts[200:], texts[:100]):
        expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in part]
        assert by_word(part) == expected


def test_pieces_round_trip(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, " It's\t\x1cÉ́ x1 <|endoftext|>y\n\nİ ΑΣ Σ́ "), (-4, "ab " * 5000), (-5, "A.B, c!, «D», É. e\u0301, x-Y. <|ENDOFTEXT|> <|endoftext|> , . .. ９, Ǆ."), (-6, "T\u0308 H\u0331x")], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = packing.pack_documents(docs, path).collect()
    tokenizer, got = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4")
        assert (len(ids), zlib.crc32(r.ids), r.start) == (r.length, r.ids_crc32, len(got.setdefault(r.doc_id, [])))
        got[r.doc_id].extend(ids.tolist())
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for _, pieces in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in pieces:
            assert r.offset == end
            end += r.length
        assert end <= 2048
    least = -(-sum(r.length for r in rows) // 2048)
    assert len({r.sequence_id for r in rows}) <= least + 1


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
