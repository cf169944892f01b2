import hashlib
import random
import re

import numpy as np

from lotwise.llm import decontamination as d


def by_hand(docs, items):
    def words(t):
        t = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(13, len(v))
            windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if v else set()
            for i in range(len(w) - n + 1 if v else 0):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item_id)
        out[doc_id] = (len(w), len(hit), found)
    return out


def made_up(pick, n, kinds=6):
    return " ".join(pick.choice("Ab éc d-e 1f g".split()[:kinds]) for _ in range(n))


def test_spans_equal_a_plain_search(spark):
    pick = random.Random(3)
    items = [(i, made_up(pick, n, 5)) for i, n in enumerate([40, 30, 13, 12, 9, 14])] + [(6, None), (7, " . "), (0, made_up(pick, 15, 5))]
    docs = [(i, made_up(pick, pick.randrange(60)) + " " + items[i % 6][1] + " zz " + (items[(i * 7) % 6][1] or "")[5:]) for i in range(40)]
    docs += [(40, None), (41, ""), (42, items[0][1] * 3), (43, items[0][1] * 3)]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = by_hand(docs, items)
    for block_bytes in (1 << 20, 60):
        found = d.benchmark_spans(documents, benchmark, block_bytes)
        got = {r.doc_id: (r.n_words, sum(r.ends) - sum(r.starts), set(r.items)) for r in found.collect()}
        assert got == expected


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(1)
    text = pick.integers(0, 4, 300)
    index = d.FmIndex(text, 3)
    patterns = np.array([[1, 2], [3, 3], [2, 1]])
    for pattern, low, high in zip(patterns, *index.search(patterns)):
        at = sorted(index.locate(np.arange(low, high)).tolist())
        assert at == [i for i in range(299) if (text[i:i + 2] == pattern).all()]


def test_report_on_given_tables(spark, small):
    rows = d.document_contamination(spark, small).collect()
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    expected = by_hand(docs, [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()])
    for r in rows:
        n, hit, items = expected[r.doc_id]
        ids = ",".join(sorted(map(str, items)))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            n, hit, len(items), hashlib.sha256(ids.encode()).hexdigest(), hit > 0 and 20 * hit >= n)
