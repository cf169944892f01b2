import hashlib
import random
from collections import Counter

from lotwise.llm.repeats import remove_repeats


def by_hand(docs, length):
    starts = Counter(t[i:i + length] for t in docs.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, t in docs.items():
        cut = [False] * len(t)
        for i in range(len(t) - length + 1):
            if starts[t[i:i + length]] > 1:
                cut[i:i + length] = [True] * length
        kept = bytes(b for b, c in zip(t, cut) if not c)
        spans = sum(c and not (i and cut[i - 1]) for i, c in enumerate(cut))
        out[doc_id] = (len(t), sum(cut), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_equal_a_brute_force_search(spark):
    pick = random.Random(5)

    def prose(n):
        return "".join(pick.choice("abcdé \n") for _ in range(n))

    shared, text = prose(90), prose(400)
    texts = [text, text, text[:150] + "X" + text[151:], prose(50) + shared + prose(60), shared, prose(30) + shared[5:],
             "ab" * 200, "z" * 61, "", None, prose(39), shared + shared, text[100:180] + prose(20) + text[300:360]]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeats(docs, length=40, windows=(30, 5, 1), keep_text=False).collect()}
    assert got == by_hand({i: (t or "").encode() for i, t, _ in rows}, 40)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
