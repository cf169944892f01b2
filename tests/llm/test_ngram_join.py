import random
import re

import numpy as np
import pytest

from lotwise.llm import ngram_join
from lotwise.llm.components import connected_components


def components(nodes, linked):
    found = {n: n for n in nodes}
    again = True
    while again:
        again = False
        for a, b in linked:
            low = min(found[a], found[b])
            again |= found[a] != found[b]
            found[a] = found[b] = low
    return found


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(docs):
    sets = {i: shingles(t) for i, t in docs}
    ids = sorted(sets)
    linked = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = components(ids, linked)
    return {i: (len(sets[i]), found[i]) for i in ids}


def test_components(spark):
    pick = random.Random(4)
    links = [(i, i + 1) for i in range(100, 140)] + [(pick.randrange(90), pick.randrange(90)) for _ in range(60)]
    expected = components({n for p in links if p[0] != p[1] for n in p}, links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("flat, alike", [(1 << 16, 32), (40, 2)])
def test_prefix_tree_equals_all_comparisons(monkeypatch, flat, alike):
    monkeypatch.setattr(ngram_join, "FLAT_SYMBOLS", flat)
    monkeypatch.setattr(ngram_join, "ALIKE", alike)
    pick = np.random.default_rng(6)
    for _ in range(40):
        base = pick.choice(60, 24, replace=False)
        sets = [np.unique(np.concatenate((pick.choice(base, pick.integers(12, 25), replace=False),
                                          pick.integers(60, 90, pick.integers(0, 5))))).astype(np.uint64) for _ in range(25)]
        linked = [(a, b) for a in range(25) for b in range(a) if
                  100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
        links = ngram_join.connect(sets)
        assert set(map(frozenset, links)) <= set(map(frozenset, linked))
        assert components(range(25), links) == components(range(25), linked)


@pytest.mark.parametrize("group_shingles", [ngram_join.GROUP_SHINGLES, 300])
def test_groups_equal_all_comparisons(spark, group_shingles):
    pick = random.Random(8)
    docs = [(-1, None), (-2, " \n"), (-3, "a B c"), (-4, "A b\tC"), (-5, "a b"), (-6, "")]
    for family in range(6):
        words = [f"{pick.choice('abcdefé')}{pick.randrange(300)}" for _ in range(90)]
        for _ in range(12):
            copy = list(words)
            for _ in range(pick.randrange(6)):
                copy[pick.randrange(len(copy))] = "New"
            docs.append((len(docs), " ".join(copy)))
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_shingles int")
    rows = ngram_join.similar_documents(table, group_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_hand(docs)


def test_given_documents(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    rows = ngram_join.document_groups(spark, odd).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_hand(docs)


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
