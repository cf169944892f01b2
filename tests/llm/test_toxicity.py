import os
import weakref

import numpy as np

from lotwise.llm import _recurrent as network
from lotwise.llm import toxicity
from lotwise.llm.packing import word_tokenizer


def test_gradients_equal_differences():
    words = ["abc", "dé", "x", "", "longer"]
    p, f = network.new_parameters(1), network.features(words)
    rows, labels = np.random.default_rng(0).integers(0, 5, (6, 7)), np.array([0, 1, 0, 1, 1, 0], np.float32)
    _, found = network.gradients(p, rows, f, labels)
    for name, gradient in found.items():
        at, losses = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape), []
        for step in (3e-3, -3e-3):
            moved = {k: v.copy() for k, v in p.items()}
            moved[name][at] += step
            losses.append(network.gradients(moved, rows, f, labels)[0])
        assert abs((losses[0] - losses[1]) / 6e-3 - gradient[at]) < 0.05 * abs(gradient[at]) + 1e-4


def test_windows_cover_every_word():
    for n in (0, 1, 48, 49, 80, 81, 500):
        starts = toxicity.window_starts(n)
        assert set(range(n)) <= {int(s) + i for s in starts for i in range(network.WINDOW)}
        assert len(set(starts.tolist())) == len(starts)


def test_held_out_documents_are_told_apart(spark, medium):
    large = medium.replace("sf0.01", "sf0.1")
    rows = toxicity.document_toxicity(spark, large).join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    assert np.mean([[t > c for c in clean] for t in toxic]) > 0.95
    assert np.mean([t >= 0.5 for t in toxic]) > 0.85
    assert np.mean([c >= 0.5 for c in clean]) < 0.02


def test_odd_documents(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a " * 30_000, 5), (3, "a " * 30_000, 5)], "doc_id long, text string, score int")
    none = docs.select("doc_id", docs.score.alias("toxic")).limit(0)
    assert toxicity.train_model(docs, none) is None
    assert {r.score for r in toxicity.score_documents(docs, None).collect()} == {0.0}
    weights = network.new_parameters()
    scores = [r.score for r in toxicity.score_documents(docs, toxicity.Model(weights, np.zeros(5), np.ones(5), np.ones(5))).collect()]
    assert len(scores) == 4 and scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)


def test_scoring_drops_the_tokenizer_an_earlier_stage_kept():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kept = weakref.ref(word_tokenizer(path))
    assert kept() is word_tokenizer(path)
    toxicity.Reader(network.new_parameters())
    assert kept() is None
