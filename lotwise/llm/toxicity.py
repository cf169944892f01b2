"""Toxicity scores for documents from a recurrent network trained on labels.

The network (``_recurrent``) is trained on windows of a bounded sample of labelled
documents.  It then scores all overlapping windows of every whole text, and a
logistic model of these scores, fitted on the same sample, gives the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import _recurrent as network
from lotwise.llm.common import batch_of, keep_only, materialize, slices, table

# Labelled documents of each class to learn from, and windows taken from each.
SAMPLE_PER_CLASS = 3000
WINDOWS_PER_DOCUMENT = 12
_KNOWN_WORDS = 80_000
_WINDOWS_AT_ONCE = 1024
_WORDS_AT_ONCE = 4000
_TRIM = ".,;:!?\"'()[]{}"


@dataclass
class Model:
    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    factors: np.ndarray

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((summary - self.mean) / self.scale @ self.factors, -50, 50)))


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def window_starts(n_words: int) -> np.ndarray:
    """First words of overlapping windows that cover a text; the last one ends with it."""
    last = max(0, n_words - network.WINDOW)
    return np.append(np.arange(0, last, network.STRIDE), last)


class Reader:
    """Summaries of the windows' scores of whole texts; remembers words."""

    def __init__(self, weights: dict[str, np.ndarray]):
        keep_only()
        self.weights = weights
        self._forget()

    def _forget(self):
        self.known: dict[str, int] = {}
        self.gates = {way: np.empty((0, 3 * network.STATE), np.float32) for way in "fb"}
        self.used = 0
        self._learn([""])  # number 0 fills windows of short texts

    def _learn(self, new: list[str]):
        for at in range(0, len(new), _WORDS_AT_ONCE):
            part = new[at:at + _WORDS_AT_ONCE]
            inputs = network.gate_inputs(self.weights, network.embed(self.weights, network.features([w.strip(_TRIM) for w in part])))
            end = self.used + len(part)
            for way, values in inputs.items():
                if end > len(self.gates[way]):
                    grown = np.empty((max(end, 2 * len(self.gates[way])), values.shape[1]), np.float32)
                    grown[:self.used] = self.gates[way][:self.used]
                    self.gates[way] = grown
                self.gates[way][self.used:end] = values
            self.known.update(zip(part, range(self.used, end)))
            self.used = end

    def summaries(self, texts: list[str | None]) -> np.ndarray:
        """Per text: highest and mean logit of its windows, mean chance, log of their number, 1."""
        if self.used > _KNOWN_WORDS:
            self._forget()
        words = [words_of(t) for t in texts]
        self._learn(list(set().union(*words).difference(self.known)))
        starts, parts, base = [], [], 0
        for w in words:
            ids = np.fromiter(map(self.known.__getitem__, w), np.int32, len(w))
            if len(ids) < network.WINDOW:
                ids = np.concatenate((ids, np.zeros(network.WINDOW - len(ids), np.int32)))
            parts.append(ids)
            starts.append(base + window_starts(len(w)))
            base += len(ids)
        ids, begins, span = np.concatenate(parts), np.concatenate(starts), np.arange(network.WINDOW)
        logits = np.concatenate([network.logits(self.weights, self.gates, ids[begins[i:i + _WINDOWS_AT_ONCE, None] + span])
                                 for i in range(0, len(begins), _WINDOWS_AT_ONCE)])
        n = np.array(list(map(len, starts)))
        first = np.cumsum(n) - n
        return np.column_stack((np.maximum.reduceat(logits, first), np.add.reduceat(logits, first) / n,
                                np.add.reduceat(1 / (1 + np.exp(-logits)), first) / n, np.log(n), np.ones(len(n))))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, scale and factors of a weighted logistic regression; the last column is constant."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    z, b = (x - mean) / scale, np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(z @ b, -30, 30)))
        curve = (z * (weight * chance * (1 - chance))[:, None]).T @ z + np.eye(len(b)) * 0.5
        b += np.linalg.solve(curve, z.T @ (weight * (y - chance)) - 0.5 * b)
    return mean, scale, b


def _some_windows(batches):
    """Up to ``WINDOWS_PER_DOCUMENT`` random windows of each text."""
    for rows in slices(batches):
        out = []
        for doc_id, toxic, text in zip(rows["doc_id"], rows["toxic"], rows["text"]):
            words = [w.strip(_TRIM) for w in words_of(text)]
            starts = window_starts(len(words))
            if len(starts) > WINDOWS_PER_DOCUMENT:
                starts = np.random.default_rng(abs(doc_id)).choice(starts, WINDOWS_PER_DOCUMENT, replace=False)
            out += [(toxic, " ".join(words[s:s + network.WINDOW])) for s in starts]
        yield batch_of(out, "toxic int, words string")


def train_model(documents: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> Model | None:
    """Learn from labelled documents; None without labels of both classes.

    ``labels`` has doc_id and toxic (0 or 1).  At most ``sample_per_class`` documents of
    each class are used, chosen by a hash of their ids.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chosen = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for c in (0, 1)]
    chosen = materialize(chosen[0].union(chosen[1]), "labelled")
    sample = materialize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id"), "sample")
    windows = sample.mapInArrow(_some_windows, "toxic int, words string").collect()
    if len({r.toxic for r in windows}) < 2:
        return None
    filled = [(r.words.split(" ") + [""] * network.WINDOW)[:network.WINDOW] for r in windows]
    weights = network.train(filled, np.array([r.toxic for r in windows], np.float32))

    def summarize(batches):
        reader = Reader(weights)
        for rows in slices(batches):
            yield batch_of([(t, s) for t, s in zip(rows["toxic"], reader.summaries(rows["text"]).tolist())], "toxic int, summary array<double>")

    rows = sample.mapInArrow(summarize, "toxic int, summary array<double>").collect()
    y = np.array([r.toxic for r in rows])
    # The sample holds too many toxic documents; weights restore their share.
    share = np.array([counts[c] / max(1, (y == c).sum()) for c in (0, 1)])
    weight = share[y] * len(y) / share[y].sum()
    return Model(weights, *fit_logistic(np.array([r.summary for r in rows]), y, weight))


def score_documents(documents: DataFrame, model: Model | None) -> DataFrame:
    """The chance, from 0 to 1, that each document (doc_id, text) is toxic.

    Null and empty texts are scored as a window without words; equal texts get
    equal scores; without a model every score is 0; other columns are ignored.
    """
    def run(batches):
        reader = Reader(model.weights)
        for rows in slices(batches):
            yield batch_of(list(zip(rows["doc_id"], model.score(reader.summaries(rows["text"])).tolist())), "doc_id long, score double")

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(run, "doc_id long, score double") if model else texts.select("doc_id", F.lit(0.0).alias("score"))


def held_out(doc_id="doc_id"):
    """One document in five, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document; held-out ones show the accuracy."""
    documents = table(spark, base_dir, "documents")
    model = train_model(documents, table(spark, base_dir, "labels").where(~held_out()))
    return score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
