"""Drawing of documents that resemble a target text collection.

Each word n-gram falls into a bucket.  A bucket's gain tells how much more frequent it
is in the target than in the corpus; a document's weight is the sum of its n-grams'
gains.  With random noise of the right shape added, the highest scores are a draw
without replacement in proportion to the exponential of the weights.

The cutoff isn't found by sorting all scores.  A sketch of their quantiles brackets
it, exact counts outside the bracket prove or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import batch_of, materialize, slices, table

BUCKETS = 10_000
LONGEST = 3  # words of an n-gram
MIN_WORDS = 20
PERCENT = 5
SEED = 42
SKETCH_ERROR = 0.001  # of the quantile sketch, as a share of all scores
_PIECE_BYTES = 1 << 22  # of a text, handled at a time

_COUNTED = "bucket int, n long"
_SCORED = "doc_id long, n_features long, n_words long, weight long, score long"

# Capitals to lower case; every other byte that is no letter, digit or part of a
# longer character to a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


# Words up to this length are joined to others by table.
_TABLED = 63


@lru_cache(1)
def _moves() -> np.ndarray:
    """What a checksum becomes when zero bytes follow: by their number, then by the
    place and value of each of its four bytes; the four results are to be combined."""
    low = np.arange(256, dtype=np.uint32)
    step = low << np.uint32(0)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    moved = [np.concatenate([low << np.uint32(8 * place) for place in range(4)])]
    for _ in range(_TABLED + 1):
        moved.append((moved[-1] >> 8) ^ step[moved[-1] & 0xFF])
    return np.concatenate(moved)


def _followed(before: np.ndarray, words: list[bytes], spaced: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of strings, given by their own, each followed by a space and a word."""
    at = np.minimum(lengths + 1, _TABLED + 1) << 10
    out = spaced.copy()
    for place in range(4):
        out ^= _moves().take(at + (256 * place) + (before >> np.uint32(8 * place) & 0xFF))
    for n in np.flatnonzero(lengths > _TABLED):
        out[n] = zlib.crc32(words[n], zlib.crc32(b" ", int(before[n])))
    return out


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, list[bytes], int]]:
    """Each text's number and words.  Long texts come in pieces that begin with the last
    words of the piece before; the last number says how many these are."""
    for n, text in enumerate(texts):
        data, start, tail = (text or "").encode().translate(_WORDS), 0, []
        while start < len(data):
            end = data.find(b" ", start + _PIECE_BYTES)
            end = len(data) if end < 0 else end
            words = tail + data[start:end].split()
            yield n, words, len(tail)
            start, tail = end, words[1 - LONGEST:]


def text_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Buckets of all n-grams of the texts, the text each belongs to, and how many words
    an n-gram has.  N-grams don't cross texts; repeats are given each time."""
    words: list[bytes] = []
    owners, fresh, size = [], [], 0
    for n, found, known in _pieces(texts):
        words += found
        owners.append(np.full(len(found), n))
        fresh.append(np.arange(len(found)) >= known)
        size += sum(map(len, found))
        if size > _PIECE_BYTES:
            yield from _ngrams(words, np.concatenate(owners), np.concatenate(fresh))
            words, owners, fresh, size = [], [], [], 0
    if words:
        yield from _ngrams(words, np.concatenate(owners), np.concatenate(fresh))


def _ngrams(words: list[bytes], owners: np.ndarray, fresh: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """N-grams that end at a fresh word."""
    count = len(words)
    spaced = np.fromiter(map(zlib.crc32, words, repeat(zlib.crc32(b" "))), np.uint32, count)
    lengths = np.fromiter(map(len, words), np.int64, count)
    grams = np.fromiter(map(zlib.crc32, words), np.uint32, count)
    for n in range(1, min(LONGEST, count) + 1):
        if n > 1:
            grams = _followed(grams[:-1], words[n - 1:], spaced[n - 1:], lengths[n - 1:])
        inside = fresh[n - 1:] & (owners[n - 1:] == owners[:count - n + 1])
        yield (grams % BUCKETS)[inside], owners[n - 1:][inside], n


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket.  Every task sends
    one number for each bucket, whatever the size of its input."""

    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for rows in slices(batches):
            for buckets, _, _ in text_buckets(rows["text"]):
                counts += np.bincount(buckets, minlength=BUCKETS)
        yield batch_of([(b, n) for b, n in enumerate(counts.tolist()) if n], _COUNTED)

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, _COUNTED).groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with
    one n-gram more in every bucket of both."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the id alone."""
    h = int(hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each document's number of n-grams and words, its weight and its score."""

    def run(batches):
        for rows in slices(batches):
            count = len(rows["doc_id"])
            features, words, weights = (np.zeros(count, np.int64) for _ in range(3))
            for buckets, owners, n in text_buckets(rows["text"]):
                found = np.bincount(owners, minlength=count)
                features += found
                words += found if n == 1 else 0
                # Sums of whole numbers below 2**53 are exact in doubles.
                weights += np.bincount(owners, gains[buckets], count).astype(np.int64)
            scores = [w + noise(i) for w, i in zip(weights.tolist(), rows["doc_id"])]
            yield batch_of(list(zip(rows["doc_id"], features.tolist(), words.tolist(), weights.tolist(), scores)), _SCORED)

    return documents.select("doc_id", "text").mapInArrow(run, _SCORED)


def _ranked(scored: DataFrame, name: str) -> DataFrame:
    """Add ``rank``: the row's place from 1 on by falling score, then doc_id.

    Rows are sorted by ranges of the scores, each range by one task, and numbered there;
    the driver adds up one count for each range.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", 33)  # the partition, by definition of these ids
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    starts = scored.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    return (placed.join(F.broadcast(starts), part == F.col("part"))
            .select(*scored.columns, (F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1).alias("rank")))


def _bracket(scored: DataFrame, drawn: int, count: int) -> tuple[float, float, int]:
    """Scores between which the cutoff lies for sure, and how many scores lie above."""
    margin = 2 * SKETCH_ERROR
    while True:
        at = 1 - drawn / count
        low, high = scored.approxQuantile("score", [max(0.0, at - margin), min(1.0, at + margin)], SKETCH_ERROR)
        low, high = low if at > margin else -math.inf, high if at + margin < 1 else math.inf
        above, within = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + within:
            return low, high, above
        margin *= 4


def draw(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank`` (from 1) to the highest scores, as many as ``percent`` of the
    documents with at least ``min_words`` words; null for the others.

    ``scored`` (doc_id, n_words, score and more) is read several times and should be a
    written table.
    """
    able = F.col("n_words") >= min_words
    fit = scored.where(able)
    count = fit.count()
    drawn = percent * count // 100
    none = F.lit(None).cast("long")
    if not drawn:
        return scored.withColumn("rank", none)
    low, high, above = _bracket(fit, drawn, count)
    score = F.col("score")
    near = _ranked(fit.where(score.between(low, high)), "bracket").withColumn("rank", F.col("rank") + above)
    out = (near.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
           .union(scored.where(~F.coalesce(able & (score >= low), F.lit(False))).withColumn("rank", none)))
    return out.union(_ranked(fit.where(score > high), "above")) if above else out


def resample(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Draw the documents (doc_id, text) that resemble the texts of ``target`` (text).

    Returns every document's doc_id, n_features, weight, score and rank; see ``draw``.
    Equal scores rank by doc_id.  Null and empty texts have no n-grams and are never
    drawn; repeated rows count each; a null doc_id has the noise of an empty id and
    ranks last among equal scores; other columns are ignored; no rows in, no rows out.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    return draw(materialize(score_documents(documents, gains), "scores")).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the documents drawn for it."""
    return resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
