"""Removal of benchmark passages from training documents with an FM-index.

Documents are indexed in shards: each task builds a compressed index of its own
texts, searches all benchmark windows in it backwards, and turns the hits into
spans of words to remove.  Only stretches of words that all occur in the
benchmark can hold a window, so only these are indexed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import batch_of, slices, table

WINDOW = 13
BLOCK_BYTES = 8 << 20  # benchmark text searched for in one pass over the documents
SHARD_WORDS = 2_000_000
# Lower-cases A-Z; every ASCII character but letters and digits separates words.
_FOLD = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_HITS = "doc_id long, n_words long, starts array<long>, ends array<long>, items array<long>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class WaveletMatrix:
    """Ranks and symbols of a sequence, a bit plane at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        for level in range(bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            ones = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
            zeros = len(symbols) - int(ones[-1])
            self.planes.append((level, bit, ones, zeros))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` falls for ``symbol`` on the last plane: two such
        places differ by the number of that symbol between the positions."""
        for level, _, ones, zeros in self.planes:
            at = np.where((symbol >> level) & 1, zeros + ones[at], at - ones[at])
        return at

    def symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros(len(at), np.int64)
        for level, bit, ones, zeros in self.planes:
            here = bit[at]
            found |= here << level
            at = np.where(here, zeros + ones[at], at - ones[at])
        return found


class FmIndex:
    """Backward search over integer symbols from 1; 0 separates texts."""

    def __init__(self, text: np.ndarray, largest: int, sample: int = 8):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        before = text[order - 1]
        self.counts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self.matrix = WaveletMatrix(before, max(1, int(largest).bit_length()))
        self.zero = self.matrix.place(np.arange(largest + 1), np.zeros(largest + 1, np.int64))
        # Starts of texts are sampled too, so that no walk crosses a separator.
        self.sampled = np.where((order % sample == 0) | (before == 0), order, -1)
        self.size = len(text)

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.counts[symbol] + self.matrix.place(symbol, at) - self.zero[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each pattern (one a row)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        alive = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[alive, column]
            low[alive], high[alive] = self.step(symbol, low[alive]), self.step(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, by walking back to a sampled one."""
        found, steps, left = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
        rows = rows.copy()
        while len(left):
            known = self.sampled[rows[left]]
            found[left[known >= 0]] = (known + steps[left])[known >= 0]
            left = left[known < 0]
            rows[left] = self.step(self.matrix.symbol(rows[left]), rows[left])
            steps[left] += 1
        return found


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by doubling the ranked prefix."""
    n, span = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:n - span] += rank[span:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == n - 1 or span >= n:
            return order
        span *= 2


class Phrases:
    """The benchmark's windows as symbols, by length, with the items that hold them."""

    def __init__(self, items: list[tuple[int | None, str | None]], size: int = WINDOW):
        self.symbols: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set] = {}
        for item_id, text in items:
            ids = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                holders.setdefault(tuple(ids[i:i + size]), set()).add(item_id)
        by_length: dict[int, list] = {}
        for window in holders:
            by_length.setdefault(len(window), []).append(window)
        self.groups = [(n, np.array(w, np.int64), [holders[x] for x in w]) for n, w in by_length.items()]
        self.shortest = min(by_length, default=0)


def _runs(ids: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches of at least ``shortest`` benchmark words."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], ids > 0, [0]))))
    return [(s, e) for s, e in zip(edges[::2].tolist(), edges[1::2].tolist()) if e - s >= shortest]


def search_shard(phrases: Phrases, runs: list[tuple[int, int, np.ndarray]]) -> dict[int, tuple[list, set]]:
    """Hits of all windows in a shard: document -> word spans and item ids.

    ``runs`` holds (document, first word, symbols) of the stretches to index.
    """
    hits: dict[int, tuple[list, set]] = {}
    if not runs:
        return hits
    bases = np.cumsum([0] + [len(ids) + 1 for _, _, ids in runs])[:-1]
    text = np.concatenate([part for _, _, ids in runs for part in (ids, [0])])
    index = FmIndex(text, len(phrases.symbols))
    for length, windows, holders in phrases.groups:
        low, high = index.search(windows)
        found = np.flatnonzero(high > low)
        which = np.repeat(found, (high - low)[found])
        rows = np.concatenate([np.arange(low[i], high[i]) for i in found]) if len(found) else np.empty(0, np.int64)
        at = index.locate(rows)
        owner = np.searchsorted(bases, at, side="right") - 1
        for w, position, r in zip(which.tolist(), at.tolist(), owner.tolist()):
            doc, first, _ = runs[r]
            spans, items = hits.setdefault(doc, ([], set()))
            start = first + position - int(bases[r])
            spans.append((start, start + length))
            items |= holders[w]
    return hits


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(phrases: Phrases):
    def flush(held, runs):
        hits = search_shard(phrases, runs)
        out = []
        for k, (doc_id, n_words) in enumerate(held):
            spans, items = hits.get(k, ([], ()))
            spans = merged(spans)
            out.append((doc_id, n_words, [s for s, _ in spans], [e for _, e in spans], sorted(i for i in items if i is not None)))
        return batch_of(out, _HITS)

    def run(batches):
        held, runs, size = [], [], 0
        for rows in slices(batches):
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                words = words_of(text)
                ids = np.fromiter(map(phrases.symbols.get, words, repeat(0)), np.int64, len(words))
                if phrases.shortest:
                    for start, end in _runs(ids, phrases.shortest):
                        runs.append((len(held), start, ids[start:end]))
                        size += end - start
                held.append((doc_id, len(words)))
                if size >= SHARD_WORDS or len(held) >= 20_000:
                    yield flush(held, runs)
                    held, runs, size = [], [], 0
        if held:
            yield flush(held, runs)

    return run


def _merge(batches):
    """One row per document from the rows of several passes."""
    for rows in slices(batches):
        out = []
        for doc_id, n, starts, ends, items in zip(*(rows[c] for c in ("doc_id", "n_words", "starts", "ends", "items"))):
            spans = merged(list(zip(starts, ends)))
            out.append((doc_id, n, [s for s, _ in spans], [e for _, e in spans], sorted(set(items))))
        yield batch_of(out, _HITS)


def benchmark_spans(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document (doc_id, text) covered by benchmark passages.

    A passage is any 13 consecutive words of a benchmark item (item_id, text),
    or a whole item of fewer.  Returns doc_id, n_words, ``starts`` and ``ends``
    (word spans to remove, end exclusive, merged) and ``items`` (distinct ids
    whose passages occur; a null id marks words but is not listed).

    Null and empty texts have no words and no hits; items without words match
    nothing; repeated items count once per id; doc_id must be unique if the
    benchmark exceeds ``block_bytes``, as it is then searched in several passes.
    """
    items = benchmark.select("item_id", "text")
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-held // block_bytes) or 1
    texts, passes = documents.select("doc_id", "text"), []
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        phrases = Phrases([tuple(r) for r in part.collect()])
        passes.append(texts.mapInArrow(_search(phrases), _HITS))
    if blocks == 1:
        return passes[0]
    every = passes[0]
    for more in passes[1:]:
        every = every.union(more)
    return every.groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"),
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")]).mapInArrow(_merge, _HITS)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_spans`` with ``n_hit`` (words covered) and ``contaminated``:
    at least one word in twenty is covered."""
    length = F.aggregate(F.zip_with("starts", "ends", lambda s, e: e - s), F.lit(0).cast("long"), lambda a, b: a + b)
    return (benchmark_spans(documents, benchmark).withColumn("n_hit", length)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")
