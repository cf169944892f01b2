"""Similarity join of documents on their word shingles, by prefix tree.

Documents with equal shingle sets count as one.  Candidates are brought together
by min-hash bands, which two sets of Jaccard similarity 0.75 share with a
probability above 0.9999999.  The sets of each group of candidates are then
stored in one global order in a prefix tree; a search walks the tree once,
carries the overlap found so far down all shared paths, and leaves a subtree as
soon as the lengths still to come cannot reach the similarity asked for, or when
all its sets are known to be connected with the one searched for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import attach, batch_of, materialize, slices, table
from lotwise.llm.components import connected_components

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 60, 5
# Shingles that one task compares at once; larger groups are split into blocks.
GROUP_SHINGLES = 6_000_000
# A node of the prefix tree gets children once it holds this many symbols, for tails
# of which this many begin alike.
FLAT_SYMBOLS, ALIKE = 1 << 16, 32

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SETS = "doc_id long, n_shingles long, set_key binary, bands array<long>"
_MEMBERS = "group_id long, doc_id long, n_blocks int, shingles binary"


class ShingleHasher:
    """Hashes runs of words in a text with one pass over its bytes."""

    def __init__(self):
        random = np.random.default_rng(20_000_003)
        self.values = random.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.base = random.integers(1, 1 << 63, dtype=np.uint64) | np.uint64(5)
        self.inverse = np.uint64(pow(int(self.base), -1, 1 << 64))
        self.powers = self.inverses = np.empty(0, np.uint64)

    def __call__(self, text: str | None, size: int = SHINGLE) -> np.ndarray:
        """The distinct hashes, in order, of all runs of ``size`` words; of the whole
        text if it has fewer."""
        words = (text or "").encode().translate(_LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        data = np.frombuffer(b" ".join(words), np.uint8)
        if len(data) > len(self.powers):
            n = 2 * len(data)
            self.powers, self.inverses = (np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n - 1, b, np.uint64))))
                                          for b in (self.base, self.inverse))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(data)]))
        size = min(size, len(words))
        starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        return np.unique(hashes * np.uint64(0x9E3779B97F4A7C15))


def _bands(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key a band, each from ``ROWS`` min-hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        least = np.minimum(least, (factors[:, None] * short[None, at:at + 2048]).min(axis=1))
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = (keys ^ rows[:, i]) * np.uint64(0xC2B2AE3D27D4EB4F)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _describe(batches):
    hasher = ShingleHasher()
    factors = np.random.default_rng(7).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
    for rows in slices(batches):
        out = []
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            s = hasher(text)
            out.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), _bands(s, factors)) if len(s) else (doc_id, 0, None, None))
        yield batch_of(out, _SETS)


def _members(batches):
    hasher = ShingleHasher()
    for rows in slices(batches):
        yield batch_of([(g, d, n, hasher(text).tobytes()) for g, d, n, text in
                        zip(rows["group_id"], rows["doc_id"], rows["n_blocks"], rows["text"])], _MEMBERS)


class _Node:
    """Sets that share a path.  ``part`` is what this node adds to it.

    What follows the path is kept flat, tail after tail, and compared with a set in
    one go; tails that begin alike move to a child once there are many of them.
    """

    __slots__ = ("part", "depth", "children", "flat", "ends", "sets", "sizes", "used", "count", "limit", "shortest", "longest", "roots")

    def __init__(self, part: np.ndarray, depth: int):
        self.part, self.depth, self.limit = part, depth, FLAT_SYMBOLS
        self.children: dict[int, _Node] = {}
        self.shortest, self.longest, self.roots = 1 << 60, 0, set()
        self._clear(256, 8)

    def _clear(self, symbols: int, tails: int) -> None:
        self.flat, self.used, self.count = np.empty(symbols, np.int32), 0, 0
        self.ends, self.sets, self.sizes = (np.zeros(tails + 1, np.int64) for _ in range(3))

    def keep(self, tail: np.ndarray, i: int, size: int) -> None:
        end = self.used + len(tail)
        if end > len(self.flat):
            self.flat = np.concatenate((self.flat[:self.used], np.empty(end, np.int32)))
        if self.count + 1 == len(self.ends):
            self.ends, self.sets, self.sizes = (np.concatenate((x, np.zeros(len(x), np.int64))) for x in (self.ends, self.sets, self.sizes))
        self.flat[self.used:end] = tail
        self.sets[self.count], self.sizes[self.count] = i, size
        self.used, self.count = end, self.count + 1
        self.ends[self.count] = end

    def tails(self):
        for k in range(self.count):
            yield self.flat[self.ends[k]:self.ends[k + 1]], int(self.sets[k]), int(self.sizes[k])

    def spread(self, root) -> None:
        """Move tails that begin alike to children."""
        alike: dict[int, list] = {}
        for tail in self.tails():
            alike.setdefault(int(tail[0][0]) if len(tail[0]) else -1, []).append(tail)
        self._clear(self.used, self.count)
        for first, tails in alike.items():
            if first < 0 or first in self.children or len(tails) < ALIKE:
                for tail in tails:
                    self.keep(*tail)
                continue
            shared = min(len(t) for t, _, _ in tails)
            for t, _, _ in tails:
                differ = np.flatnonzero(t[:shared] != tails[0][0][:shared])
                shared = int(differ[0]) if len(differ) else shared
            child = self.children[first] = _Node(tails[0][0][:shared].copy(), self.depth + shared)
            for t, i, size in tails:
                child.keep(t[shared:], i, size)
                child.note(size, root(i))
        self.limit = max(self.limit, 2 * self.used)

    def note(self, size: int, root: int) -> None:
        self.shortest, self.longest = min(self.shortest, size), max(self.longest, size)
        self.roots.add(root)


class PrefixTree:
    """Links between sets of at least ``percent`` similarity, enough to connect
    all that are connected."""

    def __init__(self, n_symbols: int, percent: int = PERCENT):
        self.percent = percent
        self.top = _Node(np.empty(0, np.int32), 0)
        self.held = np.zeros(n_symbols, bool)
        self.owner: list[int] = []
        self.links: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.owner[i] != i:
            self.owner[i] = i = self.owner[self.owner[i]]
        return i

    def _reachable(self, overlap, n: int, m):
        return 100 * overlap >= self.percent * (n + m - overlap)

    def add(self, symbols: np.ndarray) -> None:
        """Link a set (ascending symbols) with those before it, then store it."""
        me, n = len(self.owner), len(symbols)
        self.owner.append(me)
        self.held[symbols] = True
        stack = [(self.top, 0)]  # node and overlap above it
        while stack:
            node, overlap = stack.pop()
            node.roots = set(map(self.root, node.roots))
            if node.roots == {self.root(me)}:
                continue
            if len(node.part):
                overlap += int(np.count_nonzero(self.held[node.part]))
                left = n - int(symbols.searchsorted(node.part[-1], side="right"))
                # The best set below shares all that is left on the shorter side.
                most = overlap + min(left, node.longest - node.depth)
                if not self._reachable(most, n, max(node.shortest, node.depth + most - overlap)):
                    continue
            if node.count:
                sums = np.zeros(node.used + 1, np.int64)
                np.cumsum(self.held[node.flat[:node.used]], out=sums[1:])
                overlaps = overlap + np.diff(sums[node.ends[:node.count + 1]])
                for other in node.sets[:node.count][self._reachable(overlaps, n, node.sizes[:node.count])].tolist():
                    if self.root(other) != self.root(me):
                        self.owner[self.root(me)] = self.root(other)
                        self.links.append((other, me))
            stack.extend((child, overlap) for child in node.children.values())
        self.held[symbols] = False
        self._store(symbols, me)

    def _store(self, symbols: np.ndarray, me: int) -> None:
        node, n = self.top, len(symbols)
        while True:
            node.note(n, self.root(me))
            child = node.children.get(int(symbols[node.depth])) if node.depth < n else None
            if child is None or not np.array_equal(symbols[node.depth:child.depth], child.part):
                break
            node = child
        node.keep(symbols[node.depth:], me, n)
        if node.used > node.limit:
            node.spread(self.root)


def connect(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links (index pairs) that connect all sets joined by similar ones."""
    symbols, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(symbols), np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(len(symbols))  # frequent first: copies share long paths
    tree, at = PrefixTree(len(symbols), percent), 0
    for s in sets:
        tree.add(np.sort(order[inverse[at:at + len(s)]]))
        at += len(s)
    return tree.links


def _join_group(group: pa.Table) -> pa.Table:
    ids = group.column("doc_id").to_pylist()
    links = connect([np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()])
    return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})


def similar_documents(documents: DataFrame, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Group documents (doc_id, text) linked by shingle sets of Jaccard similarity
    0.75 or more.

    A set holds the distinct runs of five words, A-Z lower-cased; a text of fewer
    words is one run.  Returns doc_id, n_shingles, and component_id, the smallest
    doc_id reachable by links.

    Null, empty and blank texts have no shingles and form a component each; equal
    texts link whatever their number; rows with one doc_id count as one document
    each and get the same component; other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    sets = materialize(texts.mapInArrow(_describe, _SETS), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"))
    classes = materialize(classes, "classes")
    firsts = sets.where("n_shingles > 0").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keys = firsts.select("doc_id", F.explode("bands").alias("key"))
    leads = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a != z").select("key", "a")
    # Joined from files, so that a key shared by very many documents can be split.
    candidates = attach(keys, materialize(leads, "shared-keys"), "key", "inner").where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    groups = connected_components(candidates)
    weighed = groups.join(classes.select(F.col("first_id").alias("node"), "n"), "node")
    blocks = weighed.groupBy("component").agg(F.sum("n").alias("n")).select(
        F.col("component"), F.ceil(2 * F.col("n") / group_shingles).cast("int").alias("n_blocks"))
    members = materialize(groups.join(blocks, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("group_id"), "n_blocks"), "candidates")
    shingles = attach(texts, members, "doc_id", "inner", F.lit(3)).mapInArrow(_members, _MEMBERS)
    # A group of few blocks is one task's work; a larger one is compared block by block.
    tasks = F.expr("""CASE WHEN n_blocks <= 2 THEN array('all') ELSE
        transform(sequence(0, n_blocks - 1), i -> concat_ws(':', least(i, pmod(xxhash64(doc_id), n_blocks)),
                                                            greatest(i, pmod(xxhash64(doc_id), n_blocks)))) END""")
    links = (shingles.withColumn("task", F.explode(tasks)).select("group_id", "task", "doc_id", "shingles")
             .groupBy("group_id", "task").applyInArrow(_join_group, "a long, b long"))
    joined = connected_components(links)
    classes = classes.join(joined.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_documents(table(spark, base_dir, "documents"))
