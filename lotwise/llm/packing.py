"""Packing of tokenized documents into as few fixed-length sequences as possible.

Bin packing depends only on how many pieces there are of each length, at most
one number per length, so the plan is made from that histogram whatever the
size of the corpus.  Lengths are first reduced by Martello and Toth's dominance
criterion: where one piece and a partner provably do at least as well as any
other filling with that piece, the pair is fixed for all pieces of these
lengths.  What remains is packed best-fit, longest first.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.common import attach, batch_of, keep_only, materialize, slices, table

CAPACITY = 2048
SEPARATOR = 0
_CACHED_WORDS = 250_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
_PLACED = _PIECES + ", sequence_id long, offset long"

Pattern = tuple[int, list[tuple[int, int]]]  # sequences, [(length, pieces of it in each)]


def fixed_by_dominance(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix pieces whose best filling is certain and take them out of ``counts``.

    For a piece, let ``best`` be the longest other piece that fits beside it.  If
    nothing fits, the piece stays alone; if ``best`` fills the sequence, or no two
    pieces fit beside it together, no other filling does better.
    """
    fixed, again = [], True
    while again:
        again = False
        for length in sorted(counts, reverse=True):
            free = capacity - length
            while counts.get(length):
                counts[length] -= 1
                fitting = [n for n in counts if n <= free and counts[n]]
                counts[length] += 1
                best = max(fitting, default=0)
                if best and best < free:
                    low = sorted(fitting)[:2]
                    smallest_two = low[0] * 2 if counts[low[0]] - (low[0] == length) > 1 else sum(low) if len(low) > 1 else free + 1
                    if smallest_two <= free:
                        break
                if best == length:
                    times, content = counts[length] // 2, [(length, 2)]
                else:
                    times = min(counts[length], counts[best]) if best else counts[length]
                    content = [(length, 1)] + [(best, 1)] * bool(best)
                for n, k in content:
                    counts[n] -= times * k
                fixed.append((times, content))
                again = True
        for n in [n for n, c in counts.items() if not c]:
            del counts[n]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that takes it."""
    groups: dict[int, list[Pattern]] = {capacity: []}  # by room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, g in groups.items() if r >= length and g), default=0)
            each = min((room or capacity) // length, left)
            if room:
                times, content = groups[room].pop()
                use = min(times, left // each)
                if use < times:
                    groups[room].append((times - use, content))
            else:
                room, use, content = capacity, left // each, []
            groups.setdefault(room - each * length, []).append((use, [*content, (length, each)]))
            left -= use * each
    return [pattern for group in groups.values() for pattern in group]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Fillings of sequences that use up all pieces of ``counts`` (length -> number)."""
    left = {n: c for n, c in counts.items() if c}
    return fixed_by_dominance(left, capacity) + best_fit(left, capacity)


def _slots(patterns: Iterable[Pattern]) -> dict[int, np.ndarray]:
    """For each length: rows (first rank, pieces a sequence, first sequence, offset)."""
    slots: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, content in patterns:
        offset = 0
        for length, each in content:
            slots.setdefault(length, []).append((used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + times * each
            offset += length * each
        sequence += times
    return {length: np.array(rows, np.int64).T for length, rows in slots.items()}


class WordTokenizer:
    """Token ids of texts, little-endian, word by word.

    White space only separates words for these tokenizers and case is ignored, so
    each distinct word is tokenized once.  The first ``_CACHED_WORDS`` words, among them
    all frequent ones, are remembered for good, others for one call.
    """

    _FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 10 else c for c in range(256))
    # Texts that may name a special token keep their case, and so do those with combining
    # marks, as some letters combine in lower case alone.
    _CASED = re.compile(rb"<\||[\xcc\xcd]").search
    # Lower-case letters, ASCII or not, then ASCII marks without apostrophes.
    _MARKED = re.compile(rb"((?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf])+)([!-&(-/:-;=?@\[-`{}~]+)").fullmatch

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        words = [(text or "").encode() for text in texts]
        words = [(data.replace(b"\n", b" ") if self._CASED(data) else data.translate(self._FOLD)).split(b" ") for data in words]
        new = set().union(*words).difference(self.known)
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        if len(self.known) > _CACHED_WORDS:
            for word in new.intersection(self.known):
                del self.known[word]
        return out

    def _learn(self, new: set[bytes]) -> None:
        # Marks after a word are a token of their own, or several, whatever the word.
        marked = {w: m.groups() for w in new if (m := self._MARKED(w))}
        bare = set(chain(new.difference(marked), *marked.values())).difference(self.known)
        texts = [w.decode() for w in bare]
        plain = [t for t in texts if t.isalpha()]
        for at in range(0, len(plain), 2000):
            part = plain[at:at + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.word_ends[ids]) + 1)).tolist()
            if len(ends) != len(part):
                self._learn_each(part)
                continue
            data = ids.tobytes()
            for text, start, end in zip(part, [0, *ends], ends):
                self.known[text.encode()] = data[start:end]
        self._learn_each([t for t in texts if not t.isalpha()])
        for word, (letters, marks) in marked.items():
            self.known[word] = self.known[letters] + self.known[marks]
        if len(self.known) > _CACHED_WORDS:
            new |= bare  # forgotten again with the words they are part of

    def _learn_each(self, texts: list[str]) -> None:
        for text, encoded in zip(texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[text.encode()] = np.array(encoded.ids, "<u4").tobytes()


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that tasks share the words it knows."""
    return keep_only(path, lambda: WordTokenizer(path))


def _tokenized(tokenizer_path: str, capacity: int, keep_ids: bool):
    """Pieces of each document."""

    def run(batches):
        tokenizer, end = word_tokenizer(tokenizer_path), SEPARATOR.to_bytes(4, "little")
        for rows in slices(batches):
            out = []
            for doc_id, ids in zip(rows["doc_id"], tokenizer(rows["text"])):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    out.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            yield batch_of(out, _PIECES)

    return run


def _placed(slots: dict[int, np.ndarray]):
    def run(batches):
        for rows in slices(batches):
            out = []
            for *piece, rank in zip(*rows.values()):
                firsts, each, sequences, offsets = slots[piece[3]]
                slot = np.searchsorted(firsts, rank, side="right") - 1
                turn, place = divmod(rank - int(firsts[slot]), int(each[slot]))
                out.append((*piece, int(sequences[slot]) + turn, int(offsets[slot]) + place * piece[3]))
            yield batch_of(out, _PLACED)

    return run


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 within each length.  Pieces of a length are numbered in
    buckets, so that a frequent length is no single task's work."""
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = pieces.withColumn("slot", F.concat_ws(":", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))))
    before = (staged.groupBy("length", "slot").agg(F.count("*").alias("n"))
              .select("slot", (F.sum("n").over(Window.partitionBy("length").orderBy("slot")) - F.col("n")).alias("before")))
    numbered = staged.withColumn("rank", F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "piece")) - 1)
    return (attach(numbered, materialize(before, "slots"), "slot", "inner")
            .select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank")))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Tokenize documents (doc_id, text) and place them in sequences of at most
    ``capacity`` tokens.

    ``tokenizer_path`` names a tokenizers JSON file that drops white space between
    words; every machine must have it.  A document is its ids followed by id 0;
    only longer ones are cut, into pieces of ``capacity``.  Returns per piece:
    doc_id, piece, start, length, ids_crc32, ids (little-endian, with
    ``keep_ids``), sequence_id and offset.  Offsets leave no gaps.

    A null or empty text is the id 0 alone; repeated rows are packed each; other
    columns are ignored; no rows in, no rows out.
    """
    pieces = documents.select("doc_id", "text").mapInArrow(_tokenized(tokenizer_path, capacity, keep_ids), _PIECES)
    pieces = materialize(pieces, "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    out = _ranked(pieces).mapInArrow(_placed(_slots(plan_sequences(counts, capacity))), _PLACED)
    return out if keep_ids else out.drop("ids")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(table(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"), keep_ids=False)
