"""Removal of long byte strings that occur more than once in a corpus.

Positions are ranked by the bytes that follow them, over growing lengths, as
in the prefix doubling that builds suffix arrays: positions whose prefix is
unique leave, the rest are ranked again by a longer one, until the length
asked for is reached.  Three things keep the work small:

* Neighbouring positions share an anchor chosen from the bytes that follow
  (``_anchors``), and a whole run of them is ranked as one row.
* A rank is a hash of the prefix, so ranking is a grouped count with partial
  aggregation, and thousands of copies of a text never meet in one task.
* A run whose entire reach is repeated is settled at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm._anchors import anchor_ranges
from lotwise.llm.common import arrow_schema, attach, batch_of, materialize, slices, table

_RUNS = "doc_id long, first int, last int, prefix long, reach long"
_RESULT = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
           "kept binary")
_CHUNK = 1 << 19  # bytes handled at once, unless one text is longer
_LONGEST = 1 << 22  # bytes of a text that one call of anchor_ranges can take


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _pieces(text: bytes, runs: list[tuple[int, int]], length: int):
    """(bytes, offset, runs within) of a text, cut where it is too long to
    address; pieces overlap by ``length`` so that every string lies in one."""
    if len(text) < _LONGEST:
        yield text, 0, runs
        return
    step = _LONGEST // 2
    for low in range(0, len(text), step):
        inside = [(max(s, low) - low, min(e, low + step - 1) - low)
                  for s, e in runs if s < low + step and e >= low]
        if inside:
            yield text[low:low + step + length], low, inside


def _ranked_runs(length: int, window: int):
    """Rows of ``_RUNS`` for texts with their open runs of string starts."""
    prefix = length + 1 - window

    def flush(held, schema):
        data = b"".join(text for _, text, _, _ in held)
        bases = np.cumsum([0] + [len(text) for _, text, _, _ in held])[:-1]
        starts = [b + s for b, (_, _, _, runs) in zip(bases, held) for s, _ in runs]
        ends = [b + e for b, (_, _, _, runs) in zip(bases, held) for _, e in runs]
        first, last, anchor = anchor_ranges(data, np.array(starts, np.int64), np.array(ends, np.int64), window)
        owner = np.searchsorted(bases, first, side="right") - 1
        shift = np.array([low for _, _, low, _ in held], np.int64)[owner] - bases[owner]
        digest = xxhash.xxh3_64_intdigest
        view = memoryview(data)
        a = np.array([digest(view[x:x + prefix]) for x in anchor.tolist()], np.uint64)
        b = np.array([digest(view[x:y + length]) for x, y in zip(first.tolist(), last.tolist())], np.uint64)
        ids = np.array([doc_id for doc_id, _, _, _ in held], np.int64)[owner]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array((first + shift).astype(np.int32)), pa.array((last + shift).astype(np.int32)),
             pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=schema)

    def run(batches):
        schema = arrow_schema(_RUNS)
        held, size = [], 0
        for rows in slices(batches):
            open_runs = rows.get("runs") or [None] * len(rows["doc_id"])
            for doc_id, text, runs in zip(rows["doc_id"], rows["text"], open_runs):
                data = (text or "").encode()
                if len(data) < length:
                    continue
                spans = [(0, len(data) - length)] if runs is None else [(r["first"], r["last"]) for r in runs]
                for piece, low, inside in _pieces(data, spans, length):
                    if held and size + len(piece) > _CHUNK:
                        yield flush(held, schema)
                        held, size = [], 0
                    held.append((doc_id, piece, low, inside))
                    size += len(piece)
        if held:
            yield flush(held, schema)

    return run


def _cut(length: int, keep_text: bool):
    """Remove the spans and describe what is left."""

    def run(batches):
        for rows in slices(batches):
            out = []
            for doc_id, text, runs in zip(rows["doc_id"], rows["text"], rows["runs"]):
                data, parts, at, removed, spans = (text or "").encode(), [], 0, 0, 0
                for run_ in runs or []:
                    low, high = run_["first"], run_["last"] + length
                    parts.append(data[at:low])
                    removed, spans, at = removed + high - low, spans + 1, high
                kept = b"".join([*parts, data[at:]])
                out.append((doc_id, len(data), removed, spans, hashlib.sha256(kept).hexdigest(),
                            kept if keep_text else None))
            yield batch_of(out, _RESULT)

    return run


def _per_document(runs: DataFrame, length: int) -> DataFrame:
    """One row per document: its runs in order, merged where their strings touch."""
    return (runs.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs"))
            .select("doc_id", F.expr(f"""
                aggregate(runs, cast(array() as array<struct<first:int,last:int>>), (done, r) ->
                  CASE WHEN size(done) > 0 AND r.first <= element_at(done, -1).last + {length}
                       THEN concat(slice(done, 1, size(done) - 1), array(struct(
                              element_at(done, -1).first AS first,
                              greatest(element_at(done, -1).last, r.last) AS last)))
                       ELSE concat(done, array(r)) END)""").alias("runs")))


def remove_repeats(documents: DataFrame, length: int = 400, windows: tuple[int, ...] = (320, 16, 1),
                   keep_text: bool = True) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts
    elsewhere in ``documents`` (doc_id, text), the same document included.

    Texts are compared as UTF-8 and never joined to each other; overlapping
    repeats count; strings are judged on the input.  Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and, with
    ``keep_text``, the bytes left in ``kept`` (a cut may split a character).

    A null or empty text has 0 bytes and nothing removed; a repeated row is a
    repeat of itself, provided its doc_id differs; columns other than doc_id
    and text are ignored; no rows in, no rows out.

    ``windows`` are the widths over which starts share an anchor, from coarse
    to 1: the prefixes ranked are ``length`` + 1 - width bytes long.
    """
    texts = documents.select("doc_id", "text")
    open_texts, settled = texts, []
    for window in windows:
        runs = materialize(open_texts.mapInArrow(_ranked_runs(length, window), _RUNS), "runs")
        ranks = (runs.groupBy("prefix").agg(F.count("*").alias("n"), F.min("reach").alias("a"), F.max("reach").alias("b"))
                 .where("n > 1").select("prefix", (F.col("a") != F.col("b")).alias("mixed")))
        # Joined from files, so that a prefix with very many positions can be split.
        alive = materialize(attach(runs, materialize(ranks, "ranks"), "prefix", "inner").drop("prefix"), "repeated-prefixes")
        classes = materialize(alive.groupBy("reach").agg(
            F.count("*").alias("n"), F.max("mixed").alias("mixed"), F.min(F.struct("doc_id", "first", "last")).alias("one")), "reaches")
        settled.append(attach(alive, classes.where("n > 1").select("reach"), "reach", "inner").select("doc_id", "first", "last"))
        if window > 1:
            # One run stands for all that reach the same bytes.
            still_open = (classes.where("mixed").select("one.*").groupBy("doc_id")
                          .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
            open_texts = attach(texts, materialize(still_open, "open-runs"), "doc_id", "inner", F.size("runs"))
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    spans = materialize(_per_document(found, length), "repeated-spans")
    out = attach(texts, spans, "doc_id", "left", F.size("runs")).mapInArrow(_cut(length, keep_text), _RESULT)
    return out if keep_text else out.drop("kept")


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of each document; in ``text``, the
    parts of characters that were cut are marked."""
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    return remove_repeats(table(spark, base_dir, "documents")).withColumn("text", left).drop("kept")
