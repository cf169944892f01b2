"""Quality rules over documents, run as a short-circuit cascade.

Every rule rejects or passes a document.  The rules' costs and rejection rates
are measured on a sample first; the cascade then runs the rule that rejects
most per second first, and a document leaves at its first rejection.  The
order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import batch_of, slices, table

SAMPLE_ROWS = 2000
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_NOT_CAPITAL = bytes(c for c in range(256) if not 65 <= c <= 90)
_NOT_LETTER = bytes(c for c in range(128) if not (65 <= c <= 90 or 97 <= c <= 122))
_RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, kept boolean")


@dataclass
class Measured:
    """A text and what the rules share; ``data`` is its UTF-8 form."""

    text: str
    data: bytes
    words: list[bytes]
    word_chars: int
    n_symbols: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_window_words(words: list[bytes], size: int = 8) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window, span = hashes, 1
    while span < size:
        step = min(span, size - span)
        window = window[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + (window[step:] ^ (window[step:] >> np.uint64(31)))
        span += step
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(window, twice))
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> Measured:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return Measured(text, data, words, len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
                    len(lines), len(lines) - len(set(lines)), repeated_window_words(words))


def base_failed(m: Measured) -> bool:
    return len(m.words) < 20 or 100 * m.n_repeat_words > 30 * len(m.words)


# Each rule says whether it rejects a document that has words.
RULES = {
    "many symbols": lambda m: 10 * m.n_symbols > len(m.words),
    "repeated lines": lambda m: 10 * m.n_dup_lines > 3 * m.n_lines,
    "odd word length": lambda m: not 2 * len(m.words) <= m.word_chars <= 20 * len(m.words),
    "mostly capitals": lambda m: 2 * len(m.data.translate(None, _NOT_CAPITAL)) > len(m.data.translate(None, _NOT_LETTER)),
    "shouting": lambda m: 5 * (m.data.count(b"!!") + m.data.count(b"??")) > len(m.words),
    "one word dominates": lambda m: 10 * Counter(m.words).most_common(1)[0][1] > 4 * len(m.words),
    "too compressible": lambda m: 12 * len(zlib.compress(m.data, 1)) < len(m.data),
}


def _trial(batches):
    """Seconds and rejections of every rule on the given rows."""
    for rows in slices(batches):
        measured = [m for m in map(measure, rows["text"]) if not base_failed(m)]
        out = []
        for name, rejects in RULES.items():
            began = time.perf_counter()
            hits = sum(map(rejects, measured))
            out.append((name, time.perf_counter() - began, hits))
        yield batch_of(out, "rule string, seconds double, rejected long")


def rule_order(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejections per second on about ``sample_rows`` documents."""
    n = documents.count()
    sample = documents.select("text").sample(min(1.0, sample_rows / max(n, 1)), seed=1)
    found = (sample.mapInArrow(_trial, "rule string, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")).collect())
    gain = {r.rule: r.n / max(r.s, 1e-9) for r in found}
    cost = {r.rule: r.s for r in found}
    return sorted(RULES, key=lambda name: (-gain.get(name, 0), cost.get(name, 0)))


def judge_quality(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and a verdict per document (doc_id, text).

    A word is a run of characters other than ASCII white space.  ``base_failed``
    marks texts of under 20 words or with over 30% of the words in repeated
    8-word windows; ``kept`` is false for these and for those that any of
    ``RULES`` rejects.  Null and empty texts have no words and fail; repeated
    rows are judged alike; other columns are ignored.
    """
    order = rule_order(documents, sample_rows)

    def run(batches):
        rules = [RULES[name] for name in order]
        for rows in slices(batches):
            out = []
            for doc_id, m in zip(rows["doc_id"], map(measure, rows["text"])):
                failed = base_failed(m)
                out.append((doc_id, len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words,
                            failed, not failed and not any(rejects(m) for rejects in rules)))
            yield batch_of(out, _RESULT)

    return documents.select("doc_id", "text").mapInArrow(run, _RESULT)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(table(spark, base_dir, "documents"))
