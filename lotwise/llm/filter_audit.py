"""How quality filters overlap, for every order they can be applied in.

Documents are counted by part and by the set of filters they fail: a tensor with one
axis of length two for each filter.  A filter takes effect on what passes the filters
before it, so each figure of each step is the tensor summed over some of its cells:
along every axis either the passing cell, the failing one or both.  No order of
filters needs another look at the documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.common import batch_of, slices, table

FILTERS = "ABCDE"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)


def failed_filters(text: Column) -> list[Column]:
    """The filters that read one text alone; true where it fails.

    A: fewer than 200 words; B: fewer than half of them distinct; C: more than three
    capitals (A-Z) in a hundred characters; D: holds one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.length(text),
            text.rlike("[#$%&*|]")]


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part (``lang``) and set of failed filters: part, cell (bit n is set
    where filter n fails), docs, good and toxic (those labelled so).

    Filter E fails a text that a smaller doc_id has too, in any part.  Equal texts fail
    the other filters alike, so they are counted by their digest first, and the count
    less the first document gives the failures: a text that makes up a third of the
    corpus is a few rows after the first, local aggregation.
    """
    text = F.coalesce("text", F.lit(""))
    cell = sum((f.cast("int") * (1 << n) for n, f in enumerate(failed_filters(text))), F.lit(0))
    docs = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                            F.unhex(F.sha2(text, 256)).alias("digest"), cell.alias("cell"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    marked = docs.join(marks, "doc_id", "left").select(
        "part", "digest", "cell", "doc_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    alike = marked.groupBy("digest", "cell", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    # At most one row for each part and pair of labels has the same digest.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), "part", "good", "toxic"))
    alike = alike.withColumn("first", F.when(place == 1, 1).otherwise(0).cast("long"))
    duplicate = 1 << FILTERS.index("E")
    cells = alike.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("cell"), F.col("first").alias("docs")),
        F.struct((F.col("cell") + duplicate).alias("cell"), (F.col("n") - F.col("first")).alias("docs")))))
    return cells.where("docs > 0").groupBy("part", "cell").agg(
        F.sum("docs").alias("docs"), *[F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c) for c in ("good", "toxic")])


def _selectors(orders: list[tuple[int, ...]], before, here, after) -> list[np.ndarray]:
    """For each axis, the cells that each step of each order selects there."""
    chosen = np.empty((len(FILTERS), len(orders) * len(FILTERS), 2), np.int64)
    for row, (order, step) in enumerate((o, s) for o in orders for s in range(len(FILTERS))):
        for at, axis in enumerate(order):
            chosen[axis, row] = before if at < step else here if at == step else after
    return list(chosen)


def audit(docs: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """Every step of every order of the filters, for one part.

    The arguments count documents by failed filters, in the shape 2x2x2x2x2 with one
    axis per filter (0: passed, 1: failed).  Rows hold the order, the step and the
    counts of ``_COUNTS``.
    """
    orders = list(permutations(range(len(FILTERS))))

    def contract(counts, before, here, after):
        return np.einsum("abcde,ra,rb,rc,rd,re->r", counts, *_selectors(orders, before, here, after), optimize=True)

    removed = contract(docs, PASS, FAIL, ALL)
    figures = [contract(docs, PASS, PASS, ALL), removed, contract(docs, ALL, FAIL, ALL) - removed,
               contract(docs, PASS, FAIL, PASS), contract(good, PASS, FAIL, ALL), contract(toxic, PASS, FAIL, ALL)]
    acting = np.array(orders).ravel()  # the filter of each step
    shares = np.zeros(len(FILTERS), np.int64)
    np.add.at(shares, acting, removed)
    steps = [("".join(FILTERS[f] for f in order), step) for order in orders for step in range(1, len(FILTERS) + 1)]
    return [(*step, *row) for step, row in zip(steps, np.stack([*figures, shares[acting]], 1).tolist())]


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in each of the 120 orders, per part.

    ``documents`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic (0 or
    1).  Returns per part, ``filter_order`` and ``step``: documents kept after the step,
    removed by it, failing its filter but removed before, failing its filter alone,
    removed though labelled good, removed and toxic, and ``shapley``: removed by its
    filter at any step, summed over all orders.

    A null text is empty, a null lang the part "".  Of rows with the same text and the
    same smallest doc_id one is the first and the others repeat it; a null doc_id comes
    last and has no labels.  Where labels repeat a doc_id, one that says 1 counts.
    Other columns are ignored; no rows in, no rows out.
    """

    def run(batches):
        for rows in slices(batches):
            out = []
            for part, cells in zip(rows["part"], rows["cells"]):
                counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for c in cells:
                    counts[:, c["cell"]] = c["docs"], c["good"], c["toxic"]
                # The last axis of the reshaped cells is bit 0, the first filter.
                out.extend((part, *row) for row in audit(*counts.reshape(3, *[2] * len(FILTERS)).transpose(0, 5, 4, 3, 2, 1)))
            yield batch_of(out, _AUDIT)

    cells = failure_counts(documents, labels)
    return cells.groupBy("part").agg(F.collect_list(F.struct("cell", "docs", "good", "toxic")).alias("cells")).mapInArrow(run, _AUDIT)


def document_filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the five filters interact on every document, per language."""
    return filter_interactions(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
