"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import shared_folder

# A table with at most this many values is sent whole to every executor (about
# 50 MB); a larger one is joined by shuffling.
BROADCAST_VALUES = 3_000_000
# Rows handed to Python code at a time, so that long texts stay within memory.
SLICE_ROWS = 500


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a
    lost executor costs only its running tasks.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(big: DataFrame, small: DataFrame, key: str, how: str = "left",
           values: Column | None = None) -> DataFrame:
    """Join ``small`` (one row per key) to ``big``.

    ``small`` must be cheap to count.  It is broadcast only when it holds at
    most ``BROADCAST_VALUES`` values (``values``: how many one row holds, 1
    by default); beyond that both sides are shuffled.
    """
    held = small.agg(F.sum(values if values is not None else F.lit(1))).first()[0] or 0
    return big.join(F.broadcast(small) if held <= BROADCAST_VALUES else small, key, how)


_kept: dict = {}


def keep_only(key=None, make: Callable[[], object] | None = None):
    """What ``make`` gives, kept under ``key`` for later tasks of this worker process.

    A process keeps one such object at a time.  An operator that holds much itself calls
    this without arguments first: what an earlier stage left is dropped, as the workers
    of an executor share its memory.
    """
    if key not in _kept:
        _kept.clear()
        if make:
            _kept[key] = make()
    return _kept.get(key)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The batches' columns as Python lists, at most ``SLICE_ROWS`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS).to_pydict()


_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
          "array<double>": pa.list_(pa.float64())}


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a column list such as ``doc_id long, text string``."""
    return pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in ddl.split(","))])


def batch_of(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = arrow_schema(ddl)
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
