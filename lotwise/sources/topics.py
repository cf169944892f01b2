"""Topics: partitioned logs of keyed records.

In deployment a topic lives in a broker and is read with Spark's Kafka
source.  Offline, and in tests, a topic is a folder of Parquet files with
the same record columns (key, value, topic, partition, offset, timestamp);
streaming reads of such a folder pick up each new file once, and the file
sink that writes it commits files exactly once through its own log.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.codecs import decode_bytes, is_json_document
from lotwise.functions.schemas import TOPIC_RECORD


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}"


def read_topic(spark: SparkSession, root: str, topic: str, stream: bool = True,
               brokers: str | None = None, starting_offsets: str = "earliest",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topic``: from brokers when ``brokers`` is given, else from
    the topic folder under ``root``.  A stream starts from the earliest
    record and, on restart, from its checkpoint."""
    if brokers:
        reader = spark.readStream if stream else spark.read
        return (reader.format("kafka").option("kafka.bootstrap.servers", brokers)
                .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    path = topic_path(root, topic)
    # Some writers put each batch into a folder of its own; its name is no column.
    reader = (spark.readStream if stream else spark.read).schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
    if not stream:
        return reader.parquet(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topics(spark: SparkSession, root: str, topics: Sequence[str], brokers: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of several topics as one stream, each from its earliest record."""
    if brokers:  # one subscription for all of them
        return read_topic(spark, root, ",".join(topics), brokers=brokers)
    streams = [read_topic(spark, root, t, max_files_per_trigger=max_files_per_trigger) for t in topics]
    return reduce(DataFrame.unionByName, streams)


def starting_offsets(positions: Mapping[tuple[str, int], int], topic: str, partitions: int) -> str:
    """Committed positions as a broker read takes them: the next offset of each of the
    topic's partitions, or -2 (the earliest record) where none is committed."""
    return json.dumps({topic: {str(p): positions.get((topic, p), -2) for p in range(partitions)}})


def as_records(df: DataFrame, topic: str, key: str | None, value: str,
               partitions: int = 3) -> DataFrame:
    """Shape rows as topic records: binary key and value, the topic, a
    partition chosen by key hash, an offset and the write time.

    The offset is unique and rising within one write; a broker assigns its
    own offsets instead.
    """
    k = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    part = (F.pmod(F.hash(k), F.lit(partitions)) if key
            else F.pmod(F.spark_partition_id(), F.lit(partitions)))
    return df.select(k.alias("key"), F.col(value).cast("binary").alias("value"),
                     F.lit(topic).alias("topic"), part.cast("int").alias("partition"),
                     F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"))


def write_records(records: DataFrame, root: str, topic: str) -> None:
    """Append a batch of records to a topic folder."""
    records.write.mode("append").parquet(topic_path(root, topic))


def _positions(records: DataFrame, positions: Mapping[tuple[str, int], int], name: str) -> DataFrame:
    """``positions`` as a table to look up by topic and partition.  It has one row per
    topic partition, so it is broadcast, however many records there are."""
    rows = [(t, p, o) for (t, p), o in positions.items()]
    return F.broadcast(records.sparkSession.createDataFrame(rows, f"topic string, partition int, {name} bigint"))


def replay(records: DataFrame, committed: Mapping[tuple[str, int], int] | None = None,
           ends: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Records at or after each partition's committed offset, with key and
    value as text and ``is_json`` telling whether the value is one JSON value.

    With ``ends``, only records before each partition's end are given, and none
    of partitions that aren't listed.
    """
    if committed:
        records = (records.join(_positions(records, committed, "committed"), ["topic", "partition"], "left")
                   .where(F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))))
    if ends is not None:
        records = (records.join(_positions(records, ends, "end"), ["topic", "partition"])
                   .where(F.col("offset") < F.col("end")))
    return records.select("topic", "partition", "offset",
                          decode_bytes("key").alias("record_key"),
                          decode_bytes("value").alias("record_value"),
                          is_json_document("value").alias("is_json"))


def partition_positions(records: DataFrame) -> DataFrame:
    """Offset range, record count and latest time per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("last_timestamp"))


class ReplayConsumer:
    """Replays topics from committed offsets and commits the new positions.

    Positions are kept in a cursor store in a shared folder: one offset per
    topic partition, a handful of values however large the topics are.  A
    poll fixes where it ends before anything is read; records that arrive
    while it runs are left to the next one.  ``commit`` saves these ends, so
    it commits exactly what the poll gives and reads nothing again.  A
    consumer that stops between the two replays the same records.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        from lotwise.sources.capture import CursorStore
        self.store = CursorStore(spark, f"{state_dir.rstrip('/')}/replay-positions")
        self.ends: dict[tuple[str, int], int] = {}

    def committed(self) -> dict[tuple[str, int], int]:
        state = self.store.load() or {"positions": []}
        return {(t, p): o for t, p, o in state["positions"]}

    def seek(self, positions: Mapping[tuple[str, int], int]) -> None:
        """Resume from ``positions`` instead of the committed ones."""
        self._save({**self.committed(), **positions})

    def _save(self, positions: Mapping[tuple[str, int], int]) -> None:
        self.store.save({"positions": [[t, p, o] for (t, p), o in sorted(positions.items())]})

    def read(self, root: str, topic: str, brokers: str | None = None, partitions: int = 1) -> DataFrame:
        """The records of ``topic`` for a poll.  A broker sends only those after the
        committed positions; ``partitions`` says how many the topic has there."""
        spark = self.store.spark
        if brokers:
            return read_topic(spark, root, topic, stream=False, brokers=brokers,
                              starting_offsets=starting_offsets(self.committed(), topic, partitions))
        return read_topic(spark, root, topic, stream=False)

    def poll(self, records: DataFrame) -> DataFrame:
        """The records from the committed positions to the present ends, decoded.

        Call ``commit`` once they have been consumed.
        """
        # One row per partition comes to the driver.
        self.ends = {(r["topic"], r["partition"]): r["last_offset"] + 1
                     for r in records.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset")).collect()}
        return replay(records, self.committed(), self.ends)

    def commit(self) -> dict[tuple[str, int], int]:
        """Commit the ends of the last poll; positions never go back."""
        positions = self.committed()
        for at, end in self.ends.items():
            positions[at] = max(end, positions.get(at, end))
        self._save(positions)
        return positions
