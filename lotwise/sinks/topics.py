"""Writing keyed records to topics from streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.sources.topics import topic_path


def stream_records(df: DataFrame, topic: str, key: str | None = "key", value: str = "value",
                   time_col: str | None = None, partitions: int = 3) -> DataFrame:
    """Shape streaming rows as topic records.

    ``time_col`` gives the record time (a source's receive time, kept so
    that readers can order records as they arrived); otherwise the write
    time is used.
    """
    k = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    part = F.pmod(F.hash(k), F.lit(partitions)) if key else F.lit(0)
    ts = F.col(time_col) if time_col else F.current_timestamp()
    return df.select(k.alias("key"), F.col(value).cast("string").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"), part.cast("int").alias("partition"),
                     F.lit(None).cast("long").alias("offset"), ts.alias("timestamp"))


def write_topic(records: DataFrame, root: str, topic: str, checkpoint: str, mode: str = "append",
                brokers: str | None = None, trigger: dict | None = None,
                query_name: str | None = None) -> StreamingQuery:
    """Start a streaming write of records to ``topic``.

    With ``brokers`` the records go to the broker.  Otherwise they go to the
    topic folder: appended through the file sink, which commits each batch
    exactly once, or, in complete mode (where every trigger republishes the
    whole result), through ``foreachBatch`` into one folder per batch.
    """
    if brokers:
        # The broker assigns partitions by key hash, offsets and times itself.
        records = records.select("key", "value")
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if brokers:
        return (writer.format("kafka").outputMode(mode).option("kafka.bootstrap.servers", brokers)
                .option("topic", topic).start())
    path = topic_path(root, topic)
    if mode == "append":
        return writer.format("parquet").outputMode("append").option("path", path).start()

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites its own folder, so the topic never holds
        # a batch twice.
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return writer.outputMode(mode).foreachBatch(publish).start()


# The table ``archive_topics`` writes, as it is read back.
ARCHIVE = "topic string, day date, record_time timestamp, value binary"


def archive_topics(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every record (topic, timestamp, value) of a stream in the table at ``path``,
    split by topic and by the UTC day of its time.

    Values are kept as they are, repeated and malformed ones too; a late record
    goes to its own day.  The file sink logs the files of each micro-batch when
    it is complete, so a run that stops and starts again with the same
    checkpoint loses and doubles nothing.
    """
    rows = records.select("topic", F.to_date("timestamp").alias("day"), F.col("timestamp").alias("record_time"), "value")
    writer = rows.writeStream.format("parquet").partitionBy("topic", "day").option("path", path)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records; conditions on topic and day skip the files of others."""
    return spark.read.schema(ARCHIVE).parquet(path).select("topic", "day", "record_time", "value")
