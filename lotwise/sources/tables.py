"""Reading the operator's tables.

Offline the tables are Parquet files named after the table; in deployment
they are database tables read over JDBC.  Either way the result is a lazy
DataFrame, so filters and column selections reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read.
ACTIVITY_LOG = "activity_log"
VEHICLE_REGISTRY = "vehicle_registry"
VEHICLE_FEED = "vehicle_feed"
SENSOR_FEED = "sensor_feed"
SENSOR_REGISTRY = "sensor_registry"
PARKING_SPACE = "parking_space"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet``, optionally projected."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table as a static dimension.

    A large table should be read in ranges of a numeric column, one task per
    range; without ``partition_column`` the whole table is read by one task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def active_sensors(sensors: DataFrame) -> DataFrame:
    """Sensors in service (``is_active`` true; false and null drop).

    The filter sits directly on the scan, so it is pushed into Parquet or
    into the database query.
    """
    return sensors.where("is_active = true").select("id", "parking_space_id")


def stream_table(spark: SparkSession, base_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files read as a stream: each file is picked up once, and
    files added later arrive in later micro-batches.

    A table stored as a folder of files is streamed from that folder; a
    table stored as one file is streamed from its parent folder, filtered
    to that file name.
    """
    path = table_path(base_dir, name)
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
