"""Streaming sources of received items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ITEM_STREAM_SCHEMA = "seq bigint, port int, batch_time timestamp, item bigint"


def read_item_files(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Received items from Parquet files landing in ``folder``, oldest file first.

    With one file per one-second receive batch and ``files_per_trigger=1`` each
    micro-batch is exactly one receive batch.
    """
    return (spark.readStream.schema(ITEM_STREAM_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def write_replay(table: DataFrame, folder: str, files: int) -> None:
    """Write received items to ``folder`` as if they had just landed there, for :func:`read_item_files`.

    Each file has the rows of some successive receive seconds, and the files' times are in
    the order of these.  Rows of one second stay together.
    """
    spark = table.sparkSession
    table.repartitionByRange(files, "batch_time").sortWithinPartitions("batch_time").write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    landed = sorted((status.getPath().getName(), status.getPath(), status.getModificationTime()) for status in fs.listStatus(path)
                    if status.getPath().getName().startswith("part-"))
    first = min((time for _, _, time in landed), default=0) - 1000 * len(landed)
    for number, (_, file, _) in enumerate(landed):
        fs.setTimes(file, first + 1000 * number, -1)


def read_socket_items(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Integer lines from a TCP socket, one item per line.

    The socket source cannot replay after a failure, so jobs on it are
    at-most-once; lines that are not integers give a null item.  Rows carry the
    micro-batch time as ``batch_time``; ``seq`` is assigned per micro-batch by
    the consuming job.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return lines.select(F.lit(None).cast("bigint").alias("seq"), F.lit(port).cast("int").alias("port"),
                        F.current_timestamp().alias("batch_time"),
                        F.trim(F.col("value")).try_cast("bigint").alias("item"))


def read_item_text_stream(spark: SparkSession, folder: str, port: int = 0, files_per_trigger: int = 1) -> DataFrame:
    """Integer lines from text files landing in ``folder``, one item per line.

    Like the socket source the rows carry the micro-batch time and no sequence
    number; lines that are not integers give a null item (a reject).
    """
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(folder)
    return lines.select(F.lit(None).cast("bigint").alias("seq"), F.lit(port).cast("int").alias("port"),
                        F.current_timestamp().alias("batch_time"),
                        F.trim(F.col("value")).try_cast("bigint").alias("item"))
