"""Per-batch snapshot folders for ``foreachBatch`` state.

Batch ``n`` writes part ``p`` to ``<root>/<p>/batch_id=<n>``; a folder counts
once its ``_SUCCESS`` marker is committed.  The state before batch ``n`` is the
newest complete snapshot with a smaller id.  Rewriting batch ``n`` after a
restart overwrites its own folder, so replays are idempotent.  Reading all
batches of a part is one partitioned Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_path(spark: SparkSession, *parts: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))


def batch_ids(spark: SparkSession, root: str, part: str) -> list[int]:
    """Ids of the committed batches of ``part`` under ``root``, ascending."""
    folder = _jvm_path(spark, root, part)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    ids = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(_jvm_path(spark, root, part, name, "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_before(spark: SparkSession, root: str, part: str, batch_id: int) -> int | None:
    """The newest committed batch id of ``part`` smaller than ``batch_id``, or None."""
    earlier = [i for i in batch_ids(spark, root, part) if i < batch_id]
    return earlier[-1] if earlier else None


def write_part(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, part, f"batch_id={batch_id}"))


def read_part(spark: SparkSession, root: str, part: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(os.path.join(root, part, f"batch_id={batch_id}"))


def read_all(spark: SparkSession, root: str, part: str, before: int | None = None) -> DataFrame | None:
    """Every committed batch of ``part`` (ids below ``before`` when given), with ``batch_id``."""
    ids = [i for i in batch_ids(spark, root, part) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(os.path.join(root, part)).where(F.col("batch_id").isin(ids))


def delete_part(spark: SparkSession, root: str, part: str, batch_id: int) -> None:
    """Remove one batch folder of ``part``; callers delete only folders they wrote themselves."""
    folder = _jvm_path(spark, root, part, f"batch_id={batch_id}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder):
        fs.delete(folder, True)


def replace_folder(table: DataFrame, path: str, staging: str) -> None:
    """Put ``table`` in place of the table that an earlier call wrote to ``path``.

    It is written to ``staging`` first, so readers miss the table only for the moment of the swap.
    """
    table.write.mode("overwrite").parquet(staging)
    spark = table.sparkSession
    target = _jvm_path(spark, path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(target, True)
    if not fs.rename(_jvm_path(spark, staging), target):
        raise OSError(f"could not move {staging} to {path}")
