"""Intermediate tables in the folder that driver and executors share.

A written table cuts the lineage: when an executor is lost, a later step reads
the files again instead of recomputing everything before them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.sinks.tables import shared_folder


#: Folders written for the computation that runs now, if they go with its end.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that nothing else uses."""
    return f"{shared_folder(spark).rstrip('/')}/snapmart-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Writes df as Parquet to a new folder below the shared one, with a folder for each value of the columns in by, and
    returns it as read from there. Whole corpora are stored this way, so files are compressed by zstd, which packs texts
    tighter than Spark's default."""
    path = new_path(df.sparkSession, name)
    if (scratch := _scratch.get()) is not None:
        scratch.append(path)
    df.write.partitionBy(*by).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stores the table that compute returns, and removes all tables that were stored on the way to it.

    Otherwise these would fill the disk for as long as the shared folder exists.
    """
    scratch: list[str] = []
    try:
        outer = _scratch.set(scratch)
        try:
            result = compute()
        finally:
            _scratch.reset(outer)
        return stored(result, name)
    finally:
        for path in scratch:
            _remove(path)


def _remove(path: str) -> None:
    context = SparkSession.getActiveSession().sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def with_row_ids(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """df, stored, with a row_id that is unique and never null, whatever the rows hold."""
    return stored(df.withColumn("row_id", F.monotonically_increasing_id()), name, by)
