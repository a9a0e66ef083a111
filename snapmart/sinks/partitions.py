"""Tables stored by partition, where a write replaces only the partitions it touches.

Writing the same rows again leaves the same table, and all other partitions keep their
files. A write that was broken off is repeated as a whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.history import ASSET_KEY, LATEST_STATE_COLUMNS, merge_latest_state

BUCKET = "key_bucket"


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Store rows with a folder for each value of the ``by`` columns, replacing those folders.

    Rows are spread over tasks by Spark's rebalancing, which splits large partitions
    over several files instead of sending each to one task.
    """
    rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written; any other fault of the storage is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def upsert_latest_state(spark: SparkSession, updates: DataFrame, path: str, buckets: int = 256) -> DataFrame:
    """Merge clean records into the stored newest quote of each asset and currency; returns the state.

    The state is stored in ``buckets`` folders by a hash of its key. A merge reads and
    rewrites only the folders that hold a key of the updates; a record replaces a stored
    one only if it is newer. All merges into one path must use the same number of buckets.
    """
    bucket = F.pmod(F.xxhash64(*ASSET_KEY), F.lit(buckets)).cast("int")
    newest = merge_latest_state(None, updates).withColumn(BUCKET, bucket)
    if exists(spark, path):
        # At most `buckets` numbers reach the driver; they prune the read to the touched folders.
        newest = newest.persist()
        touched = [r[0] for r in newest.select(BUCKET).distinct().collect()]
        stored = spark.read.schema(newest.schema).parquet(path).where(F.col(BUCKET).isin(touched))
        replace_partitions(merge_latest_state(stored, newest).withColumn(BUCKET, bucket), path, BUCKET)
        newest.unpersist()
    else:
        replace_partitions(newest, path, BUCKET)
    return spark.read.schema(newest.schema).parquet(path).select(*LATEST_STATE_COLUMNS)
