"""Export to a relational database over JDBC, replacing the target table's rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> int:
    """Replace ``table`` with the rows of ``df``; returns the number of rows written.

    Rows are inserted in batches of ``batch_size``. The count is observed
    during the write itself, so the input is evaluated once. The number of
    concurrent connections is the number of partitions, capped by
    ``num_partitions`` when given.
    """
    observed = Observation("export")
    rows = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    if num_partitions is not None:
        rows = rows.coalesce(num_partitions)
    options = {"batchsize": str(batch_size), **(properties or {})}
    rows.write.mode("overwrite").options(**options).jdbc(url, table)
    return int(observed.get["rows"])


def read_table(spark, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a database table back; filters are evaluated by Spark, not pushed down."""
    options = {"pushDownPredicate": "false", **(properties or {})}
    return spark.read.options(**options).jdbc(url, table)
