"""Publishing tables and views in the session catalog.

A published table is an external Parquet table whose location is a new,
versioned folder for every publish. The rows are validated first (key not
NULL and unique), written completely to the new folder, and only then is
the catalog entry pointed at it. A failed check or a failed write therefore
leaves readers on the previous version. Old versions are kept; pruning them
is a retention decision for the operator.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators.checks import assert_unique_key


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Jobs that need scratch or output space under it read it from the session;
    on a cluster they never fall back to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        # One machine: driver and executor are the same process and share its disk.
        folder = tempfile.mkdtemp(prefix="snapmart-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return folder


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A folder below the shared one that nothing else uses."""
    return f"{shared_folder(spark).rstrip('/')}/snapmart-{name}-{uuid.uuid4().hex[:12]}"


def new_version_path(root: str, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    key: Sequence[str] | None = None,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> int:
    """Replace table ``name`` with the rows of ``df``; returns the row count.

    With ``key``, the rows are checked first and a NULL or repeated key raises
    KeyViolationError before anything is written, so the previous table stays.
    Table and column comments are reapplied after every publish.
    """
    if key:
        assert_unique_key(df, list(key), name)
    path = new_version_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    if _table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(path)}")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_quote(path)}")
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS {_quote(comment)}")
    for column, text in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN {column} COMMENT {_quote(text)}")
    return spark.table(name).count()


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds the published version of a table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type


def register_view(spark: SparkSession, name: str, query: str, comment: str | None = None) -> None:
    """Create or replace a view evaluated at read time (it follows table republishes)."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    if comment:
        spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ('comment' = {_quote(comment)})")
