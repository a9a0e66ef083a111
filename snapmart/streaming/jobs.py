"""Incremental jobs over landing folders with Structured Streaming.

Raw rows arrive as Parquet files in a landing folder; the file source reads
them in arrival order. Each job keeps a checkpoint, so a stopped job resumes
where it left off. Sinks are ``foreachBatch`` functions written to be
idempotent: a batch replayed after a failure writes nothing twice.

* Silver is append-only. Copies of a record (the same file landed again,
  even days later) are dropped against what is already stored; the check
  reads only the months the batch touches, and there only its fetch dates.
* Per-snapshot gold (mart, summary) is recomputed from silver for every
  snapshot a batch touches and written as that batch's version. Readers take
  the newest version of each snapshot, so one that grows is replaced, never
  duplicated, and the others keep their files.
* Latest asset state is a versioned table with one row per (currency, asset):
  the newest record by (fetched_at, source_path, row_position), so a late file
  never overwrites a newer quote. Each batch is merged into the version before it.

Stored rows meet a batch in sort-merge joins. Their files are small for what they
hold, so Spark would take them for small tables and send them through the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapmart.functions.timefn import utc_date, utc_month
from snapmart.operators.cleaning import clean_records, dedupe_records
from snapmart.operators.history import (
    ASSET_KEY,
    LATEST_STATE_COLUMNS,
    mart_history,
    merge_latest_state,
    summary_history,
)
from snapmart.schemas import CLEAN_COLUMNS, QUOTE_ROWS_SCHEMA, RAW_PAYLOADS_SCHEMA, RECORD_KEY
from snapmart.settings import DEFAULT, Settings
from snapmart.sources.payloads import parse_market_payloads, quarantined_bodies

# Tables have a folder for each month: a batch over many days would otherwise write, and later list, many tiny files.
MONTH = "month"
DATE = "date"
# The batch that wrote a row of a versioned table; such a table belongs to one checkpoint.
VERSION = "version"
# Files that a batch adds to a partition at most.
FILES_PER_PARTITION = 4


def quote_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw quote rows as they land, oldest files first."""
    reader = spark.readStream.schema(QUOTE_ROWS_SCHEMA).option("latestFirst", "false").option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def payload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw JSON bodies as they land, oldest files first."""
    reader = spark.readStream.schema(RAW_PAYLOADS_SCHEMA).option("latestFirst", "false").option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A written table, or None before its first write; any other fault of the storage is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_rows(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], touched: Column) -> DataFrame:
    """The rows whose keys are not stored yet; ``touched`` is true for every stored row that could be equal to one.

    Stored rows are read only where it holds, so the cost of the check follows the batch, not the table.
    """
    known = stored(spark, path, rows.schema)
    return rows if known is None else rows.join(known.where(touched).select(*keys).hint("merge"), keys, "left_anti")


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition: str, touched: Column) -> None:
    """Append the rows whose keys are not stored yet.

    Rows meet by partition before they are written. Otherwise each task would add
    a file to each partition, and later batches would list them all.
    """
    rows = new_rows(spark, rows, path, keys, touched)
    part = F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION))
    rows.repartition(partition, part).write.mode("append").partitionBy(partition).parquet(path)


def with_dates(rows: DataFrame, column: str) -> DataFrame:
    """rows with the UTC date and month of a timestamp column."""
    return rows.withColumns({DATE: utc_date(F.col(column)), MONTH: utc_month(F.col(column))})


def dates_in(batch: DataFrame, column: str) -> Column | None:
    """Whether a stored row is of a date that the batch has, or None for an empty batch; only these dates reach the driver."""
    dates = [r[0] for r in batch.select(utc_date(F.col(column))).distinct().collect()]
    return F.col(MONTH).isin({d.replace(day=1) for d in dates}) & F.col(DATE).isin(dates) if dates else None


def write_version(rows: DataFrame, path: str, batch_id: int, key: str) -> None:
    """Store what a batch computed anew, as a version of its own; a replayed batch replaces its version."""
    writer = rows.withColumn(VERSION, F.lit(batch_id).cast("long")).repartition(FILES_PER_PARTITION, key).write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(path)


def newest_versions(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows that the last batch to touch each ``key`` wrote for it."""
    newest = F.max(VERSION).over(Window.partitionBy(key))
    return spark.read.parquet(path).withColumn("_newest", newest).where(F.col(VERSION) == F.col("_newest")).drop("_newest", VERSION)


def clean_batch(batch: DataFrame, run_ts: datetime, settings: Settings) -> DataFrame:
    """Clean one micro-batch of raw rows, copies within the batch removed."""
    clean = clean_records(dedupe_records(batch), run_ts, settings).select(*CLEAN_COLUMNS)
    return with_dates(clean, "fetched_at")


def append_to_silver(spark: SparkSession, batch: DataFrame, silver_path: str, run_ts: datetime, settings: Settings) -> DataFrame | None:
    """Clean one micro-batch and store the records that silver lacks; returns silver's rows of the batch's fetch dates."""
    touched = dates_in(batch, "fetched_at")
    if touched is None:
        return None
    clean = clean_batch(batch, run_ts, settings)
    append_new_rows(spark, clean, silver_path, RECORD_KEY, MONTH, touched)
    return spark.read.schema(clean.schema).parquet(silver_path).where(touched)


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_to_silver(
    spark: SparkSession,
    landing_dir: str,
    silver_path: str,
    checkpoint: str,
    run_ts: datetime,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean raw rows as files land into an append-only silver table, partitioned by month of fetch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_to_silver(spark, batch, silver_path, run_ts, settings)

    return start_batches(quote_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint, available_now, "bronze_to_silver")


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.parquet(silver_path)


def _snapshot_refresh(
    spark: SparkSession,
    landing_dir: str,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    run_ts: datetime,
    settings: Settings,
    model: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        silver = append_to_silver(spark, batch, silver_path, run_ts, settings)
        if silver is None:
            return
        # Recompute the batch's snapshots in full from silver. The join leaves
        # them partitioned by snapshot, so per-snapshot windows add no shuffle.
        snapshots = batch.select("source_path").distinct().hint("merge")
        write_version(model(silver.join(snapshots, "source_path", "left_semi")), gold_path, batch_id, "source_path")

    return start_batches(quote_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint, available_now, name)


def snapshot_mart_refresh(
    spark: SparkSession,
    landing_dir: str,
    silver_path: str,
    mart_path: str,
    checkpoint: str,
    run_ts: datetime,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-snapshot analytics mart current as raw rows land."""
    return _snapshot_refresh(
        spark, landing_dir, silver_path, mart_path, checkpoint, run_ts, settings,
        lambda silver: mart_history(silver, settings), max_files_per_trigger, available_now, "snapshot_mart_refresh",
    )


def snapshot_summary_refresh(
    spark: SparkSession,
    landing_dir: str,
    silver_path: str,
    summary_path: str,
    checkpoint: str,
    run_ts: datetime,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-snapshot market overview current as raw rows land."""
    return _snapshot_refresh(
        spark, landing_dir, silver_path, summary_path, checkpoint, run_ts, settings,
        summary_history, max_files_per_trigger, available_now, "snapshot_summary_refresh",
    )


def read_snapshots(spark: SparkSession, gold_path: str) -> DataFrame:
    """The current gold rows of every snapshot."""
    return newest_versions(spark, gold_path, "source_path")


STATE_VERSION = "state_version"


def read_state(spark: SparkSession, state_path: str, before: int | None = None) -> DataFrame:
    """The newest version of a versioned state table, or the newest one below `before`."""
    return _newest_state(spark.read.parquet(state_path), before)


def _newest_state(versions: DataFrame, before: int | None) -> DataFrame:
    if before is not None:
        versions = versions.where(F.col(STATE_VERSION) < before)
    # One number reaches the driver; as a literal it keeps older versions from being read.
    newest = versions.agg(F.max(STATE_VERSION)).first()[0]
    return versions.where(F.col(STATE_VERSION) == F.lit(newest)).select(*LATEST_STATE_COLUMNS)


def write_state(spark: SparkSession, updates: DataFrame, state_path: str, batch_id: int) -> None:
    """Merge clean records into the state before them, as a version of its own; a replayed batch replaces its version."""
    version = F.lit(batch_id).cast("long")
    versions = stored(spark, state_path, updates.select(*LATEST_STATE_COLUMNS, version.alias(STATE_VERSION)).schema)
    current = _newest_state(versions, before=batch_id) if versions is not None else None
    merged = merge_latest_state(current, updates).withColumn(STATE_VERSION, version)
    writer = merged.repartition(FILES_PER_PARTITION, *ASSET_KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(STATE_VERSION).parquet(state_path)


def latest_state_stream(
    spark: SparkSession,
    landing_dir: str,
    state_path: str,
    checkpoint: str,
    run_ts: datetime,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain each asset's newest quote per currency as raw rows land.

    Copies of a record need no removal here: a copy is never newer than
    itself. The state table is all the state there is, so a batch costs one
    merge and no second copy of the state is kept beside the checkpoint.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_state(spark, clean_records(batch, run_ts, settings), state_path, batch_id)

    return start_batches(quote_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint, available_now, "latest_asset_state")


def payload_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    records_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse JSON bodies into typed records as they land; quarantine bodies that are not arrays.

    A body landed twice, even in different batches, yields its records once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = dates_in(batch, "received_at")
        if touched is None:
            return
        records = with_dates(parse_market_payloads(batch), "received_at")
        append_new_rows(spark, records, records_path, ["source_path", "record_position"], MONTH, touched)
        bad = with_dates(quarantined_bodies(batch), "received_at")
        append_new_rows(spark, bad, quarantine_path, ["source_path"], MONTH, touched)

    return start_batches(payload_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint, available_now, "payload_landing")
